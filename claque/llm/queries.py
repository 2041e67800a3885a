"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.llm import language_id, pieces, pii, quality
from claque.llm.embedding_dedup import near_duplicates
from claque.llm.mixing import MixConfig
from claque.llm.passage_dedup import deduplicate_passages
from claque.llm.simhash import SimHash
from claque.llm.tables import read_corpus_table
from claque.llm.tasks import repartition_if_small
from claque.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from claque.llm.warc import Archive
from claque.operators.columns import alias_columns
from claque.plans.workspace import new_scratch_path
from claque.privacy.sample_keys import PSEUDONYM_KEY

NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, distance=3)
SOURCE_MIX = MixConfig(weights=(1, 2, 3), budget=1.0, most_copies=3)
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Gambling, drug and adult keywords. A page containing any of them is labelled as spam.
SPAM_WORDS = ("bets", "betting", "casino", "jackpot", "pills", "porn", "viagra")


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: bytes = PSEUDONYM_KEY.material
) -> DataFrame:
    """Return each document's pseudonymized text and PII spans. The default key is public."""
    docs = pii.pseudonymize(_read_documents(spark, data_dir), key)
    return docs.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_replaced"), "pii"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate component."""
    components = NEAR_DUPLICATE_SIMHASH.classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.select(
        "doc_id",
        *alias_columns(
            fingerprint=F.format_string("%016x", "fingerprint"),
            component_id=F.col("first.doc_id"),
            kept=F.col("doc_id").eqNullSafe(F.col("first.doc_id")),
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages; return removal stats and a hash of each remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicate_passages(docs, length=100).select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes,
            n_removed=n_bytes - F.length("kept"),
            n_spans=F.size("removed").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Templates are learned from spam keywords in fetched pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    html = F.lower("html")
    may_be_spam = F.greatest(*(html.contains(word) for word in SPAM_WORDS))
    is_spam = may_be_spam & html.rlike(rf"\b(?:{'|'.join(SPAM_WORDS)})\b")
    classified = classify_urls(pages, is_spam, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and ``kept`` flag."""
    docs = _read_documents(spark, data_dir, "lang")
    return quality.score_documents(docs, quality.build_language_profiles(docs)).drop(
        "text", "lang"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate embeddings per label, at a cosine threshold of 0.93."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the URL index and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = Archive(spark, new_scratch_path(spark, "warc"))
    archive.write(pages)
    return archive.read(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = pieces.encode(_read_documents(spark, data_dir), model_path, verify=True)
    n_tokens = F.zeroifnull(F.array_size("ids")).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trips")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = language_id.train(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language_id.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    return SOURCE_MIX.plan(read_corpus_table(spark, data_dir, "documents"))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_columns
    )
