"""From raw documents to token IDs: filter, deduplicate, pseudonymize, mix and encode.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``, with the pseudonymization key in
``CLAQUE_PSEUDONYM_KEY``. Every stage except the last preserves the document schema.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.functions.fernet import FernetKey
from claque.llm import pieces, pii, quality
from claque.llm.queries import NEAR_DUPLICATE_SIMHASH, SOURCE_MIX
from claque.llm.tables import read_corpus_table
from claque.llm.tasks import repartition_if_small
from claque.operators.columns import column_named
from claque.plans.session import create_session
from claque.plans.workspace import keeps_only_its_result, save
from claque.privacy.sample_keys import PSEUDONYM_KEY

KEY_ENV_VAR = "CLAQUE_PSEUDONYM_KEY"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have null or empty text. Duplicates remain."""
    wrapped_df = _wrap_in_row_struct(repartition_if_small(docs))
    scored_df = quality.score_documents(
        wrapped_df, quality.build_language_profiles(wrapped_df)
    )
    return scored_df.filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest ID, per cluster of near-duplicate or empty texts."""
    return NEAR_DUPLICATE_SIMHASH.keep_first(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and update ``n_chars``. No rows are dropped, and null texts stay null.

    Falls back to the publicly known sample key if no key is set in the environment.
    """
    key = FernetKey.of(os.environ.get(KEY_ENV_VAR, PSEUDONYM_KEY))
    pseudonymized_df = pii.pseudonymize(_wrap_in_row_struct(docs), key.material)
    updated_row = F.col("row").withField("text", F.col("text"))
    updated_row = updated_row.withField(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    output_row = F.when(F.size("pii") > 0, updated_row).otherwise(F.col("row"))
    return pseudonymized_df.select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Texts with no words are dropped."""
    return SOURCE_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they round-trip. Null text yields null IDs."""
    texts_df = repartition_if_small(docs).select("doc_id", "lang", "source", "text")
    encoded_df = pieces.encode(texts_df, verify=True).drop("text")
    return encoded_df.withColumn(
        "n_tokens", F.zeroifnull(F.array_size("ids")).cast("long")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", pseudonymize),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


@keeps_only_its_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, writing intermediate results to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = save(stage(spark, docs, sf_dir)).rows
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the token IDs of a corpus to a new Parquet table."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents.parquet")
    parser.add_argument("output", help="path of the new table")
    args = parser.parse_args()
    if KEY_ENV_VAR not in os.environ:
        parser.error(f"Set {KEY_ENV_VAR}; 'python -m claque new-key' makes a key")
    run(create_session("corpus"), args.corpus).write.parquet(args.output)


def _wrap_in_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all original columns in ``row`` to avoid collisions."""
    return docs.select(
        "text", "lang", F.struct(*map(column_named, docs.columns)).alias("row")
    )


if __name__ == "__main__":
    main()
