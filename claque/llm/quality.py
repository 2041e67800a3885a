"""Reject documents that are too short, too repetitive, or too far from every language profile.

A language *profile* is two histograms over all its documents: one of character classes, and one of
its most common words plus an out-of-vocabulary bin. Documents are compared with the profiles by
Jensen-Shannon distance. Menus, tables and keyword lists lack the common words, and markup or symbol
noise skews the character class distribution. Texts are scanned twice and never shuffled.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.llm import arrays
from claque.llm.tasks import batch_slices, with_computed_columns
from claque.llm.words import Words
from claque.operators.ordering import top_n_per_group
from claque.operators.skew import null_safe_isin
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import save

_NOISE_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"
_WORD_TRIM_CHARS = ".,;:!?\"'()«»„“”‘’¿¡…"
_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _NOISE, _SYMBOL, _OTHER = _CLASSES = (
    range(8)
)
# Keyed by Unicode general category or its first letter. Caseless letters and marks count as lowercase.
_CATEGORY_TO_CLASS = {
    "Lu": _UPPER,
    "L": _LOWER,
    "M": _LOWER,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "S": _SYMBOL,
}
_REPEAT_WINDOW = 3
_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_ROWS = 2048


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class weights and its counts of ``words`` and out-of-vocabulary words.

    Class frequencies are averaged across documents in square-root space, which approximates the
    Jensen-Shannon centroid: a class found only in a few noisy documents gets almost no weight.
    """

    lang: str | None
    class_weights: tuple[float, ...]
    words: tuple[str, ...]
    word_counts: tuple[int, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Distances range from 0 to 1. Each is checked only for documents of a minimum length, and its
    threshold is relaxed to allow for sampling noise at the document's word count.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    class_distance: float = 0.15
    word_distance: float = 0.15
    class_guard_chars: int = 200
    word_guard_words: int = 50


def build_language_profiles(
    docs: DataFrame, common_words: int = 12, most_languages: int = 200
) -> list[LanguageProfile]:
    """Build profiles for the top ``most_languages`` values of ``lang`` by word count.

    All texts are used, and a null ``lang`` is treated as its own language. Words are lowercased and
    stripped of surrounding punctuation. Ties go to the word or language that sorts first.
    """
    texts = docs.select(F.make_valid_utf8("text"), F.col("lang").cast("string"))
    partial_counts = map_partitions(
        texts, _count_bins, "lang string, bin int, word string, n long"
    )
    with save(
        partial_counts.groupBy("lang", "bin", "word").agg(F.sum("n").alias("n"))
    ) as counts:
        sorted_bins = F.sort_array(F.collect_list(F.struct("bin", "n")))["n"]
        totals = (
            counts.filter("bin IS NOT NULL")
            .groupBy("lang")
            .agg(sorted_bins.alias("bins"))
        )
        n_words = F.element_at("bins", -1)
        bins_by_lang = dict(
            totals.filter(n_words > 0)
            .orderBy(n_words.desc(), "lang")
            .take(most_languages)
        )
        candidate_words = counts.filter(
            F.col("word").isNotNull() & null_safe_isin("lang", bins_by_lang)
        )
        top_words = top_n_per_group(
            candidate_words, ["lang"], [F.desc("n"), "word"], common_words, "rank"
        )
        top_word_rows = sorted(top_words.collect(), key=lambda row: row.rank)
    profiles = []
    for lang, (*class_sqrt_sums, total_words) in bins_by_lang.items():
        count_by_word = {row.word: row.n for row in top_word_rows if row.lang == lang}
        word_counts = (
            *count_by_word.values(),
            total_words - sum(count_by_word.values()),
        )
        class_weights = tuple(float(sqrt_sum) ** 2 for sqrt_sum in class_sqrt_sums)
        profiles.append(
            LanguageProfile(lang, class_weights, tuple(count_by_word), word_counts)
        )
    return profiles


def score_documents(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts for ``text``, its distances to the nearest profile and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` is true if the text is too short or too repetitive.

    The nearest profile, ``profile_lang``, is inferred from the text, so a wrong or null ``lang`` has
    no effect. Null text is treated as empty: its counts are 0, its distances are null, and it is
    rejected. With no profiles, only the base rules apply. Duplicate rows get the same result.
    """
    return with_computed_columns(
        docs,
        partial(_score_texts, profiles, limits),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, "
        "profile_lang string, class_distance double, word_distance double",
        F.make_valid_utf8("text"),
    )


def jensen_shannon(counts: np.ndarray, expected: Sequence[float]) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each row of ``counts`` from ``expected``."""
    observed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected_probs = np.broadcast_to(
        np.divide(expected, sum(expected)), observed_probs.shape
    )
    mixture = (observed_probs + expected_probs) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        ratios = np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
        return (probs * np.log2(ratios)).sum(axis=1)

    return np.sqrt(
        np.clip(
            (kl_divergence(observed_probs) + kl_divergence(expected_probs)) / 2, 0, 1
        )
    )


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield character class bins, a total-words bin and word counts for each batch and language."""
    for batch in batches:
        all_texts, langs = batch.columns
        for lang in langs.unique().to_pylist():
            texts = all_texts.filter(pc.is_in(langs, pa.array([lang], langs.type)))
            bins = np.zeros(len(_CLASSES) + 1, np.int64)
            partial_counts = []
            for chunk in batch_slices(texts, _MAX_BATCH_BYTES, _MAX_BATCH_ROWS):
                words = Words.of(texts[chunk])
                class_counts = _count_char_classes(texts[chunk])
                sqrt_weights = np.sqrt(
                    class_counts * class_counts.sum(axis=1, keepdims=True)
                ).astype(np.int64)
                bins += [*sqrt_weights.sum(axis=0), len(words.ids)]
                word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                partial_counts.append(
                    pa.table(
                        {"word": _normalize_words(words.vocabulary), "n": word_counts}
                    )
                )
            yield [lang] * len(bins), range(len(bins)), [None] * len(bins), bins
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("word", False)
                .aggregate([("n", "sum")])
            )
            totals = totals.filter(
                pc.match_substring_regex(totals["word"], r"^[\pL\pM']+$")
            )
            for rows in totals.to_batches():
                yield pa.repeat(lang, len(rows)), pa.nulls(len(rows)), *rows.columns


def _score_texts(
    profiles: Sequence[LanguageProfile], limits: QualityThresholds, texts: pa.Array
) -> Columns:
    words = Words.of(texts)
    class_counts = _count_char_classes(texts)
    n_words = words.per_text()
    n_chars = class_counts.sum(axis=1)
    n_repeated = words.per_text(words.in_repeated_windows(_REPEAT_WINDOW))
    too_repetitive = 100 * n_repeated > limits.most_repeated_percent * n_words
    base_failed = (n_words < limits.least_words) | too_repetitive
    n_dup_lines = [
        _count_duplicate_lines(text or b"") for text in texts.cast("binary").to_pylist()
    ]
    base_metrics = (
        n_words,
        n_chars - class_counts[:, _SPACE],
        class_counts[:, _NOISE],
        n_dup_lines,
        n_repeated,
    )
    if not profiles:
        return *base_metrics, base_failed, ~base_failed, *[pa.nulls(len(texts))] * 3

    normalized_vocab = _normalize_words(words.vocabulary)
    class_dists = np.array(
        [jensen_shannon(class_counts, profile.class_weights) for profile in profiles]
    )
    word_dists = np.array(
        [_word_distances(words, normalized_vocab, profile) for profile in profiles]
    )
    nearest = (class_dists**2 + word_dists**2).argmin(axis=0)
    class_dists, word_dists = (
        dists[nearest, np.arange(len(texts))] for dists in (class_dists, word_dists)
    )
    n_word_bins = np.array([len(profile.word_counts) for profile in profiles])[nearest]
    is_class_outlier = _exceeds_threshold(
        class_dists, limits.class_distance, len(_CLASSES), n_words
    )
    is_word_outlier = _exceeds_threshold(
        word_dists, limits.word_distance, n_word_bins, n_words
    )
    is_outlier = is_class_outlier & (n_chars >= limits.class_guard_chars)
    is_outlier |= is_word_outlier & (n_words >= limits.word_guard_words)
    langs = np.array([profile.lang for profile in profiles], object)[nearest]
    profile_columns = (
        pa.array(values, mask=n_words == 0)
        for values in (langs, class_dists, word_dists)
    )
    return *base_metrics, base_failed, ~base_failed & ~is_outlier, *profile_columns


def _exceeds_threshold(
    distances: np.ndarray,
    threshold: float,
    n_bins: np.ndarray | int,
    sample_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the distances that exceed the threshold, allowing for sampling noise.

    The squared distance of a sample of size n from its source distribution is approximately
    chi-squared / (8 * ln(2) * n).
    """
    chi_squared = n_bins + 3 * np.sqrt(2 * n_bins)
    return distances**2 > threshold**2 + chi_squared / (
        8 * np.log(2) * np.maximum(sample_sizes, 1)
    )


def _word_distances(
    words: Words, normalized_vocab: pa.Array, profile: LanguageProfile
) -> np.ndarray:
    n_bins = len(profile.word_counts)
    word_to_bin = (
        pc.index_in(normalized_vocab, pa.array(profile.words, normalized_vocab.type))
        .fill_null(n_bins - 1)
        .to_numpy()
    )
    counts = np.bincount(
        words.owners * n_bins + word_to_bin[words.ids], minlength=words.texts * n_bins
    )
    return jensen_shannon(counts.reshape(-1, n_bins), profile.word_counts)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _WORD_TRIM_CHARS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    code_points, lengths = arrays.flatten_code_points(texts)
    bins = np.repeat(
        np.arange(len(texts)) * len(_CLASSES), lengths
    ) + _char_class_table().take(code_points)
    return np.bincount(bins, minlength=len(texts) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )


@cache
def _char_class_table() -> np.ndarray:
    @cache
    def get_char_class(category: str) -> int:
        return _CATEGORY_TO_CLASS.get(
            category, _CATEGORY_TO_CLASS.get(category[0], _OTHER)
        )

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_char_class, categories), np.uint8)
    table[list(map(ord, _WHITESPACE))] = _SPACE
    table[list(map(ord, _NOISE_SYMBOLS))] = _NOISE
    return table
