"""Identify languages with a string kernel and kernel ridge regression (Ionescu et al., 2014).

The kernel counts the character n-grams that two texts have in common, for all n up to a maximum,
normalised to 1 for identical texts. The Nyström approximation represents each text by its kernel
values against a few *landmark* texts, and a one-vs-rest ridge regression is fitted per language.
The landmark coefficients are then converted to n-gram weights, so scoring a batch of texts takes a
single product of its sparse presence matrix and the weight matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.llm import arrays
from claque.llm.tasks import batch_slices, with_computed_columns
from claque.operators.ordering import top_n_per_group
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import save, scratch_scope

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of text length.
_GRAM_BITS = 20
_TEXTS_PER_BATCH = 1 << (32 - _GRAM_BITS)
_CHARS_PER_BATCH = 1 << 16
_ROWS_PER_PRODUCT = 64
_GRAMS_PER_PRODUCT = 1 << 14
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per entry of the sorted ``grams`` and one column per language.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


@scratch_scope()
def train(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 1e-3,
    most_languages: int = 128,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    For each of the ``most_languages`` largest languages, samples the ``texts_per_language``
    distinct, untruncated texts with the lowest hashes, so duplicates and row order do not affect
    the sample. The ``landmarks`` are split evenly across languages. Rows with a null language or
    no letters are ignored; if no rows remain, the model is empty.
    """
    sample_df, languages = _sample_per_language(
        labelled, texts_per_language, most_languages
    )
    if not languages:
        return LanguageModel(
            (), longest_gram, np.empty(0, np.uint32), np.empty((0, 0), np.float32)
        )
    ngrams_df = with_computed_columns(
        sample_df,
        partial(_build_ngram_lists, longest_gram),
        "grams array<int>",
        F.make_valid_utf8("text"),
    )
    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    training_df = save(ngrams_df.select("grams", label.alias("label"), "rank")).rows
    landmarks_df = training_df.orderBy("rank", "label").limit(
        max(landmarks, len(languages))
    )
    landmark_ngrams = landmarks_df.toArrow()["grams"].combine_chunks()
    basis = _Landmarks(landmark_ngrams)

    broadcast_basis = labelled.sparkSession.sparkContext.broadcast(basis)
    partial_sums_df = map_partitions(
        training_df,
        partial(_accumulate_normal_equations, broadcast_basis, len(languages)),
        "cell int, value double",
    )
    sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    broadcast_basis.destroy()
    normal_matrix, rhs = np.hsplit(
        sums["value"].to_numpy().reshape(len(basis), -1), [len(basis)]
    )
    penalty = ridge * (basis.kernel(landmark_ngrams) + 1e-6 * np.eye(len(basis)))
    coefficients = np.linalg.solve(normal_matrix + penalty, rhs)
    return LanguageModel(
        tuple(languages), longest_gram, basis.grams, basis.weights(coefficients)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the language that sorts first. Each row is scored independently.
    """
    return with_computed_columns(
        docs,
        partial(_predict, docs.sparkSession.sparkContext.broadcast(model)),
        "lang_pred string, score double",
        F.make_valid_utf8("text"),
        slice_size=1 << 22,
        slice_rows=1 << 16,
    )


def extract_hashed_ngrams(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lower-cased text's distinct n-gram hashes, flattened, and the count per text."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    code_points, lengths = arrays.flatten_code_points(padded)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS, lengths
    )
    unique_keys = np.empty(0, np.uint32)
    for start in range(0, len(code_points), 4 * _CHARS_PER_BATCH):
        chunk = slice(start, start + 4 * _CHARS_PER_BATCH + longest_gram - 1)
        chars = np.maximum(code_points[chunk], ord(" "))
        rows = row_prefixes[chunk]
        keys, hashes = [unique_keys], np.zeros_like(chars)
        for offset in range(min(longest_gram, len(chars))):
            size = len(chars) - offset
            hashes = (
                (hashes[:size] ^ hashes[:size] >> 15) + chars[offset:]
            ) * _HASH_FACTOR
            keys.append(
                (rows[:size] | hashes >> (32 - _GRAM_BITS))[
                    rows[:size] == rows[offset:]
                ]
            )
        unique_keys = np.sort(np.concatenate(keys))
        unique_keys = unique_keys.compress(arrays.is_run_start(unique_keys))
    return unique_keys & ((1 << _GRAM_BITS) - 1), np.bincount(
        unique_keys >> _GRAM_BITS, minlength=len(texts)
    )


class _Landmarks:
    """A bit-packed presence matrix recording which ``grams`` occur in each landmark text."""

    def __init__(self, ngram_lists: pa.Array):
        ngram_counts = arrays.list_lengths(ngram_lists)
        self.grams, rows = np.unique(
            ngram_lists.flatten().to_numpy(), return_inverse=True
        )
        landmark_ids = arrays.get_parent_indices(ngram_counts)
        self._bits = np.zeros((len(self.grams), -(-len(ngram_lists) // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (rows, landmark_ids // 8),
            (0x80 >> landmark_ids % 8).astype(np.uint8),
        )
        self._norms = np.sqrt(ngram_counts)

    def __len__(self) -> int:
        return len(self._norms)

    def kernel(self, ngram_lists: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per n-gram list and one column per landmark."""
        ngram_counts = arrays.list_lengths(ngram_lists)
        ngrams = ngram_lists.flatten().to_numpy()
        in_vocab = np.isin(ngrams, self.grams)
        vocab_indices, columns = np.unique(
            np.searchsorted(self.grams, ngrams[in_vocab]), return_inverse=True
        )
        presence = np.zeros((len(ngram_lists), len(vocab_indices)), bool)
        presence[arrays.get_parent_indices(ngram_counts)[in_vocab], columns] = True
        overlap_counts = np.zeros((len(ngram_lists), len(self)))
        for start in range(0, len(vocab_indices), _GRAMS_PER_PRODUCT):
            chunk = slice(start, start + _GRAMS_PER_PRODUCT)
            overlap_counts += presence[:, chunk].astype(np.float32) @ self._rows(
                vocab_indices[chunk]
            )
        return overlap_counts / np.sqrt(ngram_counts)[:, None] / self._norms

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights."""
        scaled = coefficients / self._norms[:, None]
        starts = range(0, len(self.grams), _GRAMS_PER_PRODUCT)
        chunks = (
            self._rows(slice(start, start + _GRAMS_PER_PRODUCT)) @ scaled
            for start in starts
        )
        return np.vstack([chunk.astype(np.float32) for chunk in chunks])

    def _rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[indices], axis=1, count=len(self)).astype(
            np.float32
        )


def _sample_per_language(
    labelled: DataFrame, sample_size: int, most_languages: int
) -> tuple[DataFrame, list[str]]:
    """Return the sampled texts with their ``rank`` per ``lang``, and the sorted languages."""
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts_df = valid_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("lot")
    )
    hashes_df = save(texts_df.select("lang", "lot").distinct()).rows
    top_languages = (
        hashes_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(most_languages)
    )
    # Hashes are uniform, so a language's lowest ones can be prefiltered with a known threshold.
    threshold_filters = [
        (F.col("lang") == lang)
        & (F.col("lot") / 2.0**64 + 0.5 <= (2 * sample_size + 50) / count)
        for lang, count in top_languages
    ]
    candidates_df = hashes_df.filter(reduce(or_, threshold_filters, F.lit(False)))
    sampled_df = top_n_per_group(candidates_df, ["lang"], ["lot"], sample_size, "rank")
    grouped = texts_df.join(F.broadcast(sampled_df), ["lang", "lot"]).groupBy(
        "lang", "rank"
    )
    return grouped.agg(F.min("text").alias("text")), sorted(
        row.lang for row in top_languages
    )


def _build_ngram_lists(longest_gram: int, texts: pa.Array) -> Columns:
    ngrams, ngram_counts = extract_hashed_ngrams(texts, longest_gram)
    return [
        pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(ngram_counts), ngrams.astype(np.int32)
        )
    ]


def _accumulate_normal_equations(
    basis: Broadcast, languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a partition's partial sum of the matrix [K'K | K'Y] as flat indices and values."""
    total = np.zeros((len(basis.value), len(basis.value) + languages))
    for batch in batches:
        for chunk in batch_slices(batch["grams"], 1 << _GRAM_BITS, _ROWS_PER_PRODUCT):
            kernel = basis.value.kernel(batch["grams"][chunk])
            total += kernel.T @ np.hstack(
                [kernel, np.eye(languages)[batch["label"][chunk]]]
            )
    if total.any():
        yield np.arange(total.size), total.ravel()


def _predict(shared: Broadcast, texts: pa.Array) -> Columns:
    model: LanguageModel = shared.value
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    ngram_to_row = np.full(1 << _GRAM_BITS, -1, np.int32)
    ngram_to_row[model.grams] = np.arange(len(model.grams))
    chunks = batch_slices(texts, _CHARS_PER_BATCH, _TEXTS_PER_BATCH)
    scores = np.vstack(
        [_compute_scores(model, ngram_to_row, texts[chunk]) for chunk in chunks]
    )
    has_letter = np.asarray(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    )
    predictions = np.where(
        has_letter, np.array(model.languages)[scores.argmax(axis=1)], UNDETERMINED
    )
    return predictions, np.clip(scores.max(axis=1), 0, 1) * has_letter


def _compute_scores(
    model: LanguageModel, ngram_to_row: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Multiply the normalised n-gram presence matrix of the texts by the model weights."""
    ngrams, ngram_counts = extract_hashed_ngrams(texts, model.longest_gram)
    rows = ngram_to_row.take(ngrams)
    known_indices = np.flatnonzero(rows >= 0)
    offsets = np.searchsorted(known_indices, arrays.lengths_to_offsets(ngram_counts))
    non_empty = np.flatnonzero(np.diff(offsets))
    scores = np.zeros((len(texts), len(model.languages)))
    scores[non_empty] = np.add.reduceat(
        model.weights.take(rows[known_indices], axis=0), offsets[non_empty]
    )
    return scores / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
