"""Tokenize text into words on ASCII whitespace, in Spark expressions and inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claque.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``ids`` index into ``vocabulary``, and ``owners`` holds the index of each word's source text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words; a null text has no words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_idx = arrays.get_parent_indices(arrays.list_lengths(tokens))
        is_word = ids != encoded.dictionary.index("").as_py()
        return cls(encoded.dictionary, ids[is_word], text_idx[is_word], len(texts))

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or its sum of ``values`` (one integer per word)."""
        return np.bincount(self.owners, values, self.texts).astype(np.int64)

    def in_repeated_windows(self, size: int) -> np.ndarray:
        """Return a mask of words covered by an n-gram of ``size`` words repeated in its text."""
        starts = np.arange(len(self.ids))
        ngram_ids = self.owners
        ends = np.cumsum(self.per_text())
        for offset in range(size):
            in_bounds = starts + offset < ends[self.owners[starts]]
            starts = starts[in_bounds]
            ngram_ids = (
                ngram_ids[in_bounds] * len(self.vocabulary) + self.ids[starts + offset]
            )
            if offset or size == 1:
                _, ngram_ids, counts = np.unique(
                    ngram_ids, return_inverse=True, return_counts=True
                )
                is_repeated = counts[ngram_ids] > 1
                starts = starts[is_repeated]
                ngram_ids = ngram_ids[is_repeated]
        covered = np.zeros(len(self.ids), bool)
        covered[starts[:, None] + np.arange(size)] = True
        return covered
