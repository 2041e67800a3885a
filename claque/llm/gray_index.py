"""A hierarchical index for Hamming range search over 64-bit codes, based on Tang et al. (2015).

In Gray order, adjacent codes differ in few bits. Each node covers a run of codes and stores their
common bits, excluding those already stored by an ancestor. A search accumulates the Hamming
distance to these patterns as it descends and prunes a subtree once the threshold is exceeded.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 15


def gray_rank(code: Column) -> Column:
    """Return a sort key that orders 64-bit codes by their rank in the reflected Gray code."""

    def xor_shift(bits: Column, shift: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftrightunsigned", bits, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift).bitwiseXOR(
        -(2**63)
    )


def common_bits_mask(codes: np.ndarray) -> np.integer:
    """Return a mask of the bits that are identical across all codes."""
    return ~np.bitwise_or.reduce(codes ^ codes[0])


class GrayIndex:
    """An index over unsigned codes. Searches are exact in any order, and fast in Gray order."""

    def __init__(self, codes: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns, masks = codes, ~np.zeros_like(codes)
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            parents = np.arange(len(patterns)) // _FAN_OUT
            matching_bits = masks & ~(patterns ^ patterns[group_starts][parents])
            common_masks = np.bitwise_and.reduceat(matching_bits, group_starts)
            self._levels.append((patterns, masks & ~common_masks[parents]))
            patterns = patterns[group_starts]
            masks = common_masks
        self._levels.append((patterns, masks))

    def search(
        self, queries: np.ndarray, max_distance: int, fixed_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, code) indices for pairs within ``max_distance`` bits.

        Pairs must also match exactly on the bits set in ``fixed_bits``.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(len(self._levels) - 1, np.arange(len(queries)), zeros, zeros)]
        while stack:
            level, query_ids, nodes, distances = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (queries[query_ids] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & fixed_bits == 0)
            )
            if level == 0:
                yield query_ids[candidates], nodes[candidates]
                continue
            for start in range(0, len(candidates), _VISITS_PER_BATCH):
                parents = np.repeat(
                    candidates[start : start + _VISITS_PER_BATCH], _FAN_OUT
                )
                children = (
                    nodes[parents] * _FAN_OUT + np.arange(len(parents)) % _FAN_OUT
                )
                in_bounds = children < len(self._levels[level - 1][0])
                parents = parents[in_bounds]
                stack.append(
                    (
                        level - 1,
                        query_ids[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )
