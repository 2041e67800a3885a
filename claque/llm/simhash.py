"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Identical fingerprints are deduplicated first. Two fingerprints that differ in at most d bits match
in one of d + 1 bands, so there is one table per band, with the fingerprints rotated to start with
that band. The tables are sorted by Gray rank, which makes each *cell* (a bucket of equal band
values) contiguous, and split into fixed-size blocks. Each block is searched with a ``GrayIndex``.
When a cell spans several blocks, its *pieces* (one per block) form the top level of the index: each
is summarized by its common bits, and only pieces whose common bits are within distance d are
compared in a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claque.llm.classes import UnionFind, compute_component_min
from claque.llm.gray_index import GrayIndex, gray_rank, common_bits_mask
from claque.llm.tasks import repartition_if_small, with_computed_columns
from claque.operators.columns import alias_columns, unique_column_name
from claque.operators.ordering import top_n_per_group
from claque.operators.skew import join_lookup
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import keeps_only_its_result, save

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching within Hamming ``distance``.

    ``block_size`` caps how many fingerprints a task indexes at once; it does not affect results.
    """

    shingle_words: int = 3
    distance: int = 3
    block_size: int = 1 << 15

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.distance < 64 or self.block_size < 1:
            raise ValueError(f"Invalid settings: {self}")

    def fingerprint(self, text: bytes) -> int:
        """Return the strict bitwise majority of the shingles' XXH64 hashes as a signed long.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is
        treated as one shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        votes, total = np.zeros(64, np.int64), 0
        for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLE_BATCH_SIZE):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
            votes += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
            total += len(hashes)
        return int.from_bytes(np.packbits(2 * votes > total).tobytes(), signed=True)

    @keeps_only_its_result
    def classes(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a cluster of near-duplicates.

        Returns one row per document: ``doc_id``, ``text_hash``, ``fingerprint`` and ``first``.
        ``first`` holds the ID and text hash of the canonical document, the one with the smallest ID
        in the connected component. Null text is treated as empty. Rows with a null ID match as
        usual but sort last, different texts with the same ID are distinguished by their hash, and
        duplicate rows are preserved.
        """
        texts = repartition_if_small(docs).select("doc_id", "text")
        fingerprinted = with_computed_columns(
            texts.withColumn("text_hash", F.xxhash64("text")),
            lambda batch: [
                [self.fingerprint(text or b"") for text in batch.to_pylist()]
            ],
            "fingerprint long",
            F.col("text").cast("binary"),
        )
        members = save(fingerprinted.drop("text")).rows
        doc_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
        by_fingerprint = members.groupBy(F.col("fingerprint").alias("node"))
        nodes = save(by_fingerprint.agg(F.min(doc_key).alias("first"))).rows
        component_mins = compute_component_min(
            nodes, save(self.links(nodes)).rows, "first"
        )
        canonical = nodes.join(component_mins, "node", "left").select(
            *alias_columns(
                fingerprint=F.col("node"), first=F.coalesce("least", "first")
            )
        )
        return join_lookup(members, canonical, "fingerprint").select(
            *members.columns, "first"
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per cluster: the ``first`` document from ``classes``."""
        id_key, hash_key, rank_col = (
            unique_column_name(stem, docs) for stem in ("id", "hash", "place")
        )
        canonical = self.classes(docs).filter(
            "doc_id <=> first.doc_id AND text_hash = first.text_hash"
        )

        def build_join_keys(text_hash: Column) -> dict[str, Column]:
            return {
                id_key: F.zeroifnull("doc_id"),
                hash_key: F.xxhash64("doc_id", text_hash),
            }

        tiebreaker = F.xxhash64(F.struct(docs.colRegex("`(?!text$).*`")).cast("string"))
        keyed = docs.withColumns(
            build_join_keys(F.xxhash64("text")) | {rank_col: tiebreaker}
        )
        deduped = top_n_per_group(keyed, [id_key, hash_key], [rank_col], 1, rank_col)
        canonical_keys = canonical.select(
            *alias_columns(**build_join_keys(F.col("text_hash")))
        )
        return deduped.join(canonical_keys, [id_key, hash_key], "left_semi").drop(
            id_key, hash_key, rank_col
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough (``source``, ``target``) edges to connect all near-duplicate fingerprints.

        Fingerprints are read from the ``node`` column, which must be unique.
        """
        rotations = (
            _rotate_left(F.col("node"), band * self._band_bits) for band in self._bands
        )
        sorted_codes = (
            fingerprints.select(F.posexplode(F.array(*rotations)).alias("band", "code"))
            .orderBy("band", gray_rank(F.col("code")))
            .withColumn("place", F.monotonically_increasing_id())
        )
        block_results = map_partitions(
            sorted_codes,
            self._search_blocks,
            "source array<long>, target array<long>, pieces array<struct<"
            "piece: long, band: int, cell: long, mask: long, pattern: long, codes: binary>>",
        )
        blocks = save(block_results).rows
        block_edges = blocks.select(F.inline(F.arrays_zip("source", "target")))
        pairs = self._near_pieces(blocks.select(F.inline("pieces")))
        return block_edges.union(
            map_partitions(pairs, self._search_pairs, "source long, target long")
        )

    @property
    def _bands(self) -> range:
        return range(self.distance + 1)

    @property
    def _band_bits(self) -> int:
        return 64 // len(self._bands)

    def _near_pieces(self, pieces: DataFrame) -> DataFrame:
        """Return the codes of same-cell piece pairs whose common bits are within ``distance``."""
        summaries = pieces.select("band", "cell", F.struct("piece", "mask", "pattern"))
        left, right = F.col("left"), F.col("right")
        diff_bits = left.pattern.bitwiseXOR(right.pattern).bitwiseAND(left.mask)
        pairs = (
            summaries.toDF("band", "cell", "left")
            .join(summaries.toDF("band", "cell", "right"), ["band", "cell"])
            .filter(left.piece < right.piece)
            .filter(F.bit_count(diff_bits.bitwiseAND(right.mask)) <= self.distance)
            .select("band", *alias_columns(left=left.piece, right=right.piece))
        )
        for side in ("left", "right"):
            codes = pieces.select("piece", "codes").toDF(side, f"{side}_codes")
            pairs = pairs.join(codes.hint("merge"), side)
        return pairs.select("band", "left_codes", "right_codes")

    def _search_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each block's internal edges and its first and last cells, which may span blocks."""
        for band, first_row_id, codes in _blocks(batches, self.block_size):
            sources, targets = self._connect(band, codes, slice(None), slice(None))
            signed = codes.view(np.int64)
            cells = signed >> (64 - self._band_bits)
            pieces = []
            for cell in {cells[0], cells[-1]}:
                idx = np.flatnonzero(cells == cell)
                summary = (common_bits_mask(signed[idx]), signed[idx[0]])
                pieces.append(
                    (first_row_id + idx[0], band, cell, *summary, codes[idx].tobytes())
                )
            yield [sources], [targets], [pieces]

    def _search_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for band, *sides in zip(*batch.columns):
                left, right = (np.frombuffer(side.as_py(), np.uint64) for side in sides)
                codes = np.concatenate([left, right])
                yield self._connect(
                    band.as_py(), codes, slice(len(left)), slice(len(left), None)
                )

    def _connect(
        self, band: int, codes: np.ndarray, index_slice: slice, query_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the matches between two slices, as fingerprint pairs."""
        forest = UnionFind(len(codes))
        positions = np.arange(len(codes))
        cell_mask = 2**64 - 2 ** (64 - self._band_bits)
        index = GrayIndex(codes[index_slice])
        for query_idx, match_idx in index.search(
            codes[query_slice], self.distance, cell_mask
        ):
            forest.link(
                positions[query_slice][query_idx], positions[index_slice][match_idx]
            )
        shift = band * self._band_bits
        return forest.links(
            (codes >> shift | codes << (64 - shift) % 64).view(np.int64)
        )


def _rotate_left(code: Column, bits: int) -> Column:
    return F.shiftleft(code, bits).bitwiseOR(
        F.shiftrightunsigned(code, (64 - bits) % 64)
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (band, first row ID, codes) for each single-band block of at most ``size`` codes."""

    def get_first_block(rows: np.ndarray) -> tuple[int, int, np.ndarray]:
        bands, codes, row_ids = rows[:, :size]
        return int(bands[0]), int(row_ids[0]), codes[bands == bands[0]].view(np.uint64)

    buffer = np.empty((3, 0), np.int64)
    while True:
        while buffer.shape[1] < size and (batch := next(batches, None)) is not None:
            buffer = np.hstack([buffer, np.vstack(batch.columns)])
        if not buffer.shape[1]:
            return
        yield (block := get_first_block(buffer))
        buffer = buffer[:, len(block[2]) :]
