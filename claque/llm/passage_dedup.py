"""Deduplicate passages across a corpus, keeping the first occurrence of each.

A *window* is a substring of ``length`` bytes. Identical windows are adjacent in a suffix array, but
a single array over the whole corpus is infeasible, so windows are sharded by their *anchor*
(minimizer), the minimum hash of their short substrings. Identical windows have the same anchor.
Consecutive windows usually do too, so they are shuffled together as a *passage*.

1. Shuffle only the anchors to find candidate ranges: windows whose anchor occurs more than once.
2. Extract the passages in those ranges and deduplicate identical ones, keeping the earliest.
3. Suffix-sort each shard of passages in external memory to find the first occurrence of each
   window.
4. Remove all other windows in the candidate ranges from their texts.

Hashes are only used for sharding. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claque.llm import arrays
from claque.llm.induced_sort import sort_suffixes
from claque.llm.spill import Spill, SpillableArray
from claque.llm.tasks import batch_slices, repartition_if_small, with_computed_columns
from claque.operators.columns import alias_columns, unique_column_name
from claque.plans.sizing import shuffle_partitions
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import checkpoint_and_free, new_scratch_path
from claque.sources.files import qualify_path

_HASH_FACTOR = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15
_TEXT_BYTES_PER_BATCH = 1 << 23
_PASSAGES_PER_SHARD = 1 << 17
_MAX_SHARDS = 1 << 19
# A position is packed into one integer: text index in the high bits, byte offset in the low bits.
# A range is packed likewise: window count in the high bits, start offset in the low bits.
_OFFSET_BITS = 32
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


class _Passages(NamedTuple):
    """Ranges of window start offsets in a batch of texts, each with its text index and anchor."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray) -> "_Passages":
        return _Passages(*(column[indices] for column in self))


def deduplicate_passages(
    docs: DataFrame,
    length: int = 100,
    memory_bytes: int = 24 << 20,
    passages_per_anchor: int = 100_000,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Windows may overlap, never span
    documents, and are matched against the original input. Adds ``removed``, the maximal removed
    byte ranges [start, stop), and ``kept``, the remaining UTF-8 bytes. A range boundary can fall
    inside a multi-byte character.

    Each queue and array in a task buffers up to ``memory_bytes``, then spills to the shared
    directory. Skewed anchors, those with more than ``passages_per_anchor`` passages, are sharded
    by individual window.

    Null texts are treated as empty. Rows with a null ID are excluded from matching and left intact.
    Identical rows count as one document and get the same result; different texts with the same ID
    are ordered by their hash.
    """
    if length < 1:
        raise ValueError("A window needs at least one byte")
    spark = docs.sparkSession
    version_col, ranges_col, marks_col = (
        unique_column_name(name, docs) for name in ("version", "shared", "marks")
    )
    text_bytes = F.col("text").cast("binary")
    doc_id = F.col("doc_id").cast("long")

    texts_df = (
        repartition_if_small(docs).filter(doc_id.isNotNull()).select(doc_id, text_bytes)
    )
    candidates_df = checkpoint_and_free(
        _find_candidate_ranges(texts_df, length, passages_per_anchor)
    )
    num_passages = candidates_df.agg(F.zeroifnull(F.sum(F.size("ranges")))).first()[0]
    num_shards = max(
        shuffle_partitions(spark), min(num_passages // _PASSAGES_PER_SHARD, _MAX_SHARDS)
    )
    ranges_df = candidates_df.select("doc_id", F.col("ranges").alias(ranges_col))
    with_ranges_df = docs.join(ranges_df.hint("merge"), "doc_id", "left")
    passages_df = map_partitions(
        with_ranges_df.select(text_bytes, doc_id, F.hash("text"), ranges_col),
        partial(
            _extract_passages,
            length,
            _find_skewed_anchors(candidates_df, 2 * num_shards),
        ),
        "anchor long, passage binary, doc_id long, version int, start int",
    )
    sharded_df = (
        passages_df.repartition(num_shards, "anchor")
        .groupBy("anchor", "passage")
        .agg(F.min(F.struct("doc_id", "version", "start")).alias("place"))
        .select(
            "passage", "place.*", F.count("*").over(Window.partitionBy("anchor")) > 1
        )
        .sortWithinPartitions("doc_id", "version", "start")
    )
    spill_factory = partial(
        Spill, qualify_path(spark, new_scratch_path(spark, "suffixes")), memory_bytes
    )
    marks_df = map_partitions(
        sharded_df,
        partial(_mark_shard_duplicates, length, spill_factory),
        "doc_id long, version int, start int, stop int, weight int",
    )
    doc_marks_df = marks_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*marks_df.columns[1:])).alias(marks_col)
    )
    with_marks_df = with_ranges_df.join(doc_marks_df.hint("merge"), "doc_id", "left")
    return with_computed_columns(
        with_marks_df.withColumn(version_col, F.hash("text")),
        partial(_remove_windows, length),
        "removed array<struct<start: int, stop: int>>, kept binary",
        text_bytes,
        F.col(ranges_col),
        F.filter(marks_col, lambda mark: mark["version"] == F.col(version_col)),
    ).drop(version_col, ranges_col, marks_col)


def _find_candidate_ranges(
    texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return, per document ID, the ``ranges`` of windows whose anchor is not unique.

    Every anchor with more than ``skew_threshold`` passages appears in the ``crowded`` column of at
    least one row.
    """
    anchors_df = map_partitions(
        texts,
        partial(_emit_anchors, length),
        "anchor long, uses int, doc_id long, range long",
    )
    counts_df = anchors_df.withColumn(
        "uses", F.sum("uses").over(Window.partitionBy("anchor"))
    )
    skewed_anchor = F.when(F.col("uses") > skew_threshold, F.struct("anchor", "uses"))
    aggregations = alias_columns(
        ranges=F.collect_list("range"), crowded=F.collect_list(skewed_anchor)
    )
    return counts_df.filter("uses > 1").groupBy("doc_id").agg(*aggregations)


def _find_skewed_anchors(candidates_df: DataFrame, max_anchors: int) -> np.ndarray:
    """Return up to ``max_anchors`` of the most frequent skewed anchors.

    Any anchor beyond that limit accounts for less than ``1 / max_anchors`` of the passages.
    """
    skewed_df = (
        candidates_df.select(F.inline("crowded"))
        .distinct()
        .orderBy(F.desc("uses"), "anchor")
    )
    return skewed_df.limit(max_anchors).toArrow()["anchor"].to_numpy()


def _emit_anchors(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the anchor, count, document ID and range of each passage, without its bytes.

    An anchor's first passage in a batch carries the batch's count. The rest are known repeats and
    are salted to avoid skew, so each batch sends only one row to that anchor's task.
    """
    for batch in batches:
        doc_ids, texts = batch.columns
        passages = _split_into_passages(texts, length)
        order = np.argsort(passages.anchor)
        counts = arrays.run_lengths(passages.anchor[order])
        salts = np.empty_like(order)
        anchor_counts = np.empty_like(order)
        salts[order], anchor_counts[order] = arrays.get_local_indices(
            counts
        ), np.repeat(counts, counts)
        ranges = (passages.stop - passages.start) << _OFFSET_BITS | passages.start
        yield passages.anchor + salts, np.where(salts, 2, anchor_counts), doc_ids.take(
            passages.text
        ), ranges


def _extract_passages(
    length: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the passages in the candidate ranges with their bytes, deduplicated per batch slice."""
    for batch in batches:
        for chunk in batch_slices(batch.column(0), _TEXT_BYTES_PER_BATCH, len(batch)):
            texts, doc_ids, versions, candidate_ranges = batch[chunk].columns
            data, offsets = arrays.flatten_bytes(texts)
            starts, stops = _merge_candidate_ranges(
                candidate_ranges, np.diff(offsets), length
            )
            rows = starts >> _OFFSET_BITS
            start_offsets = starts & _OFFSET_MASK
            order = np.lexsort([start_offsets, versions.take(rows), doc_ids.take(rows)])
            rows = rows[order]
            start_offsets = start_offsets[order]
            window_counts = (stops - starts)[order]
            region_starts = offsets[rows] + start_offsets
            regions = arrays.extract_ranges(
                data, region_starts, region_starts + window_counts + length - 1
            )
            passages, passage_bytes = _drop_identical_passages(
                _split_into_passages(regions, length), regions, length
            )
            if np.isin(passages.anchor, crowded).any():
                passages = _split_skewed_passages(passages, crowded, regions, length)
                passages, passage_bytes = _drop_identical_passages(
                    passages, regions, length
                )
            rows = rows[passages.text]
            starts = start_offsets[passages.text] + passages.start
            yield passages.anchor, passage_bytes, doc_ids.take(rows), versions.take(
                rows
            ), starts


def _get_passage_bytes(passages: _Passages, texts: pa.Array, length: int) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    text_starts = offsets[passages.text]
    return arrays.extract_ranges(
        data, text_starts + passages.start, text_starts + passages.stop + length - 1
    )


def _drop_identical_passages(
    passages: _Passages, texts: pa.Array, length: int
) -> tuple[_Passages, pa.Array]:
    """Deduplicate passages by content, returning the first occurrences and their bytes."""
    encoded = _get_passage_bytes(passages, texts, length).dictionary_encode()
    _, first_indices = np.unique(encoded.indices, return_index=True)
    return passages.take(first_indices), encoded.dictionary


def _split_skewed_passages(
    passages: _Passages, crowded: np.ndarray, texts: pa.Array, length: int
) -> _Passages:
    """Split passages with skewed anchors into single windows, each anchored by its full hash."""
    is_skewed = np.isin(passages.anchor, crowded)
    split_counts = np.where(is_skewed, passages.stop - passages.start, 1)
    result = passages.take(arrays.get_parent_indices(split_counts))
    is_split = np.repeat(is_skewed, split_counts)
    result.start[is_split] += arrays.get_local_indices(split_counts)[is_split]
    result.stop[is_split] = result.start[is_split] + 1
    windows = _get_passage_bytes(result.take(is_split), texts, length).to_pylist()
    result.anchor[is_split] = np.fromiter(
        map(xxh64_intdigest, windows), np.uint64
    ).view(np.int64)
    return result


def _mark_shard_duplicates(
    length: int, new_spill: partial[Spill], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield weighted window ranges: -1 for every passage, plus +1 for its duplicate windows.

    Passages arrive in corpus order, so a window's first occurrence has the lowest position. A
    passage with a unique anchor has nothing to be compared with and skips the suffix sort.
    """
    with new_spill() as spill:
        text = SpillableArray(spill)
        passage_ids = SpillableArray(spill)
        locations = SpillableArray(spill)
        for batch in batches:
            passages, *location_columns, has_shared_anchor = batch.columns
            doc_ids, versions, starts = (
                column.to_numpy() for column in location_columns
            )
            window_counts = pc.binary_length(passages).to_numpy() - length + 1
            yield doc_ids, versions, starts, starts + window_counts, np.full(
                len(batch), -1
            )

            rows = np.flatnonzero(has_shared_anchor)
            data, offsets = arrays.flatten_bytes(passages.take(rows))
            run_values = np.column_stack(
                [len(locations) + np.arange(len(rows)), np.full_like(rows, -1)]
            )
            run_lengths = np.column_stack(
                [window_counts[rows], np.full_like(rows, length - 1)]
            )
            shifts = starts[rows] - (len(text) + offsets[:-1])
            passage_ids.append(np.repeat(run_values.ravel(), run_lengths.ravel()))
            locations.append(np.column_stack([doc_ids[rows], versions[rows], shifts]))
            text.append(data)
        for positions in _find_duplicate_windows(text, passage_ids, length):
            matched_ids = passage_ids.gather(positions)
            is_range_start = arrays.is_run_start(matched_ids) | arrays.is_run_start(
                positions - np.arange(len(matched_ids))
            )
            doc_ids, versions, shifts = locations.gather(matched_ids[is_range_start]).T
            starts, sizes = positions[is_range_start] + shifts, arrays.run_lengths(
                np.cumsum(is_range_start)
            )
            yield doc_ids, versions, starts, starts + sizes, np.ones_like(sizes)


def _find_duplicate_windows(
    text: SpillableArray, passage_ids: SpillableArray, length: int
) -> Iterator[np.ndarray]:
    """Yield sorted batches of the positions of all windows that duplicate an earlier window."""
    carryover = np.empty(0, np.int64)
    for batch in sort_suffixes(text, length):
        positions = np.concatenate([carryover, batch[:, 0]])
        is_group_start = np.concatenate(
            [np.ones(len(carryover), bool), batch[:, 1] < length]
        )
        groups = np.cumsum(is_group_start)
        last_group = groups[-1]
        candidates = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], False))
        )
        candidates = candidates[passage_ids.gather(positions[candidates]) >= 0]
        candidates = candidates[np.lexsort([positions[candidates], groups[candidates]])]
        positions = positions[candidates]
        groups = groups[candidates]
        is_first = arrays.is_run_start(groups)
        carryover = positions[is_first & (groups == last_group)]
        if not is_first.all():
            yield np.sort(positions[~is_first])


def _remove_windows(
    length: int, texts: pa.Array, shared: pa.Array, marks: pa.Array
) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    starts, stops = _merge_candidate_ranges(shared, np.diff(offsets), length)
    rows = arrays.get_parent_indices(arrays.list_lengths(marks)) << _OFFSET_BITS
    marks = marks.flatten()
    starts, stops = _find_covered_ranges(
        np.concatenate([starts, rows + marks.field("start").to_numpy()]),
        np.concatenate([stops, rows + marks.field("stop").to_numpy()]),
        np.concatenate([np.ones_like(starts), marks.field("weight").to_numpy()]),
    )
    starts, stops = _find_covered_ranges(
        starts, stops + length - 1, np.ones_like(starts)
    )
    rows = starts >> _OFFSET_BITS
    starts = starts & _OFFSET_MASK
    stops = stops & _OFFSET_MASK

    boundaries = (np.column_stack([starts, stops]) + offsets[rows, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    deduplicated = arrays.split_at_offsets(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.ListArray.from_arrays(span_offsets, removed_spans), deduplicated


def _merge_candidate_ranges(
    shared: pa.Array, text_lengths: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Clip each text's candidate ranges to its windows and merge adjacent or overlapping ones."""
    rows = arrays.get_parent_indices(arrays.list_lengths(shared))
    ranges = shared.flatten().to_numpy()
    window_counts = np.maximum(text_lengths - length + 1, 0)[rows]
    start_offsets = ranges & _OFFSET_MASK
    starts, stops = (
        (rows << _OFFSET_BITS) + np.minimum(offsets, window_counts)
        for offsets in (start_offsets, start_offsets + (ranges >> _OFFSET_BITS))
    )
    return _find_covered_ranges(starts, stops, np.ones_like(starts))


def _find_covered_ranges(
    starts: np.ndarray, stops: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges over which the input ranges have a positive total weight."""
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, stops]), return_inverse=True
    )
    coverage = np.cumsum(
        np.bincount(endpoint_indices, np.concatenate([weights, -weights]))
    )
    boundaries = endpoints[np.diff(coverage > 0, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def _split_into_passages(texts: pa.Array, length: int) -> _Passages:
    """Group each text's windows into passages, splitting wherever the anchor position changes."""
    data, offsets = arrays.flatten_bytes(texts)
    change_positions, anchors = _find_anchor_changes(data, length)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_positions, offsets, ends]))
    boundaries = boundaries[arrays.is_run_start(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < ends[rows])
    rows = rows[valid_indices]
    starts = boundaries[valid_indices]
    stops = boundaries[valid_indices + 1]
    passage_anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]
    return _Passages(
        rows,
        starts - offsets[rows],
        stops - offsets[rows],
        passage_anchors.view(np.int64),
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the leftmost minimizer changes, and its hash at each.

    Identical windows have their minimizer at the same offset, so they never share a passage.
    """
    width = 1 << max((length // 3).bit_length() - 1, 0)
    hashes_per_window = length - width + 1
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length], width
        )
        min_hashes, span = hashes, 1
        while span < hashes_per_window:
            step = min(span, hashes_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        has_changed = arrays.is_run_start(min_hashes)
        has_changed[1:] |= (hashes[: len(min_hashes)] == min_hashes)[:-1]
        has_changed[0] = batch_start == 0
        change_indices = np.flatnonzero(has_changed)
        change_positions.append(batch_start + change_indices)
        anchors.append(min_hashes[change_indices])
    return np.concatenate(change_positions), np.concatenate(anchors)


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each ``width``-byte substring.

    ``width`` must be a power of two.
    """
    hashes, span = np.add(data, 1, dtype=np.uint64), 1
    while span < width:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_FACTOR, span, 2**64)) + hashes[span:]
        )
        span *= 2
    return hashes * np.uint64(_HASH_FACTOR)
