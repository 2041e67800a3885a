"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on SA-IS (Nong, Zhang and Chan, 2009) and eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix
is *L-type* if it is greater than the next one and *S-type* otherwise; an S-type suffix preceded by
an L-type one is *leftmost S-type* (LMS). Given the sorted LMS suffixes, an ascending scan sorts all
L-type suffixes: each suffix popped from a priority queue pushes the one that starts a symbol
earlier. A descending scan then does the same for S-type suffixes. The LMS suffixes are sorted by
recursing on a reduced text of at most half the length, with one name per LMS substring.

Queues hold (key, position, payload) tuples. The key is twice the first symbol, plus one for a
scan's seeds so that they sort after all induced suffixes in the same bucket. The payload
(``_CARRIED``) is the end of the LMS substring during naming, and the LCP with the previous tuple
afterwards.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from claque.llm.arrays import is_run_start
from claque.llm.spill import PriorityQueue, SpillableArray, stable_argsort

_KEY, _POSITION, _CARRIED = range(3)
_ASCENDING, _DESCENDING = 1, -1
_UNKNOWN = -1
_MAX_BATCH_GROWTH = 4
_SYMBOLS_PER_COMPARISON = 8192


def sort_suffixes(text: SpillableArray, max_lcp: int) -> Iterator[np.ndarray]:
    """Yield all suffixes in descending order, as batches of (position, LCP) rows.

    Each LCP is relative to the previous row and capped at ``max_lcp`` symbols.
    """
    if len(text):
        for block in _induce_sort(text, _sort_lms_suffixes(text, max_lcp), max_lcp):
            yield block[:, _POSITION:]


def _sort_lms_suffixes(text: SpillableArray, max_lcp: int) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in ascending order, as batches of (position, LCP) rows."""
    lms_positions, names, are_distinct = _name_lms_substrings(text)
    if are_distinct:
        sorted_batches = _sort_by_first_symbol(names)
    else:
        # Each name represents at least two symbols, so the LCP cap can be halved.
        sorted_batches = _reverse_suffix_order(
            SpillableArray(text.spill, sort_suffixes(names, (max_lcp + 1) // 2))
        )
    prev_position = len(text)
    for batch in sorted_batches:
        lms_indices, reduced_lcp = batch.T
        positions = lms_positions.gather(lms_indices)
        known_lcp = lms_positions.gather(lms_indices + reduced_lcp) - positions
        lcp = _compute_lcp(
            text, _shift_right(positions, prev_position), positions, max_lcp, known_lcp
        )
        yield np.column_stack([positions, lcp])
        prev_position = positions[-1]


def _name_lms_substrings(
    text: SpillableArray,
) -> tuple[SpillableArray, SpillableArray, bool]:
    """Assign order-preserving integer names to the LMS substrings.

    Returns the LMS positions in text order, their names, and whether all names are distinct.
    """
    by_position = PriorityQueue(text.spill)
    name, prev_position, prev_length = 0, len(text), 0
    for block in _induce_sort(
        text, (np.column_stack([pos, pos]) for pos in _find_lms_positions(text)), None
    ):
        s_suffixes = block.compress(
            (block[:, _KEY] & 1 == 0) & (block[:, _POSITION] > 0), axis=0
        )
        is_lms = (
            _compute_bucket_keys(text, s_suffixes[:, _POSITION] - 1, _DESCENDING)
            < s_suffixes[:, _KEY]
        )
        _, positions, ends = s_suffixes.compress(is_lms, axis=0).T
        if len(positions):
            lengths = ends - positions + 1
            compare_lengths = np.where(
                lengths == _shift_right(lengths, prev_length), lengths, 0
            )
            lcp = _compute_lcp(
                text, _shift_right(positions, prev_position), positions, compare_lengths
            )
            names = name - np.cumsum(lcp < lengths)
            by_position.push(np.column_stack([positions, names]))
            name = names[-1]
            prev_position = positions[-1]
            prev_length = lengths[-1]
    lms_positions = SpillableArray(text.spill)
    reduced_text = SpillableArray(text.spill)
    for batch in by_position.drain():
        lms_positions.append(batch[:, 0].copy())
        reduced_text.append(batch[:, 1].copy())
    return lms_positions, reduced_text, -name == len(lms_positions)


def _find_lms_positions(text: SpillableArray) -> Iterator[np.ndarray]:
    """Yield LMS positions: the starts of equal-symbol runs with greater symbols on both sides."""
    starts = symbols = np.empty(0, np.int64)
    offset = 0
    for batch in text.scan():
        starts = np.concatenate([starts[-2:], offset + np.arange(len(batch))])
        symbols = np.concatenate([symbols[-2:], batch])
        is_start = is_run_start(symbols)
        starts = starts[is_start]
        symbols = symbols[is_start]
        yield starts[1:-1].compress(
            (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
        )
        offset += len(batch)


def _sort_by_first_symbol(text: SpillableArray) -> Iterator[np.ndarray]:
    """Sort suffixes in ascending order, assuming all symbols in the text are distinct."""
    queue, offset = PriorityQueue(text.spill), 0
    for batch in text.scan():
        queue.push(
            np.column_stack(
                [batch, offset + np.arange(len(batch)), np.zeros_like(batch)]
            )
        )
        offset += len(batch)
    return (batch[:, _POSITION:] for batch in queue.drain())


def _induce_sort(
    text: SpillableArray, lms_batches: Iterable[np.ndarray], max_lcp: int | None
) -> Iterator[np.ndarray]:
    """Induce all suffixes from the LMS suffixes and return their tuples in descending order.

    If ``max_lcp`` is None, the payload is the end of the LMS substring instead of the LCP.
    """

    def build_seeds(
        batches: Iterable[np.ndarray], direction: int
    ) -> Iterator[np.ndarray]:
        return (
            np.column_stack(
                [_compute_bucket_keys(text, rows[:, 0], direction) + 1, rows]
            )
            for rows in batches
        )

    end = np.array([len(text)])
    last_suffix = np.column_stack(
        [_compute_bucket_keys(text, end - 1, _ASCENDING), end - 1, end]
    )
    queue = PriorityQueue(
        text.spill, chain([last_suffix], build_seeds(lms_batches, _ASCENDING))
    )
    l_suffixes = SpillableArray(text.spill)
    for block in _scan_queue(text, queue, _ASCENDING, max_lcp):
        l_suffixes.append(
            block.compress(block[:, _KEY] & 1 == 0, axis=0)[:, _POSITION:].copy()
        )
    descending = (
        l_suffixes.drain(-1) if max_lcp is None else _reverse_suffix_order(l_suffixes)
    )
    queue = PriorityQueue(text.spill, build_seeds(descending, _DESCENDING))
    return _scan_queue(text, queue, _DESCENDING, max_lcp)


def _scan_queue(
    text: SpillableArray, queue: PriorityQueue, direction: int, max_lcp: int | None
) -> Iterator[np.ndarray]:
    """Drain the queue in blocks, pushing the induced suffixes that sort after each block."""
    batch_size = max_batch_size = text.spill.batch_rows
    prev_tuple = None
    while queue:
        head = queue.peek(batch_size)
        merged = _merge_induced_chains(
            text, head, direction, _MAX_BATCH_GROWTH * max_batch_size
        )
        if merged is None:
            batch_size = len(head) // 2
            continue
        queue.advance()
        block, is_chained = merged
        sources, keys = _find_predecessors(text, block, direction)
        deferred = np.flatnonzero(keys >= block[-1, _KEY])
        deferred = deferred[stable_argsort(keys[deferred])]
        sources, keys = sources[deferred], keys[deferred]
        induced = _build_predecessor_tuples(block, sources, keys)
        if max_lcp is not None:
            lcp = _fill_missing_lcp(text, block, is_chained, prev_tuple, max_lcp)
            induced[:, _CARRIED] = _compute_induced_lcp(lcp, sources, keys, max_lcp)
        queue.push(induced)
        yield block
        batch_size = min(2 * batch_size, max_batch_size)
        prev_tuple = block[-1]


def _compute_bucket_keys(
    text: SpillableArray, positions: np.ndarray, direction: int
) -> np.ndarray:
    return np.multiply(text.gather(positions), 2 * direction, dtype=np.int64)


def _find_predecessors(
    text: SpillableArray, tuples: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tuples that induce a predecessor in this scan, and the induced keys."""
    positions = tuples[:, _POSITION]
    keys = _compute_bucket_keys(text, np.maximum(positions - 1, 0), direction)
    sources = np.flatnonzero((keys >= tuples[:, _KEY]) & (positions > 0))
    return sources, keys[sources]


def _build_predecessor_tuples(
    tuples: np.ndarray, sources: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    induced = tuples.take(sources, axis=0)
    induced[:, _KEY] = keys
    induced[:, _POSITION] -= 1
    return induced


def _merge_induced_chains(
    text: SpillableArray, head: np.ndarray, direction: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Merge the head of the queue with the suffix chains it induces within its own key range.

    Returns the sorted tuples and a mask of the new ones, or None if the total exceeds ``max_rows``.
    """
    last_key = head[-1, _KEY]
    layers, parents = [head], [np.arange(len(head))]
    layer = head[: head[:, _KEY].searchsorted(last_key)]
    layer_start = 0
    num_rows = len(head)
    while len(layer):
        sources, keys = _find_predecessors(text, layer, direction)
        in_range = np.flatnonzero(keys < last_key)
        layer = _build_predecessor_tuples(layer, sources[in_range], keys[in_range])
        layers.append(layer)
        parents.append(layer_start + sources[in_range])
        layer_start = num_rows
        num_rows = num_rows + len(layer)
        if num_rows > max_rows:
            return None
    if num_rows == len(head):
        return head, np.zeros(num_rows, bool)
    block = np.concatenate(layers)
    order = _compute_chain_order(block[:, _KEY], np.concatenate(parents), len(head))
    return block.take(order, axis=0), order >= len(head)


def _compute_chain_order(
    keys: np.ndarray, ancestors: np.ndarray, num_sorted: int
) -> np.ndarray:
    """Argsort by key, breaking ties by the rank of the inducing tuple.

    The first ``num_sorted`` tuples are already in order. Ties are resolved by pointer doubling.
    """
    order = stable_argsort(keys)
    slots = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    is_start = is_run_start(keys[order]) | _shift_right(order < num_sorted, True)
    while len(slots):
        ranks[order[slots]] = np.maximum.accumulate(slots * is_start)
        slots = slots.compress(~(is_start & np.append(is_start[1:], True)))
        tied = order[slots]
        rank_pairs = ranks[tied] * len(keys) + ranks[ancestors[tied]]
        pair_order = np.argsort(rank_pairs)
        order[slots], is_start = tied[pair_order], is_run_start(rank_pairs[pair_order])
        ancestors[tied] = ancestors[ancestors[tied]]
    return order


def _fill_missing_lcp(
    text: SpillableArray,
    block: np.ndarray,
    is_chained: np.ndarray,
    prev_tuple: np.ndarray | None,
    max_lcp: int,
) -> np.ndarray:
    """Fill in LCPs in place by text comparison for adjacent tuples not pushed together."""
    keys, positions, lcp = block.T
    last_key, last_position = (
        (keys[0] - 2, 0) if prev_tuple is None else prev_tuple[:_CARRIED]
    )
    prev_keys = _shift_right(keys, last_key)
    lcp[is_chained | (keys != prev_keys)] = _UNKNOWN
    lcp[keys >> 1 != prev_keys >> 1] = 0
    missing = np.flatnonzero(lcp == _UNKNOWN)
    prev_positions = _shift_right(positions, last_position)[missing]
    lcp[missing] = _compute_lcp(text, prev_positions, positions[missing], max_lcp, 1)
    return lcp


def _compute_induced_lcp(
    lcp: np.ndarray, sources: np.ndarray, keys: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute the LCPs of induced suffixes using range minimum queries on a sparse table.

    For adjacent suffixes with the same key, the LCP is one plus the minimum between their sources.
    """
    same_key_indices = np.flatnonzero(~is_run_start(keys))
    starts = sources[same_key_indices - 1] + 1
    stops = sources[same_key_indices] + 1
    levels = np.frexp(stops - starts)[1] - 1
    rmq = np.empty((levels.max(initial=0) + 1, len(lcp)), np.min_scalar_type(max_lcp))
    rmq[0] = np.minimum(lcp + 1, max_lcp)
    for level in range(1, len(rmq)):
        half = 1 << (level - 1)
        np.minimum(
            rmq[level - 1, :-half], rmq[level - 1, half:], out=rmq[level, :-half]
        )
    induced = np.full(len(keys), _UNKNOWN)
    induced[same_key_indices] = np.minimum(
        rmq[levels, starts], rmq[levels, stops - (1 << levels)]
    )
    return induced


def _compute_lcp(
    text: SpillableArray,
    left: np.ndarray,
    right: np.ndarray,
    max_lcp: np.ndarray | int,
    known_lcp: np.ndarray | int = 0,
) -> np.ndarray:
    """Compute the LCP of each suffix pair, assuming the first ``known_lcp`` symbols match."""
    limits = np.minimum(max_lcp, len(text) - np.maximum(left, right))
    lcp = np.minimum(known_lcp, limits)
    active = np.flatnonzero(lcp < limits)
    while len(active):
        width = min(max(_SYMBOLS_PER_COMPARISON // len(active), 1), 32)
        offsets = np.minimum(
            lcp[active] + np.arange(width)[:, None], limits[active] - 1
        )
        is_equal = text.gather(left[active] + offsets) == text.gather(
            right[active] + offsets
        )
        matched = (
            is_equal[0]
            if width == 1
            else np.logical_and.accumulate(is_equal).sum(axis=0)
        )
        lcp[active] += matched
        active = active.compress(
            (matched == width) & (offsets[-1] + 1 < limits[active])
        )
    return np.minimum(lcp, limits)


def _reverse_suffix_order(suffixes: SpillableArray) -> Iterator[np.ndarray]:
    """Yield (position, LCP) rows in reverse order, realigning each LCP to the new previous row."""
    carry = 0
    for batch in suffixes.drain(-1):
        yield np.column_stack([batch[:, 0], _shift_right(batch[:, 1], carry)])
        carry = batch[-1, 1]


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])
