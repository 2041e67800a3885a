"""Arrays and priority queues that spill to storage when they exceed a fixed memory budget."""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from claque.llm.tasks import resolve_uri

_MAX_RUNS = 16
_BYTES_PER_BATCH_ROW = 384


class Spill:
    """A task attempt's spill directory under ``parent_uri``, created lazily and deleted on exit.

    Each array or queue that uses it keeps at most about ``memory_bytes`` in memory and is
    processed in batches of ``batch_rows``.
    """

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.batch_rows = max(memory_bytes // _BYTES_PER_BATCH_ROW, 4)
        self.bytes_written = 0
        self._uri = f"{parent_uri}/spill-{uuid.uuid4().hex}"
        self._numbers = count()

    def write(self, content: bytes) -> str:
        """Write bytes to a new spill file and return its path."""
        if not self.bytes_written:
            self._store, self._folder = resolve_uri(self._uri)
            self._store.create_dir(self._folder)
        self.bytes_written += len(content)
        path = f"{self._folder}/{next(self._numbers)}"
        with self._store.open_output_stream(path) as file:
            file.write(content)
        return path

    def read(self, path: str, start: int, stop: int) -> bytes:
        """Read a byte range from a spill file."""
        with self._store.open_input_file(path) as file:
            return file.read_at(stop - start, start)

    def remove(self, path: str) -> None:
        """Delete a spill file."""
        self._store.delete_file(path)

    def __enter__(self) -> "Spill":
        return self

    def __exit__(self, *_: object) -> None:
        if self.bytes_written:
            self._store.delete_dir(self._folder)


class _Page:
    """Integer rows in a spill file, read by slicing. int64 is stored as int32 when it fits."""

    def __init__(self, spill: Spill, rows: np.ndarray):
        self._spill = spill
        self._shape = rows.shape
        self._type = rows.dtype
        fits_int32 = (
            rows.dtype == np.int64 and -(2**31) <= rows.min() and rows.max() < 2**31
        )
        stored = rows.astype(np.int32) if fits_int32 else rows
        self._stored_type = stored.dtype
        self._row_bytes = stored[:1].nbytes
        self.path = spill.write(stored.tobytes())

    def __len__(self) -> int:
        return self._shape[0]

    def __getitem__(self, rows: slice) -> np.ndarray:
        start, stop, _ = rows.indices(len(self))
        content = self._spill.read(
            self.path, start * self._row_bytes, stop * self._row_bytes
        )
        values = np.frombuffer(content, self._stored_type).astype(self._type)
        return values.reshape(-1, *self._shape[1:])


class SpillableArray:
    """An append-only array that keeps only its last page in memory."""

    def __init__(self, spill: Spill, batches: Iterable[np.ndarray] = ()):
        self.spill = spill
        self._stored: list[_Page] = []
        self._recent: list[np.ndarray] = []
        self._recent_bytes = self._length = 0
        for batch in batches:
            self.append(batch)

    def __len__(self) -> int:
        return self._length

    def append(self, rows: np.ndarray) -> None:
        """Append rows, spilling if the memory budget is exceeded."""
        self._recent.append(rows)
        self._recent_bytes += rows.nbytes
        self._length += len(rows)
        if self._recent_bytes > self.spill.memory_bytes:
            self.store()

    def store(self) -> None:
        """Flush the in-memory rows to storage."""
        if self._recent_bytes:
            self._stored.append(_Page(self.spill, self._pages()[-1]))
            self._recent, self._recent_bytes = [], 0

    def gather(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at ``indices``, in a single pass over the pages that contain them."""
        pages = self._pages()
        if not self._stored:
            return pages[0].take(indices, axis=0)
        sample, start = pages[0][0:0], 0
        result = np.empty(indices.shape + sample.shape[1:], sample.dtype)
        for page in pages:
            in_page = (indices >= start) & (indices < start + len(page))
            if len(offsets := indices[in_page] - start):
                result[in_page] = page[offsets.min() : offsets.max() + 1][
                    offsets - offsets.min()
                ]
            start += len(page)
        return result

    def scan(self) -> Iterator[np.ndarray]:
        """Yield all rows in batches."""
        size = self.spill.batch_rows
        for page in self._pages():
            yield from (
                page[start : start + size] for start in range(0, len(page), size)
            )

    def drain(self, step: int = 1) -> Iterator[np.ndarray]:
        """Yield all rows in batches, reversed if ``step`` is -1, deleting each page once read."""
        size = self.spill.batch_rows
        pages = self._pages()[::-step]
        self._stored, self._recent, self._recent_bytes, self._length = [], [], 0, 0
        while pages:
            page = pages.pop()
            for start in range(0, len(page), size)[::step]:
                yield page[start : start + size][::step]
            if isinstance(page, _Page):
                self.spill.remove(page.path)

    def _pages(self) -> list:
        if len(self._recent) > 1:
            self._recent = [np.concatenate(self._recent)]
        return [*self._stored, *self._recent]


@dataclass
class _SortedRun:
    """A sorted run of tuples: an in-memory ``head`` and, if spilled, the unread ``rest``."""

    head: np.ndarray
    rest: Iterator[np.ndarray] | None = None

    def first(self, size: int) -> np.ndarray:
        while (
            self.rest
            and len(self.head) < size
            and (batch := next(self.rest, None)) is not None
        ):
            self.head = np.concatenate([self.head, batch])
        return self.head[:size]


class PriorityQueue:
    """A min-priority queue of integer tuples keyed on the first field, with FIFO order for ties.

    Tuples are pushed and popped in batches. Each batch is a sorted run. In-memory runs are merged
    and spilled when they exceed the budget, and spilled runs are merged when there are too many.
    """

    def __init__(self, spill: Spill, batches: Iterable[np.ndarray] = ()):
        self._spill = spill
        self._runs: list[_SortedRun] = []
        self._shown: list[int] = []
        self._held_bytes = 0
        for batch in batches:
            self.push(batch)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, tuples: np.ndarray) -> None:
        """Add the rows of a two-dimensional array."""
        if not len(tuples):
            return
        self._runs.append(_SortedRun(_sort_by_key(tuples)))
        self._held_bytes += tuples.nbytes
        spilled_runs = [run for run in self._runs if run.rest]
        if (
            self._held_bytes > self._spill.memory_bytes
            or len(self._runs) > 4 * _MAX_RUNS
        ):
            self._runs = self._runs[len(spilled_runs) :]
            merged = self._merged()
            self._runs = [*spilled_runs, merged]
        if len(spilled_runs) >= _MAX_RUNS:
            self._runs = [self._merged()]

    def peek(self, size: int) -> np.ndarray:
        """Return up to ``size`` tuples from the front of the queue without removing them."""
        heads = [run.first(size) for run in self._runs]
        keys = [head[:, 0] for head in heads]
        key_range = range(min(key[0] for key in keys), max(key[-1] for key in keys))

        def count_up_to(bound: int) -> list[int]:
            return [key.searchsorted(bound, "right") for key in keys]

        cutoff = key_range.start + bisect_left(
            key_range, size, key=lambda k: sum(count_up_to(k))
        )
        num_below = np.array(count_up_to(cutoff - 1))
        cum_ties = np.minimum(
            np.cumsum(count_up_to(cutoff) - num_below), size - num_below.sum()
        )
        self._shown = (num_below + np.diff(cum_ties, prepend=0)).tolist()
        return _sort_by_key(
            np.concatenate([head[:n] for head, n in zip(heads, self._shown)])
        )

    def advance(self) -> None:
        """Remove the tuples returned by the preceding ``peek``."""
        for run, num_peeked in zip(self._runs, self._shown, strict=True):
            run.head = run.head[num_peeked:]
        self._runs = [run for run in self._runs if len(run.first(1))]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all tuples in batches."""
        while self:
            batch = self.peek(self._spill.batch_rows)
            self.advance()
            yield batch

    def _merged(self) -> _SortedRun:
        empty_head = self._runs[0].head[:0].copy()
        merged = SpillableArray(self._spill, self.drain())
        self._held_bytes = len(merged) * empty_head.itemsize * empty_head.shape[1]
        if self._held_bytes <= self._spill.memory_bytes // 2:
            return _SortedRun(np.concatenate(list(merged.drain())))
        merged.store()
        self._held_bytes = 0
        return _SortedRun(empty_head, merged.drain())


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, via a much faster sort of packed (key, index) words."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _sort_by_key(tuples: np.ndarray) -> np.ndarray:
    keys = tuples[:, 0]
    return (
        tuples
        if (keys[1:] >= keys[:-1]).all()
        else tuples.take(stable_argsort(keys), axis=0)
    )
