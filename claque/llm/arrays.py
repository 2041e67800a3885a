"""NumPy helpers for ragged arrays: variable-length strings or lists stored in one flat buffer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the given offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract byte ranges, which may overlap or be non-contiguous."""
    buffer = data.tobytes()
    ranges = zip(starts.tolist(), stops.tolist())
    return pa.array([buffer[start:stop] for start, stop in ranges], pa.large_binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the index of each flattened element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return each flattened element's index within its parent list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    return np.diff(np.flatnonzero(is_run_start(values)), append=len(values))


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the count per text, treating nulls as empty."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, pc.utf8_length(texts).fill_null(0).to_numpy()
