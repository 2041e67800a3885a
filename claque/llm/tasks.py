"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claque.operators.columns import column_named
from claque.plans.sizing import estimate_size_bytes, ensure_parallelism
from claque.plans.tasks import Columns, to_record_batch, release_memory, ship_package

_MIN_SPLIT_BYTES = 4 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores, but only if ``df`` is too small for Spark to split its scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        ensure_parallelism(df)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_size: int = 1 << 20,
    slice_rows: int = 2048,
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which returns one row per input row.

    Only ``inputs`` are sent to Python. They are split by ``batch_slices`` on the first input.
    """
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        slices = batch_slices(arrays[0], slice_size, slice_rows)
        results = [
            to_record_batch(compute(*(array[s] for array in arrays)), arrow_schema)
            for s in slices
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    result = F.arrow_udf(compute_batch, fields)(*inputs)
    passthrough = (
        column_named(name) for name in df.columns if name.lower() not in fields.names
    )
    # Wrap the UDF in a generator so the optimizer does not duplicate it into downstream filters.
    return df.select(*passthrough, F.inline(F.array(result)))


def batch_slices(values: pa.Array, max_size: int, max_rows: int) -> Iterator[slice]:
    """Slice strings or lists by total length and row count. Oversized values get a slice each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        limit = int(
            np.searchsorted(ends, (ends[start - 1] if start else 0) + max_size, "right")
        )
        stop = min(max(limit, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as Python tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns)
            )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a full URI to a filesystem and path for tasks, which cannot use Spark's readers."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, with automatic compression disabled."""
    fs, path = resolve_uri(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}", compression=None)


class RangeReader:
    """Reads byte ranges from the files in a directory, keeping the last-used file open."""

    def __init__(self, folder: str):
        self._store, self._path = resolve_uri(folder)
        self._name = None
        self._file = pa.BufferReader(b"")

    def read(self, file: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes at ``offset``, or the whole file by default."""
        if file != self._name:
            self._file.close()
            self._name, self._file = file, self._store.open_input_file(
                f"{self._path}/{file}"
            )
        return self._file.read_at(
            self._file.size() if length is None else length, offset
        )

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()
