"""Run Python inside Spark tasks, on Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claque.plans.workspace import shared_folder
from claque.sources import files

# The columns of some rows, in the order of a schema: Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]

_PACKAGE = "claque"
_ARCHIVE = "claque-tasks.zip"
_ship_lock = threading.Lock()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the stream of batches of each partition into any number of rows of ``schema``."""
    ship_package(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, layout) for columns in work(batches))
        release_memory()

    mapped.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(mapped, fields)


def to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    """The columns in the types of a schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def release_memory() -> None:
    """Hand freed Arrow memory back. Workers are reused, and would each keep their peak for good."""
    pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors once per application, so it need not be installed."""
    with _ship_lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{files.OwnFolder(spark, shared_folder(spark), 'code').path}/{_ARCHIVE}"
        files.create_file_atomically(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
