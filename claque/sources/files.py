"""File utilities for any Hadoop-compatible filesystem that Spark can access."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class OwnFolder:
    """A new, uniquely named directory under ``parent``.

    The library only ever deletes these directories, so it cannot remove data that predates the
    current job. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` for the first path or glob pattern that matches nothing."""
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"Missing input: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_parent_dir(spark: SparkSession, path: str) -> str:
    """Return the parent directory of the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's sorted entry names, except those Spark hides; empty if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def overwrite_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting the target file if it exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    if not fs.rename(source_path, target_path):
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_hadoop_class(spark, "FileContext")
        context.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically. The path must not already exist."""
    create_file_atomically(spark, path, json.dumps(value).encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. The path must not already exist."""
    with OwnFolder(spark, get_parent_dir(spark, path), "_pending") as staging_dir:
        staging_path = f"{staging_dir.path}/draft"
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        move(spark, staging_path, path)


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Use the raw filesystem to avoid writing checksum files next to published files.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path
