"""Read a corpus directory with the Parquet tables ``documents``, ``embeddings`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from claque.sources.dataset import table_path
from claque.sources.files import require_paths


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table with all of its columns."""
    path = table_path(data_dir, name)
    require_paths(spark, path)
    return spark.read.parquet(path)
