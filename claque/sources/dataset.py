"""Read and validate datasets: directories with one Parquet table per ``schemas.DATASET`` entry."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claque import schemas
from claque.sources.files import require_paths


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = table_path(data_dir, table_name)
    require_paths(spark, path)
    return spark.read.schema(schemas.DATASET[table_name]).parquet(path)


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tweets table, which has one row per fetch of a tweet."""
    return read_table(spark, data_dir, "tweets")


def require_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> None:
    """Check that all tables exist, then validate their schemas, raising on the first failure."""
    require_paths(spark, *(table_path(data_dir, name) for name in table_names))
    for name in table_names:
        path = table_path(data_dir, name)
        require_columns(spark.read.parquet(path), schemas.DATASET[name], path)


def require_columns(df: DataFrame, expected_schema: StructType, source: str) -> None:
    """Raise ``ValueError`` listing any expected columns that are missing or have the wrong type."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [
        f.simpleString()
        for f in expected_schema
        if actual_types.get(f.name) != f.dataType
    ]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)
