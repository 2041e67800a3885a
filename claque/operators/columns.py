"""Helpers for naming, selecting and transforming DataFrame columns."""

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from claque.functions.numbers import finite_or_null

ColumnFunction = Callable[[Column], Column]


def column_named(name: str) -> Column:
    """Reference a column by its escaped name, since names from files may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def columns_of_type(rows: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of the given data type."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_type)
    ]


def map_columns(
    rows: DataFrame, names: Iterable[str], transform: ColumnFunction
) -> DataFrame:
    """Replace each named column with the result of applying ``transform`` to it."""
    return rows.withColumns({name: transform(column_named(name)) for name in names})


def map_strings(
    rows: DataFrame, transform: ColumnFunction, but: Collection[str] = ()
) -> DataFrame:
    """Apply ``transform`` to every string column not listed in ``but``; other types are unchanged."""
    string_columns = (
        name for name in columns_of_type(rows, StringType) if name not in but
    )
    return map_columns(rows, string_columns, transform)


def replace_in_strings(
    rows: DataFrame, old: str, new: str, but: Collection[str] = ()
) -> DataFrame:
    """Replace a literal substring in every string column not listed in ``but``."""
    return map_strings(
        rows, lambda column: F.replace(column, F.lit(old), F.lit(new)), but
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace infinities and NaN with null in every double column."""
    return map_columns(rows, columns_of_type(rows, DoubleType), finite_or_null)


def suffix_columns(rows: DataFrame, names: Iterable[str], suffix: str) -> DataFrame:
    """Append a suffix to the given column names."""
    return rows.withColumnsRenamed({name: name + suffix for name in names})


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into the filters and projections that use
    it. That repeats expensive work and gives each copy of an encryption expression its own IV.
    Generator output is never inlined, so the columns are produced by a single-row generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))
