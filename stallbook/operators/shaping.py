"""Row-level DataFrame transformations and schema helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from stallbook.defaults import MISSING_TEXT


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a ValueError naming `dataset_name` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(
            f"{dataset_name} has no column {', '.join(map(repr, missing))}"
        )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the file scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def zero_fill(df: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and null strings with '0' to match published reports. Dates and booleans stay null."""
    return df.fillna(0).fillna(MISSING_TEXT)


def stringify(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Cast the given columns (all columns by default) to string."""
    target_cols = df.columns if columns is None else columns
    return df.withColumns(
        {column: col(column).cast("string") for column in target_cols}
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def update_columns(
    df: DataFrame, updates: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Overwrite existing columns only on rows matching `condition`, even if the new value is null."""
    require_columns(df.columns, updates, "The sheet")
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
