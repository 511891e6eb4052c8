"""Table specifications: column types, keys and schema enforcement on write."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_INTEGER_TYPES = ("smallint", "int", "bigint")
_SUPPORTED_TYPE_PATTERN = re.compile(
    r"smallint|int|bigint|decimal\(\d+,\d+\)|double|date|timestamp_ntz|boolean|string|varchar\(\d+\)"
)
UNSHARDED = "'all'"


def by_week(column: str) -> str:
    """Return a shard expression that truncates a date column to its week, starting on Monday."""
    return f"trunc({column}, 'week')"


def by_month(column: str) -> str:
    """Return a shard expression that truncates a date column to its month."""
    return f"trunc({column}, 'month')"


def by_hash(column: str, num_shards: int) -> str:
    """Return a shard expression that hash-partitions rows evenly by a column with no useful ordering."""
    return f"pmod(xxhash64({column}), {num_shards:d})"


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and storage layout of a table.

    `columns` maps names to types, in order; `varchar(n)` is a string with a length limit. `shard` is a SQL
    expression that determines a row's partition directory. It must depend only on key columns, or an update would
    leave a stale copy of the row in another partition. If `lookup_column` is set, files are sorted and indexed by it
    so that point lookups skip nearly all files.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    shard: str = UNSHARDED
    lookup_column: str | None = None

    def __post_init__(self) -> None:
        for column, declared_type in self.columns.items():
            if not _SUPPORTED_TYPE_PATTERN.fullmatch(declared_type):
                raise ValueError(
                    f"{self.name}.{column} has the unknown type {declared_type!r}"
                )
        for key in self.keys:
            if key not in self.columns:
                raise ValueError(f"{self.name} has no key column {key!r}")

    @cached_property
    def types(self) -> dict[str, str]:
        """The Spark type of each column."""
        return {
            name: "string" if _length_limit(dtype) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to the declared schema, filling missing columns with nulls and dropping undeclared ones.

        Fractional values are rounded, not truncated, when cast to integer types. A value that is too long or out of
        range fails the job; use `misfits` first to quarantine such rows. `extra_exprs` are SQL expressions for
        helper columns appended after the declared ones.
        """
        source_types = dict(df.dtypes)
        return df.selectExpr(
            *(
                f"{self._converted(name, source_types)} AS {name}"
                for name in self.columns
            ),
            *extra_exprs,
        )

    def misfits(self, df: DataFrame) -> Column:
        """Return, for each row, the comma-separated names of columns that exceed a length limit or fail to cast."""
        source_types, conditions = dict(df.dtypes), {}
        for name, declared_type in self.columns.items():
            if name in source_types and (max_length := _length_limit(declared_type)):
                conditions[name] = f"length({name}) > {max_length}"
            elif name in source_types and source_types[name] != declared_type:
                conditions[name] = (
                    f"{name} IS NOT NULL AND try_{self._cast(name, source_types[name])} IS NULL"
                )
        violations_sql = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        return expr(f"concat_ws(',', {violations_sql or 'NULL'})")

    def _converted(self, name: str, source_types: Mapping[str, str]) -> str:
        if name not in source_types:
            return f"cast(NULL AS {self.types[name]})"
        cast_expr = self._cast(name, source_types[name])
        if max_length := _length_limit(self.columns[name]):
            message = f"{self.name}.{name} is longer than {max_length} characters"
            return f"if(length({name}) > {max_length}, raise_error('{message}'), {cast_expr})"
        return cast_expr

    def _cast(self, name: str, source_type: str) -> str:
        target_type = self.types[name]
        needs_rounding = target_type in _INTEGER_TYPES and source_type.startswith(
            ("decimal", "double", "float")
        )
        return f"cast({f'round({name})' if needs_rounding else name} AS {target_type})"


def _length_limit(declared_type: str) -> int | None:
    return (
        int(declared_type[len("varchar(") : -1])
        if declared_type.startswith("varchar(")
        else None
    )
