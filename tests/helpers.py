"""Helpers for building small test inputs and comparing results."""

import contextlib
import csv
import io
import json
import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.crosscheck import build_crosscheck_sql
from stallbook.sources import feeds
from stallbook.sources.inputs import SCHEMAS


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a Spark schema. Missing columns are null; dates and decimals are coerced."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        assert set(value) <= {field.name for field in data_type}, value
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        parse_date(value)
        if pa.types.is_date(data_type) and isinstance(value, str)
        else value
    )


def create_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    names = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        arrow_table(ddl, [dict(zip(names, row, strict=True)) for row in rows]), ddl
    )


def write_inputs(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables; those not given are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a part file to an input table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def page(page_id: int, feed: str, body, **columns) -> dict:
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return {
        "page_id": page_id,
        "feed": feed,
        "account": "A",
        "load_date": "2026-01-28",
        "body": text,
        **columns,
    }


def funnel_record(
    record_id: int,
    nm_id: int | None,
    period_date: str,
    loaded="2026-01-28",
    account="A",
    product=None,
    **metrics,
):
    statistic = {
        "selected": {"period": {"start": period_date, "end": period_date}, **metrics}
    }
    return dict(
        record_id=record_id,
        account=account,
        load_date=loaded,
        nm_id=nm_id,
        product=product,
        statistic=statistic,
    )


class JsonNumber(str):
    """A JSON number kept as its original literal text."""


def load_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def as_integer(value) -> int | None:
    is_bigint = (
        isinstance(value, JsonNumber)
        and value.lstrip("-").isdigit()
        and abs(int(value)) < 2**63
    )
    return int(value) if is_bigint else None


def read_valid_records(
    data_dir: str, feed: feeds.Feed, tables=("api_pages",)
) -> list[tuple[dict, int, dict]]:
    """Return (page, position, record) for each record in a feed's valid pages, in arrival order."""
    records = []
    for row in sorted(
        (row for name in tables for row in read_input_rows(data_dir, name)),
        key=lambda row: row["page_id"],
    ):
        try:
            payload = load_json(row["body"])
            for key in feed.envelope:
                payload = payload[key]
        except (KeyError, TypeError, ValueError):
            continue
        if (
            row["feed"] == feed.name
            and isinstance(payload, list)
            and all(isinstance(item, dict) for item in payload)
        ):
            records += [(row, position, item) for position, item in enumerate(payload)]
    return records


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = map(tuple, rows.select(*columns or ["*"]).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def format_rows(rows: DataFrame, *columns: str) -> list[str]:
    """Format each row as space-separated values, with `-` for null, in `to_sorted_tuples` order."""

    def format_value(value) -> str:
        return (
            "-"
            if value is None
            else str(round(value, 4) if isinstance(value, float) else value)
        )

    return [
        " ".join(map(format_value, row)) for row in to_sorted_tuples(rows, *columns)
    ]


def make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build input rows from space-separated column names, value tuples and defaults shared by all rows."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def list_data_files(directory: Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def comparison_key(row: tuple) -> str:
        return repr(
            [
                float if isinstance(value, float) else _normalize_decimal(value)
                for value in row
            ]
        )

    actual_counts = Counter(map(comparison_key, actual))
    expected_counts = Counter(map(comparison_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=comparison_key), sorted(expected, key=comparison_key)
    ):
        float_pairs = [
            pair for pair in zip(actual_row, expected_row) if isinstance(pair[0], float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (actual_row, expected_row)


def _normalize_decimal(value):
    return (value + 0).normalize() if isinstance(value, Decimal) else value


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_crosscheck_sql(name))
        assert result.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "the input does not exercise this job"
    assert_same_rows(list(map(tuple, result.collect())), expected_rows)


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def read_report_lines(report_dir: Path) -> list[list[str]]:
    """Read the CSV rows from a report's part files, in path order."""
    lines = []
    for path in sorted(report_dir.rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            lines += csv.reader(file)
    return lines


def read_rejects(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/rejects/{name}")


def track_parsed_pages(monkeypatch, module, parser_name: str) -> list[int]:
    """Spy on a module's parsing function and return a list that accumulates the ID of every page passed to it."""
    parsed_page_ids = []
    original_parser = getattr(module, parser_name)

    def parser_spy(pages: DataFrame, *args, **kwargs) -> DataFrame:
        parsed_page_ids.extend(
            page_id for (page_id,) in to_sorted_tuples(pages, "page_id")
        )
        return original_parser(pages, *args, **kwargs)

    monkeypatch.setattr(module, parser_name, parser_spy)
    return parsed_page_ids


def collect_scan_metrics(rows: DataFrame) -> Counter:
    """Run a shuffle-free query and sum the `numFiles` and `numOutputRows` metrics of its file scans."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    totals = Counter()
    for metrics in (scans.apply(index).metrics() for index in range(scans.size())):
        totals.update(
            {
                name: metrics.apply(name).value()
                for name in ("numFiles", "numOutputRows")
            }
        )
    return totals


def power_cut(*_, **__) -> None:
    raise RuntimeError("power cut")
