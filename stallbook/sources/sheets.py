"""Read worksheets exported as delimited text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    translate,
)

from stallbook.operators.ordered import add_row_numbers
from stallbook.operators.shaping import require_columns
from stallbook.session import first_bytes, is_file, list_paths
from stallbook.sources.dialects import LEGACY_ENCODING, detect_dialect

# The CSV dialect used by spreadsheets. Spaces, quotes, backslashes and line breaks inside cells are preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a null sentinel that no cell contains, a quoted empty cell stays an empty string and an unquoted one is null.
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "nullValue": "\x00null"}

# The header row must be within this many bytes of the start of the file.
HEAD_BYTES = 1 << 16

# Spark does not support the legacy encoding, so such files are read with this one and non-ASCII bytes are remapped.
_PASSTHROUGH_ENCODING = "ISO-8859-1"
_NON_ASCII_BYTES = bytes(range(128, 256))


def read_sheet(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    header_row: int = 1,
    numbered_by: str | None = "row_no",
) -> DataFrame:
    """Read a sheet's data rows as strings, with their `row_no`. Empty cells become null.

    `headers` maps each output column to its header, in any position; a missing header raises. The delimiter, line
    endings and encoding are auto-detected. Rows are numbered in file order unless the export has a `numbered_by`
    column. The files of a multi-file export must share one dialect and each repeat the header row.
    """
    files = (
        [str(path)]
        if is_file(spark, str(path))
        else list_paths(spark, f"{path}/[^_.]*")
    )
    if not files:
        raise FileNotFoundError(f"There is no sheet at {path}")
    dialect = detect_dialect(
        first_bytes(spark, files[0], HEAD_BYTES), headers.values(), header_row
    )
    require_columns(dialect.titles, headers.values(), f"The sheet {path}")

    is_legacy = dialect.encoding == LEGACY_ENCODING
    columns = [f"_c{index}" for index in range(len(dialect.titles))]
    reader = spark.read.schema(
        ", ".join(f"{column} string" for column in columns)
    ).options(**CSV_READ_OPTIONS)
    encoding = _PASSTHROUGH_ENCODING if is_legacy else dialect.encoding
    raw_df = reader.csv(
        files, sep=dialect.delimiter, lineSep=dialect.line_end, encoding=encoding
    )
    order_columns = {
        "_file": col("_metadata.file_path"),
        "_line": monotonically_increasing_id(),
    }
    raw_df = raw_df.withColumns(
        order_columns
        | {column: _decode_legacy(column) for column in columns if is_legacy}
    )

    column_by_header = {
        title: column for column, title in reversed(list(zip(columns, dialect.titles)))
    }
    if numbered_by in column_by_header:
        numbered_df = raw_df.withColumn(
            "row_no", col(column_by_header[numbered_by]).try_cast("bigint")
        )
        data_df = numbered_df.filter(col("row_no").isNotNull())
    else:
        is_header = array(*(coalesce(column, lit("")) for column in columns)) == lit(
            dialect.titles
        )
        numbered_df = add_row_numbers(raw_df.filter(~is_header), list(order_columns))
        data_df = numbered_df.withColumn("row_no", col("row_no") + 1).filter(
            col("row_no") > header_row
        )
    output_columns = (
        nullif(column_by_header[header], lit("")).alias(name)
        for name, header in headers.items()
    )
    return data_df.select("row_no", *output_columns)


def _decode_legacy(column: str) -> Column:
    return translate(
        column,
        _NON_ASCII_BYTES.decode(_PASSTHROUGH_ENCODING),
        _NON_ASCII_BYTES.decode(LEGACY_ENCODING, "replace"),
    )
