"""Raw API responses: one row per page, with the response body unmodified.

A page is valid if its body is a single valid JSON value containing its feed's array of objects. Parsing a
feed produces *entries*: one row per record of a valid page, with its `position`, and one row with a null
position for every other page. This lets a job get both its records and its rejects from a single parse.
A record field that collides with a page column is prefixed, so `account` becomes `record_account`.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    desc,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, VariantType

from stallbook.functions.json_values import (
    get_parser_schema,
    preserve_number_literals,
    build_strict_cast_sql,
)
from stallbook.session import JSON_SETTINGS, count_files
from stallbook.sources.feeds import Feed
from stallbook.sources.inputs import read_input

PAGE_COLUMNS = ("page_id", "feed", "account", "load_date", "period_start", "period_end")
ENTRY_COLUMNS = (*PAGE_COLUMNS, "state", "rejected_body", "position")
BAD_STATES = ("blank", "malformed", "error")

# Storing these lineage columns lets a table load pages out of order: a stale page cannot overwrite a correction.
ARRIVAL = {"page_id": "bigint", "position": "int"}

_ANY_OBJECT = "struct<>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pages. JSON compresses well, so repartition for parsing if there are fewer files than cores."""
    pages = read_input(spark, data_dir, "api_pages")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        pages
        if count_files(pages) >= parallelism
        else pages.repartition(parallelism, "page_id")
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw pages of one feed without repartitioning."""
    return read_input(spark, data_dir, "api_pages").filter(col("feed") == feed.name)


def is_loaded_by(as_of: date, since: date | None = None) -> Column:
    """Return whether a row was loaded on or before `as_of`, and not before `since`."""
    return (
        col("load_date").between(since, as_of) if since else col("load_date") <= as_of
    )


def latest_first() -> list[Column]:
    """Return sort columns that order records by arrival, latest first."""
    return [desc("page_id"), desc("position")]


def parse_records(
    body: Column, envelope: Sequence[str], record_type: str = _ANY_OBJECT
) -> Column:
    """Parse a page's records, or return null if it is invalid. Fields not in `record_type` are only syntax-checked."""
    schema_ddl = f"array<{record_type}>"
    for key in reversed(envelope):
        schema_ddl = f"struct<{key} {schema_ddl}>"
    # The parser also flags a page as corrupt on a type mismatch, and reads that field as null. Such a page is
    # still valid if it parses with an empty record schema.
    ignore_parse_error = (
        record_type != _ANY_OBJECT and parse_records(body, envelope).isNotNull()
    )

    def extract_valid_records(page: Column) -> Column:
        records = get(page["members"]["values"], 0)
        for key in envelope:
            records = records[key]
        return when(
            _is_single_json_value(page, ignore_parse_error) & ~exists(records, isnull),
            records,
        )

    # Binding the parsed page to a lambda variable keeps Spark from parsing it once per use.
    return transform(array(_parse_wrapped(body, schema_ddl)), extract_valid_records)[0]


def classify_pages(pages: DataFrame, parsed_records: Column) -> DataFrame:
    """Add `records` (the result of `parse_records`) and a `state` to each page: ok, empty or one of `BAD_STATES`.

    Only bad pages keep their body, as `rejected_body`; an explode would copy it onto every record.
    """
    for key, value in JSON_SETTINGS.items():
        pages.sparkSession.conf.set(key, value)
    body, records = col("body"), col("records")
    state = (
        when(array_size(records) > 0, "ok")
        .when(records.isNotNull(), "empty")
        .when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "blank")
        .when(_is_single_json_value(_parse_wrapped(body, "string")), "error")
        .otherwise("malformed")
    )
    status_columns = {"state": state, "rejected_body": when(records.isNull(), body)}
    return (
        pages.withColumn("records", parsed_records)
        .withColumns(status_columns)
        .drop("body")
    )


def parse_entries(
    pages: DataFrame,
    feed: Feed,
    keep_spelling: bool = False,
    loose_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse entries using the feed's declared schema. Missing fields and type mismatches become null.

    With `keep_spelling`, number literals in VARIANT fields are preserved; see `preserve_number_literals`.
    `loose_fields` are additional fields to read as VARIANT, regardless of their JSON type.
    """
    schema = StructType.fromDDL(feed.record_schema)
    parser_schema = StructType(
        [
            *get_parser_schema(schema),
            *(StructField(name, VariantType()) for name in loose_fields),
        ]
    )
    cast_exprs = (
        f"{build_strict_cast_sql(f'record.{f.name}', f.dataType)} AS {_field_column_name(f.name)}"
        for f in schema
    )
    entries = _explode_entries(pages, feed, parser_schema.simpleString(), keep_spelling)
    return entries.selectExpr(
        *ENTRY_COLUMNS, *cast_exprs, *(f"record.{name}" for name in loose_fields)
    )


def parse_entries_with_variant_fields(
    pages: DataFrame, feed: Feed, fields: Iterable[str]
) -> DataFrame:
    """Parse entries with `record` as a struct of the given fields, each as VARIANT regardless of its JSON type."""
    return _explode_entries(
        pages, feed, f"struct<{', '.join(f'{field} variant' for field in fields)}>"
    )


def parse_entries_as_map(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse entries with `record` as a map of all field names to their string values."""
    return _explode_entries(pages, feed, "map<string,string>")


def parse_entries_as_variant(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse entries with the whole `record` as VARIANT, keeping number literals; see `preserve_number_literals`."""
    return _explode_entries(pages, feed, "variant", keep_spelling=True)


def filter_records(entries: DataFrame) -> DataFrame:
    """Return only the entries that contain a record."""
    return entries.filter(col("position").isNotNull()).drop("state", "rejected_body")


def filter_bad_pages(entries: DataFrame) -> DataFrame:
    """Return the pages that need to be refetched, with their original bodies."""
    bad_pages = entries.filter(col("state").isin(*BAD_STATES))
    return bad_pages.select(*PAGE_COLUMNS, "state", col("rejected_body").alias("body"))


def _parse_wrapped(body: Column, schema_ddl: str) -> Column:
    """Parse the body inside a wrapper to detect trailing content, since Spark stops after the first JSON value.

    The wrapper is parsed as a map, which exposes any keys injected by the body. Its first and last keys contain
    a hash of the page's body, so a body that closes or reopens the wrapper cannot forge them.
    """
    body_hash = _body_hash()
    wrapped = concat(
        lit('{"members":{"'),
        body_hash,
        lit('":[],"values":['),
        body,
        lit('],"/'),
        body_hash,
        lit('":[]}}'),
    )
    return from_json(
        wrapped,
        f"members map<string,array<{schema_ddl}>>, complaint string",
        _STRICT_JSON,
    )


def _is_single_json_value(
    parsed: Column, ignore_parse_error: Column | bool = False
) -> Column:
    members = parsed["members"]
    body_hash = _body_hash()
    is_wrapper_intact = map_keys(members) == array(
        body_hash, lit("values"), concat(lit("/"), body_hash)
    )
    return (
        is_wrapper_intact
        & (size(members["values"]) == 1)
        & (parsed["complaint"].isNull() | ignore_parse_error)
    )


def _body_hash() -> Column:
    return F.hex(xxhash64("body"))


def _field_column_name(field: str) -> str:
    return f"record_{field}" if field in ENTRY_COLUMNS else field


def _explode_entries(
    pages: DataFrame, feed: Feed, record_type: str, keep_spelling: bool = False
) -> DataFrame:
    body = col("body")
    records = parse_records(
        preserve_number_literals(body) if keep_spelling else body,
        feed.envelope,
        record_type,
    )
    if keep_spelling:
        records = when(parse_records(body, feed.envelope).isNotNull(), records)
    classified = classify_pages(pages.filter(col("feed") == feed.name), records)
    return classified.select(
        "*", posexplode_outer("records").alias("position", "record")
    ).drop("records")
