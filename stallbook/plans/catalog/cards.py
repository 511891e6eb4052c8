"""Product cards and their VAT rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    regexp_extract,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from stallbook.defaults import VAT_CHARACTERISTIC
from stallbook.functions.amounts import MONEY_TYPE, to_money, precise_divide
from stallbook.functions.json_values import spelled_scalar
from stallbook.functions.periods import month_start
from stallbook.operators.ranking import deduplicate
from stallbook.plans.ledger.lines import (
    is_return,
    is_sale,
    read_dated_lines,
    signed_amount,
)
from stallbook.schema import TableSpec, by_hash
from stallbook.sinks.small_writes import BufferedTable
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.pages import latest_first, read_pages, parse_entries

VAT_RATES = TableSpec(
    "vat_rates",
    {
        "nm_id": "bigint",
        "vat_rate": "int",
        "account": "string",
        "page_id": "bigint",
        "load_date": "date",
        "position": "int",
    },
    ("nm_id",),
    by_hash("nm_id", 64),
)

_RATE_PATTERN = r"\A *([0-9]{1,9}) *\z"


def parse_card_entries(pages: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Parse product card pages into entries, renaming the product id to `nm_id`."""
    return parse_entries(pages, feeds.CARDS, keep_spelling).withColumnRenamed(
        "nmID", "nm_id"
    )


def extract_vat_rate(
    entries: DataFrame, characteristic_name: str = VAT_CHARACTERISTIC
) -> DataFrame:
    """Replace each card's characteristics with the `vat_rate` parsed from the first matching characteristic.

    The rate is 0 if the characteristic is missing, and null if it has no list of values. If the first value is not
    an unsigned integer, `states_rate` is false: the card is ignored and the previous rate remains in effect.
    """
    vat_characteristic = get(
        F.filter("characteristics", lambda item: item["name"] == characteristic_name), 0
    )
    cards = entries.withColumn("characteristics", vat_characteristic)
    first_value = get(col("characteristics.value").try_cast("array<variant>"), 0)
    rate_text = when(
        schema_of_variant(first_value).isin("STRING", "BIGINT"),
        first_value.try_cast("string"),
    )
    rate = when(col("characteristics").isNull(), 0).otherwise(
        regexp_extract(rate_text, _RATE_PATTERN, 1).try_cast("int")
    )
    is_valid = col("nm_id").isNotNull() & (rate.isNotNull() | first_value.isNull())
    return cards.withColumns({"vat_rate": rate, "states_rate": is_valid}).drop(
        "characteristics"
    )


def current_rates(vat_entries: DataFrame) -> DataFrame:
    """Return the latest card with a valid VAT rate (`states_rate`) for each product."""
    return deduplicate(vat_entries.filter("states_rate"), ["nm_id"], latest_first())


def stored_vat_rates(warehouse: Warehouse) -> BufferedTable:
    """Return the table of `current_rates` maintained by the card page stream."""
    return BufferedTable(warehouse.table(VAT_RATES), latest_first())


def card_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's latest card into one row per characteristic and value, with values as strings."""
    cards = parse_card_entries(read_pages(spark, data_dir), keep_spelling=True).filter(
        col("nm_id").isNotNull()
    )
    attributes = deduplicate(cards, ["nm_id"], latest_first()).select(
        "nm_id",
        "account",
        posexplode("characteristics").alias("attribute_no", "attribute"),
    )
    raw_value = col("attribute.value")
    items = raw_value.try_cast("array<variant>")
    value_strings = transform(
        when(array_size(items) > 0, items).otherwise(array(raw_value)), spelled_scalar
    )
    values = attributes.select(
        "*", posexplode(value_strings).alias("value_no", "value")
    )
    return values.select(
        "nm_id", "account", "attribute_no", "value_no", "attribute.name", "value"
    )


def vat_due_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VAT included in settled sales net of returns, per account, month and point-in-time VAT rate."""
    lines = read_dated_lines(spark, data_dir).filter(is_sale() | is_return())
    daily_sales = lines.groupBy("account", "nm_id", "date_from").agg(
        F.sum(signed_amount("retail_amount")).alias("amount")
    )
    with_rates = with_vat_rate_as_of(
        daily_sales, rate_histories(read_pages(spark, data_dir)), "date_from"
    )
    monthly_sales = with_rates.groupBy(
        "account", month_start("date_from"), "vat_rate"
    ).agg(to_money(F.sum("amount")).alias("gross"))
    rate = col("vat_rate").cast("bigint")
    return monthly_sales.withColumn(
        "vat", precise_divide(col("gross") * rate, 100 + rate).cast(MONEY_TYPE)
    )


def rate_histories(pages: DataFrame) -> DataFrame:
    """Collect each product's first and last valid rate per load date, oldest first (at most one element per day)."""
    cards = extract_vat_rate(parse_card_entries(pages)).filter("states_rate")
    rate_by_arrival = struct("page_id", "position", "vat_rate")
    daily_rates = cards.groupBy("nm_id", "load_date").agg(
        F.min(rate_by_arrival).alias("first"), F.max(rate_by_arrival).alias("last")
    )
    return daily_rates.groupBy("nm_id").agg(
        sort_array(collect_list(struct("load_date", "first", "last"))).alias("loads")
    )


def with_vat_rate_as_of(
    daily_facts: DataFrame, histories: DataFrame, date_col: str
) -> DataFrame:
    """Add `vat_rate` from the latest card loaded on or before `date_col`, falling back to the product's first card."""
    latest_load = try_element_at(
        F.filter("loads", lambda load: load["load_date"] <= col(date_col)), lit(-1)
    )
    card = coalesce(latest_load["last"], get("loads", 0)["first"])
    return (
        daily_facts.join(histories, "nm_id", "left")
        .withColumn("vat_rate", card["vat_rate"])
        .drop("loads")
    )
