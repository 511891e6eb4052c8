"""Data quality checks on the raw settlement pages."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from stallbook.functions.amounts import PRICE_TYPE, or_zero, total
from stallbook.functions.json_values import lenient_cast
from stallbook.operators.ordered import with_previous
from stallbook.operators.ranking import top_n_per_group
from stallbook.plans.ledger.fields import LINE_KEY, SOURCE_FIELDS
from stallbook.plans.ledger.lines import WITHHELD
from stallbook.session import checkpoint
from stallbook.sources import feeds
from stallbook.sources.pages import (
    read_pages,
    filter_records,
    parse_entries,
    parse_entries_as_map,
    parse_entries_with_variant_fields,
)

# Amount fields used to compute a payout.
PAYOUT_AMOUNTS = ("ppvz_for_pay", *WITHHELD)

# Fields checked for values that would overflow a decimal(5,2) column.
AUDITED_FIELDS = (
    "retail_price",
    "retail_amount",
    "sale_percent",
    "commission_percent",
    "retail_price_withdisc_rub",
    "delivery_amount",
    "return_amount",
    "delivery_rub",
    "product_discount_for_report",
    "supplier_promo",
    "ppvz_spp_prc",
    "ppvz_kvw_prc_base",
    "ppvz_kvw_prc",
    "sup_rating_prc_up",
    "ppvz_sales_commission",
    "ppvz_for_pay",
    "ppvz_reward",
    "acquiring_fee",
    "payment_processing",
    "ppvz_vw",
    "ppvz_vw_nds",
    "penalty",
    "additional_payment",
    "rebill_logistic_cost",
    "storage_fee",
    "deduction",
    "acceptance",
    "installment_cofinancing_amount",
    "wibes_wb_discount_percent",
    "cashback_amount",
    "cashback_discount",
    "cashback_commission_change",
)

# Number of consecutive pages per slice when comparing versions of a line.
PAGES_PER_SLICE = 64


def parse_payout_records(pages: DataFrame) -> DataFrame:
    """Parse the key and payout amounts of every record on the settlement pages, including duplicates."""
    records = filter_records(
        parse_entries(pages, feeds.LEDGER, loose_fields=PAYOUT_AMOUNTS)
    )
    return records.withColumns(
        {name: lenient_cast(col(name), PRICE_TYPE) for name in PAYOUT_AMOUNTS}
    )


def ledger_overflow_audit(
    spark: SparkSession,
    data_dir: str,
    limit: Decimal = Decimal("999.99"),
    absolute: bool = False,
    examples: int = 5,
) -> DataFrame:
    """Count raw settlement values above `limit` per field, with the maximum and the first `examples` values.

    If `absolute` is set, absolute values are compared with the limit.
    """
    records = filter_records(
        parse_entries_with_variant_fields(
            read_pages(spark, data_dir), feeds.LEDGER, AUDITED_FIELDS
        )
    )
    stack_args = ", ".join(f"'{field}', record.{field}" for field in AUDITED_FIELDS)
    unpivoted = records.selectExpr(
        "page_id",
        "position",
        f"stack({len(AUDITED_FIELDS)}, {stack_args}) AS (field, sent)",
    )

    def cast_for_comparison(data_type: str) -> Column:
        number = lenient_cast(col("sent"), data_type)
        return F.abs(number) if absolute else number

    # The double handles any magnitude; the decimal resolves values too close to the limit for double precision.
    exceeds_limit = (cast_for_comparison("double") >= float(limit)) & coalesce(
        cast_for_comparison("decimal(38,28)") > limit, lit(True)
    )
    value = lenient_cast(col("sent"), "double").alias("value")
    violations = checkpoint(
        unpivoted.filter(exceeds_limit).select("field", "page_id", "position", value)
    )

    counts = violations.groupBy("field").agg(
        count("*").alias("offender_count"), F.max("value").alias("max_value")
    )
    earliest = top_n_per_group(
        violations, ["field"], ["page_id", "position"], examples
    ).groupBy("field")
    ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
    return counts.join(earliest.agg(ordered_values.alias("first_values")), "field")


def ledger_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report presence counts and the first and last load dates for each declared or received settlement field."""
    records = filter_records(
        parse_entries_as_map(read_pages(spark, data_dir), feeds.LEDGER)
    )
    map_entries = F.map_entries("record")
    # Append a null sentinel entry to each record, so that the null key's count is the total record count.
    exploded = records.select("load_date", inline(array_append(map_entries, lit(None))))
    field_stats = checkpoint(
        exploded.groupBy(col("key").alias("field")).agg(
            count("*").alias("present_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )
    record_count = (
        field_stats.filter(col("field").isNull()).agg(total("present_count")).first()[0]
    )
    declared = spark.range(1).select(
        explode(lit(list(SOURCE_FIELDS))).alias("field"), lit(True).alias("known")
    )
    return (
        field_stats.filter(col("field").isNotNull())
        .join(declared, "field", "full")
        .select(
            "field",
            col("known").isNotNull().alias("declared"),
            or_zero("present_count").alias("present_count"),
            or_zero("null_count").alias("null_count"),
            (record_count - or_zero("present_count")).alias("absent_count"),
            "first_load",
            "last_load",
        )
    )


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout amounts that changed when a settlement line was resent. Loads overwrite these values."""
    versions = with_previous(
        parse_payout_records(read_pages(spark, data_dir)),
        struct(*PAYOUT_AMOUNTS),
        order=["page_id", "position"],
        per=LINE_KEY,
        slice_by=expr(f"page_id div {PAGES_PER_SLICE}"),
    )
    amounts = (
        struct(
            lit(name).alias("field"),
            col("previous")[name].alias("old"),
            col(name).alias("new"),
        )
        for name in PAYOUT_AMOUNTS
    )
    comparison = versions.filter(col("previous").isNotNull()).select(
        "*", inline(array(*amounts))
    )
    return comparison.filter(~col("old").eqNullSafe(col("new"))).select(
        "page_id",
        "position",
        "field",
        "account",
        "load_date",
        *LINE_KEY,
        col("old").alias("old_amount"),
        col("new").alias("new_amount"),
    )
