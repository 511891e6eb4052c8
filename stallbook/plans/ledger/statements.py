"""Monthly statements based on settled amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from stallbook.functions.amounts import (
    MONEY_TYPE,
    margin_percent,
    to_money,
    or_zero,
    safe_ratio,
    sum_money,
    sum_where,
    total,
)
from stallbook.functions.periods import month_start
from stallbook.functions.text import has_order_id
from stallbook.operators.joins import lookup
from stallbook.operators.ordered import allocate
from stallbook.operators.ranking import top_n_per_group
from stallbook.operators.shaping import union_all
from stallbook.plans.catalog.articles import with_family
from stallbook.plans.ledger.lines import (
    FEES,
    WITHHELD,
    total_charges,
    has_product,
    is_return,
    is_sale,
    net_payout,
    read_dated_lines,
    is_loan_repayment,
    signed_amount,
)
from stallbook.plans.profit.costs import with_forward_filled_cost
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_input, read_inputs

ACCOUNT_MONTH = ["account", "month_start"]
STATEMENT_LEVELS = [*ACCOUNT_MONTH, "supplier_oper_name"]


def ledger_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line counts, order counts, proceeds and charges by account, month and operation.

    Includes subtotals and a grand total. `depth` is the number of those three columns that a row is grouped by.
    """
    lines = read_input(spark, data_dir, "daily_ledger").withColumn(
        "month_start", month_start("date_from")
    )
    leaf_totals = lines.groupBy(*STATEMENT_LEVELS).agg(
        count("*").alias("line_count"),
        sum_money(signed_amount("ppvz_for_pay")).alias("proceeds"),
        sum_money(total_charges(WITHHELD + FEES)).alias("charges"),
    )
    first_occurrences = _count_first_occurrences(lines.filter(has_order_id()))
    depth = len(STATEMENT_LEVELS) - bit_count(grouping_id())
    order_counts_by_depth = array(
        *(total(f"new_at_{level}") for level in range(len(STATEMENT_LEVELS) + 1))
    )
    totals = (
        union_all(leaf_totals, first_occurrences)
        .rollup(*STATEMENT_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("line_count").alias("line_count"),
            order_counts_by_depth[depth].alias("order_count"),
            to_money(F.sum("proceeds")).alias("proceeds"),
            to_money(F.sum("charges")).alias("charges"),
        )
    )
    return totals.select(
        "depth", *STATEMENT_LEVELS, "line_count", "order_count", "proceeds", "charges"
    )


def _count_first_occurrences(lines: DataFrame) -> DataFrame:
    """For each leaf group and rollup depth, count the orders not present in an earlier group of the same subtotal.

    Unlike distinct counts, these are additive, so the ledger is shuffled once rather than once per depth. The set
    of groups collected for each order is bounded by the size of the statement.
    """
    orders = lines.groupBy("srid").agg(
        sort_array(collect_set(struct(*STATEMENT_LEVELS))).alias("cells")
    )
    adjacent_groups = transform(
        "cells", lambda group, index: struct(group, get("cells", index - 1))
    )
    pairs = orders.select(inline(adjacent_groups).alias("cell", "before"))
    prefix_matches = [col("before").isNotNull()]
    for level in STATEMENT_LEVELS:
        prefix_matches.append(
            prefix_matches[-1] & col("cell")[level].eqNullSafe(col("before")[level])
        )
    return pairs.groupBy(*(f"cell.{level}" for level in STATEMENT_LEVELS)).agg(
        *(
            count_if(~is_match).alias(f"new_at_{depth}")
            for depth, is_match in enumerate(prefix_matches)
        )
    )


def top_products_by_account(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top products by settled revenue for each account and month, with their revenue share."""
    lines = read_dated_lines(spark, data_dir).filter(
        (is_sale() | is_return()) & has_product()
    )
    product_totals = lines.groupBy("account", month_start("date_from"), "nm_id").agg(
        sum_money(signed_amount("retail_amount")).alias("revenue"),
        count_if(is_sale()).alias("sale_lines"),
        count_if(is_return()).alias("return_lines"),
    )
    monthly_totals = lines.groupBy("account", month_start("date_from")).agg(
        sum_money(signed_amount("retail_amount")).alias("all")
    )
    top_products = top_n_per_group(
        product_totals, ACCOUNT_MONTH, [desc("revenue"), "nm_id"], places
    )
    return top_products.join(monthly_totals, ACCOUNT_MONTH).select(
        *ACCOUNT_MONTH,
        "place",
        "nm_id",
        "revenue",
        "sale_lines",
        "return_lines",
        safe_ratio(col("revenue"), col("all")).alias("share"),
    )


def product_settled_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margin per product, net of returns, withheld charges and the last known cost of goods."""
    articles, cost_price = read_inputs(spark, data_dir, "articles", "cost_price")
    lines = read_dated_lines(spark, data_dir).filter(has_product())
    daily_totals = lines.groupBy(
        col("nm_id").alias("article_id"), col("date_from").alias("date")
    ).agg(
        sum_money(signed_amount("retail_amount")).alias("revenue"),
        sum_money(net_payout()).alias("net_payout"),
        F.sum(signed_amount("quantity")).alias("units"),
        count_if(is_sale() | is_return()).alias("goods_lines"),
    )
    daily_with_cost = with_forward_filled_cost(
        checkpoint(with_family(daily_totals, articles)), cost_price
    )
    monthly_totals = daily_with_cost.groupBy(
        col("article_id").alias("nm_id"), month_start("date")
    ).agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("net_payout").cast(MONEY_TYPE).alias("net_payout"),
        to_money(F.sum(col("units") * col("cost"))).alias("goods_cost"),
        sum_where(col("cost").isNull(), "goods_lines").alias("uncosted_lines"),
    )
    margin = col("net_payout") - col("goods_cost")
    return monthly_totals.withColumns(
        {
            "margin": to_money(margin),
            "margin_percent": margin_percent(margin, col("revenue")).cast(MONEY_TYPE),
        }
    )


def overhead_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's monthly fees and non-loan deductions to its products in proportion to sales.

    Allocations sum exactly to the total. For a month with no sales, the overhead goes on one row with a null product.
    """
    overhead = total_charges(FEES) + when(is_loan_repayment(), 0).otherwise(
        or_zero("deduction")
    )
    sold_product_id = when(is_sale() & has_product(), col("nm_id")).alias("nm_id")
    grouped = read_dated_lines(spark, data_dir).groupBy(
        "account", month_start("date_from"), sold_product_id
    )
    product_totals = checkpoint(
        grouped.agg(
            sum_money(overhead).alias("charged"),
            sum_money("retail_amount").alias("sold"),
        )
    )

    has_sales = col("nm_id").isNotNull() & (col("sold") > 0)
    monthly_totals = product_totals.groupBy(*ACCOUNT_MONTH).agg(
        to_money(F.sum("charged")).alias("overhead"),
        count_if(has_sales).alias("products"),
    )
    allocation_targets = union_all(
        lookup(product_totals.filter(has_sales), monthly_totals, ACCOUNT_MONTH),
        monthly_totals.filter(col("products") == 0),
    )
    weighted = allocation_targets.withColumn("weight", coalesce("sold", lit(1)))
    return allocate(weighted, "overhead", "weight", ["nm_id"], ACCOUNT_MONTH).select(
        *ACCOUNT_MONTH,
        "nm_id",
        to_money("sold").alias("sales_amount"),
        "overhead",
        "allocated",
    )
