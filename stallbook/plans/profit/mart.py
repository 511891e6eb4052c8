"""P&L model aggregated from the daily product mart."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallbook.defaults import AS_OF, MISSING_TEXT
from stallbook.functions.amounts import sum_money
from stallbook.functions.periods import trailing_days
from stallbook.plans.profit.books import (
    ACCOUNT_DAY,
    PnlInputs,
    finalize_measures,
    pnl_table_spec,
    upsert_pnl,
)

PNL_MART = pnl_table_spec("pnl_mart")

# Measure -> source mart column, for measures that are simple sums.
_SUMMED_AMOUNTS = {
    "orders_sum": "orders_sum_rub",
    "sales_sum": "sales_sum",
    "profit_by_ind_cond_orders": "profit_by_cond_orders",
    "profit_by_ind_cond_sales": "profit_by_cond_sales",
    "general_profit_orders": "profit_by_orders",
}


def mart_pnl(books: PnlInputs) -> DataFrame:
    """Aggregate the mart's precomputed estimates per assigned account and day."""
    assigned = books.dated("product_days").filter(col("account") != MISSING_TEXT)
    agg_exprs = (measure.alias(name) for name, measure in mart_measures().items())
    return finalize_measures(assigned.groupBy(*ACCOUNT_DAY).agg(*agg_exprs))


def mart_measures(
    sum_ad_spend: Callable[[str], Column] = sum_money,
) -> dict[str, Column]:
    """Return aggregate expressions that compute the unrounded P&L measures from a mart."""
    return {
        **{measure: sum_money(source) for measure, source in _SUMMED_AMOUNTS.items()},
        "adv_spend": sum_ad_spend("adv_spend"),
        "bonuses": sum_ad_spend("bonuses"),
        "order_count": F.sum("orders_count"),
        "sales_count": F.sum("sales_count"),
        "cost_price_orders": F.sum(col("orders_count") * col("purchase_price")),
        "cost_price_sales": F.sum(col("sales_count") * col("purchase_price")),
        "profit_cond_sales_minus_adv_spend": sum_money("profit_by_cond_sales")
        - sum_ad_spend("adv_spend"),
    }


def pnl_from_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 30,
    until_days_ago: int = 1,
) -> DataFrame:
    """Recompute and upsert the trailing days of P&L per account from the product mart."""
    inputs = PnlInputs(spark, data_dir, trailing_days(as_of, days, until_days_ago))
    return upsert_pnl(spark, output_dir, PNL_MART, mart_pnl(inputs))
