"""Reconciliation of the three P&L models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from stallbook.defaults import AS_OF
from stallbook.functions.periods import year_to_date
from stallbook.functions.text import normalize_account_key
from stallbook.operators.shaping import union_all
from stallbook.plans.profit.books import ACCOUNT_DAY, PnlInputs
from stallbook.plans.profit.category_rate import category_rate_pnl
from stallbook.plans.profit.flat_rate import flat_rate_pnl
from stallbook.plans.profit.mart import mart_pnl

MODELS = ("mart", "flat", "category")


def pnl_model_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare the models' revenue and profit after ad spend per account and day. Defaults to the year to date.

    The models treat bonuses, unrealized sales and missing costs differently; `profit_spread` shows the impact.
    """
    inputs = PnlInputs(
        spark, data_dir, year_to_date(as_of).overridden(first_day, last_day)
    )

    def select_measures(
        model: str, df: DataFrame, revenue_col: str, profit_col: str
    ) -> DataFrame:
        return df.select(*ACCOUNT_DAY, revenue_col, profit_col).toDF(
            *ACCOUNT_DAY, f"{model}_revenue", f"{model}_profit"
        )

    mart = mart_pnl(inputs).withColumn("account", normalize_account_key())
    combined = union_all(
        select_measures(
            "mart", mart, "orders_sum", "profit_cond_sales_minus_adv_spend"
        ),
        select_measures(
            "flat",
            flat_rate_pnl(inputs),
            "orders_sum",
            "profit_cond_sales_minus_adv_spend",
        ),
        select_measures(
            "category",
            category_rate_pnl(inputs),
            "revenue",
            "profit_cond_minus_adv_spend",
        ),
    )
    revenue_cols, profit_cols = (
        [f"{model}_{measure}" for model in MODELS] for measure in ("revenue", "profit")
    )
    account_days = combined.groupBy(*ACCOUNT_DAY).agg(
        *(F.sum(name).alias(name) for name in revenue_cols + profit_cols)
    )
    return account_days.withColumn(
        "profit_spread", greatest(*profit_cols) - least(*profit_cols)
    )
