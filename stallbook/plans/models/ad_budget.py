"""Profit-maximizing allocation of each account's advertising budget.

Orders are assumed to grow with the square root of spend, which gives diminishing returns. The response is
estimated from day-to-day variation within a campaign. The estimate is observational rather than causal, so
the change to each budget is capped.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    struct,
    trim,
    when,
)

from stallbook.defaults import AS_OF, FLAT_COMMISSION_PERCENT, TAX_PERCENT
from stallbook.functions.amounts import (
    mean,
    to_money,
    net_of_fees,
    or_zero,
    safe_ratio,
    sum_money,
    total,
)
from stallbook.functions.periods import Period, trailing_days
from stallbook.functions.text import normalize_account_key
from stallbook.operators.joins import adaptive_lookup, lookup
from stallbook.operators.ordered import allocate
from stallbook.plans.ads.spend import CAMPAIGN_DAY, advertised_products
from stallbook.plans.catalog.articles import with_family
from stallbook.plans.orders.lines import daily_demand
from stallbook.plans.profit.books import ARTICLE_DAY, PnlInputs
from stallbook.plans.profit.costs import daily_costs
from stallbook.session import checkpoint

# Shrinkage strength: a campaign's slope outweighs its account's once its relative spend's sum of squares exceeds this.
POOLING = 1.0

# Bounds on a new budget, as multiples of the current one.
MIN_FACTOR, MAX_FACTOR = 0.5, 2.0

# Number of grid search steps for the common marginal return. The grid is geometric, with ratio 2**(1/4).
SEARCH_STEPS = 64


def ad_budget_reallocation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, budget_days: int = 7
) -> DataFrame:
    """Fit each campaign's order response to spend, then reallocate each account's budget to maximize profit.

    The model is trained on all days before `as_of`. A campaign's current budget is its mean spend over the days
    with charges in the last `budget_days` days. Campaigns with no account or no statistics keep that budget.
    """
    inputs = PnlInputs(spark, data_dir, Period(date.min, as_of - timedelta(1)))
    daily_charges = (
        inputs.dated("advert_spend")
        .groupBy(*CAMPAIGN_DAY)
        .agg(sum_money("upd_sum").alias("spend"))
    )
    spend = daily_charges.filter(col("spend") > 0)
    recent_spend = spend.filter(trailing_days(as_of, budget_days).holds())
    budgets = recent_spend.groupBy("advert_id").agg(
        to_money(mean("spend")).alias("current_budget")
    )

    ad_stats = inputs.dated("advert_stat").filter(col("account").isNotNull())
    latest_account = F.max(struct("date", normalize_account_key(trim("account"))))[
        "account"
    ]
    campaign_accounts = ad_stats.groupBy(col("campaign_id").alias("advert_id")).agg(
        latest_account.alias("account")
    )
    responses = fit_responses(
        _campaign_days(inputs).join(spend, CAMPAIGN_DAY), campaign_accounts
    )
    campaigns = budgets.join(campaign_accounts, "advert_id", "left").join(
        responses, "advert_id", "left"
    )
    campaigns = checkpoint(
        campaigns.select(
            "account", "advert_id", "current_budget", "response", "unit_margin"
        )
    )

    is_fitted = col("response").isNotNull()
    defaults = {
        "new_budget": col("current_budget"),
        "added_orders": lit(0.0),
        "added_profit": lit(0.0),
    }
    return reallocate(campaigns.filter(is_fitted)).unionByName(
        campaigns.filter(~is_fitted).withColumns(defaults)
    )


def _campaign_days(inputs: PnlInputs) -> DataFrame:
    """Aggregate orders and margin per campaign and day, splitting a product's orders evenly across its campaigns."""
    orders = inputs.dated("mp_orders")
    prices = (
        orders.filter("price_with_disc > 0")
        .groupBy("article_id")
        .agg(mean("price_with_disc").alias("price"))
    )
    costs = daily_costs(inputs.dated("cost_price")).groupBy("local_vendor_code")
    latest_costs = costs.agg(max_by("cost", "date").alias("cost"))
    products = adaptive_lookup(
        with_family(prices, inputs.whole_table("articles")),
        latest_costs,
        ["local_vendor_code"],
    )
    unit_margin = net_of_fees(col("price"), TAX_PERCENT, FLAT_COMMISSION_PERCENT) - col(
        "cost"
    )

    campaign_products = checkpoint(advertised_products(inputs.dated("advert_stat")))
    attributed_orders = (
        campaign_products.groupBy(*ARTICLE_DAY)
        .count()
        .join(daily_demand(orders), ARTICLE_DAY)
        .join(
            products.select("article_id", unit_margin.alias("unit_margin")),
            "article_id",
            "left",
        )
        .select(
            *ARTICLE_DAY, (col("demand") / col("count")).alias("orders"), "unit_margin"
        )
    )
    return (
        lookup(campaign_products, attributed_orders, ARTICLE_DAY)
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            total("orders").alias("orders"),
            F.sum(when(col("unit_margin").isNotNull(), col("orders"))).alias(
                "costed_orders"
            ),
            F.sum(col("orders") * col("unit_margin")).alias("margin"),
        )
    )


def fit_responses(campaign_days: DataFrame, campaign_accounts: DataFrame) -> DataFrame:
    """Estimate each campaign's `response` (orders per square root of spend) and `unit_margin` (null without a cost).

    Slopes are normalized to the ad-driven share of orders, then partially pooled within each account.
    """
    sqrt_spend = sqrt("spend")
    orders = col("orders")
    campaigns = campaign_days.groupBy("advert_id").agg(
        safe_ratio(F.sum("margin"), F.sum("costed_orders")).alias("unit_margin"),
        (avg(orders) / avg(sqrt_spend)).alias("scale"),
        or_zero(
            safe_ratio(regr_sxy(orders, sqrt_spend), avg(orders) * avg(sqrt_spend))
        ).alias("sxy"),
        (regr_sxx(orders, sqrt_spend) / avg(sqrt_spend) ** 2).alias("sxx"),
    )
    with_account = checkpoint(campaigns.join(campaign_accounts, "advert_id"))
    pooled = with_account.groupBy("account").agg(
        (F.sum("sxy") / (F.sum("sxx") + POOLING)).alias("usual_share")
    )
    share = (col("sxy") + POOLING * col("usual_share")) / (col("sxx") + POOLING)
    response = col("scale") * least(greatest(share, lit(0.0)), lit(1.0))
    return lookup(with_account, pooled, ["account"]).select(
        "advert_id", response.alias("response"), "unit_margin"
    )


def reallocate(campaigns: DataFrame) -> DataFrame:
    """Add `new_budget` and its expected incremental orders and profit, preserving each account's total budget.

    At the optimum, all campaigns inside their bounds have the same marginal return, so their budgets are
    proportional to (response x margin) squared. A grid search brackets the scale factor that uses the full
    budget, and the two bracketing allocations are interpolated. Campaigns with unknown margin keep their budget.
    """
    current = col("current_budget").cast("double")
    weight = greatest(col("response") * col("unit_margin"), lit(0.0)) ** 2
    campaigns = checkpoint(campaigns)
    accounts = campaigns.groupBy("account").agg(
        to_money(F.sum("current_budget")).alias("budget"),
        or_zero(safe_ratio(F.sum(current), F.sum(weight))).alias("unit"),
    )
    scaled = lookup(campaigns, accounts, ["account"])

    def compute_budget(step: Column) -> Column:
        unbounded = col("unit") * weight * F.pow(2.0, (step - SEARCH_STEPS / 4) / 4)
        bounded = least(greatest(unbounded, MIN_FACTOR * current), MAX_FACTOR * current)
        return (
            when(col("unit_margin").isNull(), current)
            .when(step == 0, MIN_FACTOR * current)
            .when(step >= SEARCH_STEPS, MAX_FACTOR * current)
            .otherwise(bounded)
        )

    step, spent = col("step"), col("spent")
    grid = scaled.withColumn("step", explode(sequence(lit(0), lit(SEARCH_STEPS))))
    totals = grid.groupBy("account", "budget", "step").agg(
        F.sum(compute_budget(step)).alias("spent")
    )
    fraction = safe_ratio(
        col("budget") - spent,
        lead(spent).over(Window.partitionBy("account").orderBy(step)) - spent,
    )
    feasible_steps = totals.withColumn("mix", or_zero(fraction)).filter(
        (spent <= col("budget")) | (step == 0)
    )
    brackets = feasible_steps.groupBy("account").agg(
        F.max(step).alias("step"), max_by("mix", step).alias("mix")
    )

    interpolated = compute_budget(step) + col("mix") * (
        compute_budget(step + 1) - compute_budget(step)
    )
    planned = lookup(scaled, brackets, ["account"]).withColumn(
        "planned", to_money(interpolated)
    )
    allocated = allocate(planned, "budget", "planned", ["advert_id"], ["account"])
    added_orders = col("response") * (sqrt("allocated") - sqrt(current))
    return allocated.select(
        *campaigns.columns,
        col("allocated").alias("new_budget"),
        added_orders.alias("added_orders"),
        or_zero(added_orders * col("unit_margin")).alias("added_profit"),
    )
