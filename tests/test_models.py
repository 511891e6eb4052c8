"""Tests for the ML models: holdout performance and data leakage."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, lit

from stallbook.plans.models.ad_budget import (
    ad_budget_reallocation,
    fit_responses,
    reallocate,
)
from stallbook.plans.models.buyout import buyout_probability
from stallbook.plans.models.categories import category_from_title, predict_categories
from stallbook.plans.models.day_factors import demand_day_factors, fit_day_factors
from stallbook.plans.models.forecast import order_demand_forecast
from stallbook.plans.models.segments import FEATURES, product_segments
from tests.helpers import (
    parse_date,
    connect_duckdb,
    create_df,
    funnel_record,
    read_input_rows,
    make_rows,
    format_rows,
    to_sorted_tuples,
)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_margins_fit(fitted: pd.DataFrame) -> None:
    assert (
        np.isfinite(fitted[["level", "day_factor"]]).all(axis=None)
        and fitted[["level", "day_factor"]].min(axis=None) >= 0
    )
    assert np.allclose(fitted.expected, fitted.level * fitted.day_factor)
    assert fitted.groupby("date").day_factor.first().mean() == pytest.approx(
        1, abs=0.001
    )
    for key, parameter in (("nm_id", "level"), ("date", "day_factor")):
        assert (fitted.groupby(key)[parameter].nunique() == 1).all()
        sums = fitted.groupby(key)[["expected", "order_count"]].sum()
        assert (
            (sums.expected - sums.order_count).abs()
            <= np.maximum(0.001 * sums.order_count, 0.05)
        ).all()


def test_day_factors_match_product_and_date_totals(spark, data_dir):
    assert_margins_fit(to_pandas(demand_day_factors(spark, data_dir)))


def test_day_factors_converge_when_listings_barely_overlap(spark):
    start = parse_date("2026-01-01")
    staggered_rows = [
        (n, start + timedelta(n + offset), 1000 + 100 * offset)
        for n in range(60)
        for offset in (0, 1)
    ]
    isolated_rows = [(99, start - timedelta(1), 0), (98, start - timedelta(2), 5)]
    assert_margins_fit(
        to_pandas(
            fit_day_factors(
                create_df(
                    spark,
                    "nm_id bigint, date date, order_count bigint",
                    *staggered_rows,
                    *isolated_rows,
                )
            )
        )
    )


def test_forecast_is_no_worse_than_baseline_on_holdout_week(spark, large_sample_dir):
    holdout = to_pandas(order_demand_forecast(spark, large_sample_dir))
    assert (
        holdout.article_id.nunique() >= 500 and holdout.forecast.between(0, 1e9).all()
    )
    assert (holdout.forecast - holdout.actual).abs().sum() <= (
        holdout.baseline - holdout.actual
    ).abs().sum()
    assert holdout.forecast.sum() == pytest.approx(holdout.actual.sum(), rel=0.15)


def test_forecast_reports_actual_demand_without_target_leakage(
    spark, messy_dir, inputs
):
    orders = read_input_rows(messy_dir, "mp_orders")
    lines = {
        (row["article_id"], row["date"], row["srid"]) for row in orders if row["srid"]
    }
    demand = Counter(line[:2] for line in lines if None not in line)
    cutoff = parse_date("2026-01-20")
    totals = {
        product: sum(demand[product, cutoff - timedelta(n)] for n in range(14))
        for product, _ in list(demand)
    }
    holdout_days = [cutoff + timedelta(n) for n in range(1, 8)]
    expected = sorted(
        (product, day, demand[product, day], total / 14)
        for product, total in totals.items()
        if total
        for day in holdout_days
    )

    with_holdout = to_sorted_tuples(order_demand_forecast(spark, messy_dir))
    without_holdout = to_sorted_tuples(
        order_demand_forecast(
            spark,
            inputs(
                mp_orders=[
                    row for row in orders if row["date"] and row["date"] <= cutoff
                ]
            ),
        )
    )
    assert [row[:4] for row in with_holdout] == expected
    assert [row[4] for row in with_holdout] == pytest.approx(
        [row[4] for row in without_holdout]
    )


def test_buyout_probability_is_no_worse_than_baseline(spark, large_sample_dir):
    scored = to_pandas(
        buyout_probability(spark, large_sample_dir).where("date <= '2026-01-14'")
    )
    assert (
        len(scored) >= 5000
        and scored.probability.between(0, 1, inclusive="neither").all()
    )
    model_loss, baseline_loss = (
        -np.log(np.where(scored.bought, p, 1 - p)).mean()
        for p in (scored.probability, scored.baseline)
    )
    assert model_loss <= baseline_loss


def test_buyout_scores_have_no_target_leakage(spark, sample_dir, inputs):
    outcomes = (
        connect_duckdb(sample_dir)
        .sql(
            """SELECT srid, min(article_id), min(date),
                  srid IN (SELECT srid FROM mp_sales WHERE is_realization AND srid <> '')
           FROM mp_orders WHERE srid <> '' AND date IS NOT NULL GROUP BY srid ORDER BY srid"""
        )
        .fetchall()
    )
    holdout_orders = [
        order for order in outcomes if order[2] >= parse_date("2026-01-01")
    ]
    train_counts = Counter(
        (product, bought)
        for _, product, day, bought in outcomes
        if day < parse_date("2026-01-01")
    )
    prior_rate = (
        sum(count for (_, bought), count in train_counts.items() if bought) + 1
    ) / (train_counts.total() + 2)

    def compute_baseline(product):
        bought, refused = (
            0 if product is None else train_counts[product, outcome]
            for outcome in (True, False)
        )
        return (bought + 10 * prior_rate) / (bought + refused + 10)

    scored = to_sorted_tuples(buyout_probability(spark, sample_dir))
    assert [row[:4] for row in scored] == holdout_orders
    assert [row[4] for row in scored] == pytest.approx(
        [compute_baseline(order[1]) for order in holdout_orders]
    )

    holdout_srids = {order[0] for order in holdout_orders}
    tables = {
        name: read_input_rows(sample_dir, name)
        for name in ("mp_orders", "mp_sales", "articles")
    }
    tables["mp_sales"] = [
        row for row in tables["mp_sales"] if row["srid"] not in holdout_srids
    ]
    assert [
        row[5] for row in to_sorted_tuples(buyout_probability(spark, inputs(**tables)))
    ] == [row[5] for row in scored]


def test_segments_are_compact_converged_and_deterministic(
    spark, large_sample_dir, configure
):
    products = to_pandas(product_segments(spark, large_sample_dir).orderBy("nm_id"))
    scaled_features = products[list(FEATURES)] / products[list(FEATURES)].std(ddof=0)
    centroids = scaled_features.groupby(products.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == products.segment).mean() >= 0.97
    assert distances[products.index, products.segment].sum() <= 0.6 * len(
        FEATURES
    ) * len(products)

    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert to_sorted_tuples(
        product_segments(spark, large_sample_dir), "nm_id", "segment"
    ) == list(zip(products.nm_id, products.segment))


def test_category_accuracy_is_no_worse_than_first_word_baseline(
    spark, large_sample_dir
):
    products = to_pandas(category_from_title(spark, large_sample_dir)).dropna(
        subset="subject_name"
    )
    first_word_hits = 0
    for _, categories in products.subject_name.groupby(
        products.title.str.lower().str.split(" ").str[0]
    ):
        for label in categories:
            other_counts = Counter(categories) - Counter([label])
            first_word_hits += label == min(
                other_counts, key=lambda name: (-other_counts[name], name), default=None
            )
    assert len(products) >= 500
    assert (
        products.predicted == products.subject_name
    ).mean() >= first_word_hits / len(products) - 0.01


@pytest.mark.parametrize("listed", ["Чай", "Шапки", "Зонты", None])
def test_category_prediction_ignores_own_label(spark, listed):
    schema = "nm_id int, title string, subject_name string"
    products_df = create_df(
        spark,
        schema,
        (1, "ЧАЙ чёрный", listed),
        (2, "чай белый", "Чай"),
        (3, "Шапка", "Шапки"),
        (4, "Шапка", "Шапки"),
    )
    assert predict_categories(products_df).where("nm_id = 1").first().predicted == "Чай"
    assert (
        predict_categories(products_df.where("nm_id IN (1, 3)"))
        .where("nm_id = 1")
        .first()
        .predicted
        == "Шапки"
    )
    assert predict_categories(products_df.where("nm_id = 1")).first().predicted is None


def test_reallocation_preserves_account_totals_and_respects_bounds(spark, data_dir):
    allocation = to_pandas(ad_budget_reallocation(spark, data_dir))
    accounts = allocation.groupby("account")[
        ["current_budget", "new_budget", "added_profit"]
    ].sum()
    assert len(allocation) and allocation.advert_id.is_unique
    assert (accounts.current_budget == accounts.new_budget).all() and (
        accounts.added_profit > -0.05
    ).all()
    tolerance = Decimal("0.03")
    assert (
        (allocation.new_budget >= allocation.current_budget / 2 - tolerance)
        & (allocation.new_budget <= 2 * allocation.current_budget + tolerance)
    ).all()


def test_recovers_known_responses_and_reallocates_budget_accordingly(spark):
    rng = random.Random(5)
    true_responses = {1: 1.0, 2: 1.3, 3: 0.0}
    daily_rows = []
    for advert_id, response in true_responses.items():
        for _ in range(600):
            spend = rng.randint(10, 400)
            orders = 10 + response * math.sqrt(spend) + rng.gauss(0, 1)
            daily_rows.append((advert_id, spend, orders, orders, 50 * orders))
    spend_schema = "advert_id int, spend decimal(12,2)"
    observed_df = create_df(
        spark,
        f"{spend_schema}, orders double, costed_orders double, margin double",
        *daily_rows,
    )
    accounts_df = observed_df.select("advert_id", lit("A").alias("account")).distinct()
    campaigns_df = accounts_df.withColumn("current_budget", lit(Decimal("100.00")))
    allocation = to_pandas(
        reallocate(
            campaigns_df.join(fit_responses(observed_df, accounts_df), "advert_id")
        ).orderBy("advert_id")
    )
    assert list(allocation.response) == pytest.approx(
        list(true_responses.values()), abs=0.05
    )
    assert list(map(float, allocation.new_budget)) == pytest.approx(
        [250 / 2.69, 250 * 1.69 / 2.69, 50], rel=0.05
    )


def test_current_budget_is_mean_daily_spend_for_campaigns_with_recent_spend(
    spark, data_dir
):
    expected_sql = """
        SELECT advert_id, round(avg(spend)::DECIMAL(30, 8), 2)
        FROM (SELECT advert_id, date, sum(upd_sum) AS spend FROM advert_spend GROUP BY ALL)
        WHERE spend > 0 AND date BETWEEN '2026-01-21' AND '2026-01-27' GROUP BY ALL ORDER BY 1 NULLS FIRST"""
    allocation_df = ad_budget_reallocation(spark, data_dir)
    assert (
        to_sorted_tuples(allocation_df, "advert_id", "current_budget")
        == connect_duckdb(data_dir).sql(expected_sql).fetchall()
    )


def test_reallocation_trains_on_full_history_and_preserves_unknown_campaign_budgets(
    spark, inputs
):
    old_days = ["2025-03-01", "2025-03-02"]
    charges = [
        (1, old_days[0], 100),
        (1, old_days[1], 400),
        (1, "2026-01-27", 70),
        (2, "2026-01-27", 30),
    ]
    data_dir = inputs(
        advert_spend=make_rows("advert_id date upd_sum", *charges),
        advert_stat=make_rows(
            "date", *zip(old_days), campaign_id=1, article_id=1, account="A"
        ),
        mp_orders=make_rows(
            "srid date", *zip("abc", [old_days[0], *[old_days[1]] * 2]), article_id=1
        ),
    )
    allocation_df = ad_budget_reallocation(spark, data_dir).withColumn(
        "response", col("response") > 0
    )
    assert format_rows(
        allocation_df, "advert_id", "account", "response", "new_budget"
    ) == ["1 A True 70.00", "2 - - 30.00"]


def test_forecast_trains_on_full_order_history(spark, sample_dir, inputs, tmp_path):
    orders = read_input_rows(sample_dir, "mp_orders")
    prior_year_orders = [
        {**order, "date": order["date"] - timedelta(364)}
        for order in orders
        if order["date"]
    ]
    coefficients = []
    for history in (orders, orders + prior_year_orders):
        order_demand_forecast(spark, inputs(mp_orders=history), tmp_path)
        coefficients.append(
            list(
                LinearRegressionModel.load(
                    f"{tmp_path}/models/order_demand_forecast"
                ).coefficients
            )
        )
    assert coefficients[0] != pytest.approx(coefficients[1], abs=1e-4)


def test_models_use_current_records_and_latest_title(spark, inputs):
    records = [
        funnel_record(
            1,
            1,
            "2026-01-05",
            loaded="2026-01-06",
            product={"title": "old"},
            openCount=999,
            orderCount=9,
        ),
        funnel_record(
            2,
            1,
            "2026-01-05",
            product={"title": "new"},
            openCount=20,
            cartCount=5,
            orderCount=2,
        ),
        funnel_record(3, 1, "2026-01-06", orderCount=-1),
        funnel_record(4, 2, "2026-01-05", openCount=0, orderCount=0),
        funnel_record(5, 3, "2026-01-05", openCount=1),
    ]
    data_dir = inputs(funnel_records=records)
    assert format_rows(demand_day_factors(spark, data_dir), "nm_id", "order_count") == [
        "1 2",
        "2 0",
    ]
    assert format_rows(product_segments(spark, data_dir), "nm_id", *FEATURES) == [
        "1 2.3026 0.25 0.4",
        "3 0.0 0.0 0.0",
    ]
    assert format_rows(category_from_title(spark, data_dir), "nm_id", "title") == [
        "1 new"
    ]
