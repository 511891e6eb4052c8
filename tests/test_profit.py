"""Tests for the profit models, using small inputs whose results can be verified by hand."""

import pyarrow.parquet as pq
import pytest

from stallbook.plans.profit.category_rate import pnl_category_rate
from stallbook.plans.profit.exports import pnl_history_append
from stallbook.plans.profit.flat_rate import pnl_flat_rate
from stallbook.plans.profit.mart import pnl_from_mart
from stallbook.plans.profit.rates import rate_card_load
from stallbook.plans.profit.unit_economics import (
    product_unit_economics,
    unit_economics_effective_rate,
)
from tests.helpers import (
    funnel_record,
    read_report_lines,
    read_rejects,
    to_sorted_tuples,
)

DAY = "2026-01-27"
ARTICLE = {
    "nm_id": 1,
    "account": "Shop",
    "local_vendor_code": "wild1",
    "subject_name": "Чай",
}


def make_cost_row(price, day: str = DAY) -> dict:
    return {"local_vendor_code": "wild1", "date": day, "purchase_price": price}


def make_sale_row(price, article_id: int = 1) -> dict:
    return {
        "article_id": article_id,
        "date": DAY,
        "price_with_disc": price,
        "is_realization": True,
    }


def test_flat_rate_order_profit(spark, inputs):
    record = funnel_record(
        1,
        1,
        DAY,
        account="Shop",
        product={"vendorCode": "wild1"},
        orderSum=16_102_468,
        orderCount=1,
    )
    pnl_df = pnl_flat_rate(
        spark,
        inputs(
            funnel_records=[record],
            cost_price=[make_cost_row(6_188_957), make_cost_row(1)],
        ),
    )
    assert to_sorted_tuples(pnl_df, "account", "profit_by_ind_cond_orders") == [
        ("SHOP", 4_760_721)
    ]


def test_flat_rate_imputes_mean_cost_and_requires_ad_row_for_profit_after_ads(
    spark, inputs
):
    data_dir = inputs(
        funnel_records=[funnel_record(1, 1, DAY, account="shop")],
        articles=[ARTICLE, {"nm_id": 2, "account": "SHOP"}],
        cost_price=[make_cost_row(150)],
        mp_sales=[make_sale_row(500), make_sale_row(500, article_id=2)],
    )
    columns = (
        "cost_price_sales",
        "profit_by_ind_cond_sales",
        "profit_cond_sales_minus_adv_spend",
    )
    assert to_sorted_tuples(pnl_flat_rate(spark, data_dir), *columns) == [(300, 380, 0)]
    assert to_sorted_tuples(
        pnl_flat_rate(spark, data_dir, tax_percent=0, commission_percent=10.5), *columns
    ) == [(300, 595, 0)]


@pytest.mark.parametrize(
    "charges, expected",
    [({}, (380, 0)), ({"Баланс": 100, "Бонусы": 20, None: 7}, (300, 15))],
)
def test_category_rate_profit_after_ads(spark, inputs, charges, expected):
    data_dir = inputs(
        articles=[ARTICLE],
        cost_price=[make_cost_row(300)],
        mp_orders=[{"article_id": 1, "date": DAY}],
        mp_sales=[make_sale_row(1000)],
        product_days=[{"article_id": 1, "date": DAY, "orders_sum_rub": 2000}],
        advert_stat=[{"campaign_id": 5, "date": "2025-01-01", "account": "shop"}],
        advert_spend=[
            {
                "advert_id": 5,
                "date": DAY,
                "payment_type": payment_type,
                "upd_sum": amount,
            }
            for payment_type, amount in charges.items()
        ],
    )
    assert to_sorted_tuples(
        pnl_category_rate(spark, data_dir),
        "profit_cond_minus_adv_spend",
        "profit_percent",
    ) == [expected]


@pytest.mark.parametrize(
    "job, expected",
    [
        (product_unit_economics, [320, None, 300]),
        (unit_economics_effective_rate, [340, 300, 300]),
    ],
)
def test_unit_profit_around_rate_cutover(spark, inputs, job, expected):
    days = ["2025-12-31", "2026-01-01", "2026-01-02"]
    data_dir = inputs(
        articles=[ARTICLE],
        cost_price=[make_cost_row(400, day) for day in days],
        mp_orders=[
            {"article_id": 1, "date": day, "price_with_disc": 1000} for day in days
        ],
        rate_sheet=[
            {
                "row_no": row_no,
                "subject_name": "Чай",
                "fbs_individual_conditions": rate,
                "date_from": start,
            }
            for row_no, (rate, start) in enumerate(
                [(20, "2025-07-01"), (99, "2026-01-01"), (24, "2026-01-01")]
            )
        ],
    )
    assert [
        profit
        for _, profit in to_sorted_tuples(job(spark, data_dir), "date", "unit_profit")
    ] == expected


def test_mart_upsert_keeps_rows_deleted_upstream(spark, inputs, tmp_path):
    def write_mart_input(**amounts):
        return inputs(
            product_days=[
                {"account": account, "date": DAY, "sales_sum": amount}
                for account, amount in amounts.items()
            ]
        )

    pnl_from_mart(spark, write_mart_input(A=1, B=2), tmp_path)
    assert to_sorted_tuples(
        pnl_from_mart(spark, write_mart_input(A="-2.5"), tmp_path),
        "account",
        "sales_sum",
    ) == [("A", -3), ("B", 2)]


def test_history_is_appended_newest_first_under_one_header(spark, inputs, tmp_path):
    data_dir = inputs(
        product_days=[{"account": "A", "date": day} for day in ("2026-01-26", DAY)]
    )
    for _ in range(2):
        pnl_history_append(spark, data_dir, tmp_path)
    assert [line[-2] for line in read_report_lines(tmp_path / "reports")] == [
        "date"
    ] + [DAY, "2026-01-26"] * 2


def test_rate_card_load_reports_invalid_and_duplicate_rows_and_fails_on_missing_column(
    spark, inputs, tmp_path
):
    base_row = {"upload_no": 1, "subject_name": "Чай", "date_from": DAY}
    data_dir = inputs(
        rate_sheet=[
            {**base_row, "row_no": 1},
            {**base_row, "row_no": 2},
            {**base_row, "row_no": 3, "date_from": None},
        ]
    )
    for _ in range(2):
        assert rate_card_load(spark, data_dir, tmp_path).count() == 1
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "individual_conditions"), "row_no"
    ) == [(3,)]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "individual_conditions_repeats"),
        "subject_name",
        "count",
    ) == [("Чай", 2)]

    sheet_path = f"{data_dir}/rate_sheet.parquet"
    pq.write_table(
        pq.read_table(sheet_path).drop_columns("fbs_individual_conditions"), sheet_path
    )
    with pytest.raises(ValueError, match="fbs_individual_conditions"):
        rate_card_load(spark, data_dir, tmp_path)
