"""Tests that check reports on small inputs against hand-calculated results."""

import pytest

from stallbook.jobs import JOBS
from tests.helpers import funnel_record, make_rows, page, format_rows, write_inputs

SALE, RETURN = "Продажа", "Возврат"
MON, TUE, WED, THU, FRI, NEXT_MON = (
    f"2026-01-{day:02d}" for day in (5, 6, 7, 8, 9, 12)
)
JANUARY = "2026-01-01"

SUPPLY_ORDER_ROWS = make_rows(
    "order_id supply_id", (1, "SUP-7100"), (1, "x"), (None, "x"), account="Зорвина"
)
INPUT_TABLES = {
    "articles": [
        {
            "nm_id": 1,
            "account": "a",
            "local_vendor_code": "wild1",
            "subject_name": "Чай",
        }
    ],
    "cost_price": make_rows(
        "date purchase_price",
        (MON, 30),
        (MON, 40),
        (TUE, 40),
        (THU, 50),
        local_vendor_code="wild1",
    ),
    "rate_sheet": [
        {
            "row_no": 1,
            "upload_no": 1,
            "subject_name": "Чай",
            "date_from": JANUARY,
            "fbs_individual_conditions": 14,
        }
    ],
    "daily_ledger": [
        *make_rows(
            "rrd_id date_from create_dt srid nm_id doc_type_name retail_amount ppvz_for_pay delivery_rub",
            (1, MON, MON, "a", 1, SALE, 120, 90, 5),
            (1, MON, MON, "a", 1, SALE, 120, 90, 5),
            (2, MON, WED, "b", 2, SALE, 40, 30, None),
            (3, WED, WED, "a", 1, RETURN, 120, 90, 0),
            account="A",
            quantity=1,
        ),
        *make_rows(
            "rrd_id penalty deduction bonus_type_name cashback_discount",
            (4, 7, 0, "брак", 3),
            (5, None, 20, "Возврат ЗАЙМА", 3),
            account="A",
            date_from=WED,
            supplier_oper_name="Удержание",
        ),
    ],
    "mp_orders": make_rows(
        "srid article_id date price_with_disc",
        ("a", 1, MON, 100),
        ("a", 1, MON, 100),
        ("c", 1, TUE, 200),
        ("d", 2, TUE, 50),
    ),
    "mp_sales": make_rows(
        "srid article_id date price_with_disc is_realization",
        ("a", 1, WED, 120, True),
        ("a", 1, FRI, -120, False),
        ("d", 2, NEXT_MON, 30, True),
    ),
    "product_days": make_rows(
        "date orders_count orders_sum_rub", (MON, 3, 300), article_id=1, account="a"
    ),
    "advert_spend": make_rows(
        "advert_id date payment_type upd_sum",
        (7, MON, "Счет", 30),
        (7, MON, "Бонусы", 10),
        (7, WED, "Счет", 8),
    ),
    "advert_stat": make_rows(
        "date account article_id view_count click_count",
        (MON, "A", 1, 100, 4),
        (MON, "A", 1, 100, 4),
        (MON, "A", 2, 60, 2),
        (TUE, "A ", 1, 40, 2),
        campaign_id=7,
    ),
    "funnel_records": [
        funnel_record(1, 1, MON, loaded=TUE, orderCount=1, orderSum=100),
        funnel_record(
            2,
            1,
            MON,
            loaded=THU,
            orderCount=2,
            orderSum=250,
            openCount=40,
            cartCount=10,
        ),
        funnel_record(3, 1, MON, loaded=THU, account="B", orderCount=1, orderSum=90),
        funnel_record(
            4, 1, TUE, product={"stocks": {"wb": 0, "mp": 0}}, openCount=4, orderCount=1
        ),
        funnel_record(5, 1, WED, product={"stocks": {"wb": 0, "mp": 0}}, openCount=6),
        funnel_record(6, 1, NEXT_MON, product={"stocks": {"wb": 5}}, orderCount=11),
    ],
    "api_pages": [
        page(
            1,
            "cards",
            {
                "cards": [
                    {
                        "nmID": 1,
                        "characteristics": [{"name": "Ставка НДС", "value": ["20"]}],
                    }
                ]
            },
        ),
        page(
            2,
            "ledger",
            make_rows("rrd_id ppvz_for_pay", (2, 25), (3, 90), (9, 1)),
            period_start=MON,
        ),
        page(3, "ledger", [{"rrd_id": 2, "ppvz_for_pay": "30,00"}], period_start=MON),
        page(4, "supply_orders", SUPPLY_ORDER_ROWS),
        page(
            5,
            "funnel_month",
            {
                "data": {
                    "products": [
                        {
                            "product": {"nmId": 1},
                            "statistic": {
                                "selected": {
                                    "period": {"start": JANUARY, "end": FRI},
                                    "orderCount": 3,
                                }
                            },
                        }
                    ]
                }
            },
        ),
    ],
}

EXPECTED = {
    "account_spelling_audit": [
        "A advert_stat A  1 True",
        "A articles a 1 False",
        "A product_days a 1 True",
    ],
    "ad_campaign_performance": [f"7 {MON} 200 8 48.00 0.04 6.00"],
    "ad_spend_split_by_campaign": [
        f"A {MON} 30.00 10.00",
        f"A {WED} 8.00 0.00",
        f"A  {MON} 30.00 10.00",
        f"A  {WED} 8.00 0.00",
    ],
    "ad_spend_split_by_day": [f"- {WED} 8.00 0.00", f"A {MON} 30.00 10.00"],
    "buyout_cohorts": [f"- {MON} 1 0 1 1 1 0", f"A {MON} 2 1 1 1 1 1"],
    "cost_price_periods": [
        f"wild1 {MON} {WED} 40.00 2",
        f"wild1 {THU} 2100-12-31 50.00 1",
    ],
    "deductions_summary": [f"{WED} A Возврат ЗАЙМА True 1 20.00"],
    "funnel_conversion": [
        f"A - {MON} 50 10 3 0 0 0.2 0.3 - -",
        f"A - {NEXT_MON} 0 0 11 0 0 - - - 8",
    ],
    "funnel_key_conflicts": [f"{THU} 1 {MON} 2 2 2 90"],
    "funnel_month_reconciliation": [f"1 A {JANUARY} {FRI} 3 0 3 3 250 False"],
    "funnel_order_reconciliation": [
        f"1 {MON} True 2 1 1",
        f"1 {NEXT_MON} True 11 0 11",
        f"2 {TUE} False 0 1 -1",
    ],
    "funnel_revision_profile": ["3 1 1 150 150 0"],
    "ledger_arrival_delay": ["A 0 3 80.00 0.75", "A 2 1 30.00 1.0"],
    "ledger_corrections": ["3 0 ppvz_for_pay A 2026-01-28 - 2 - 25.00 30.00"],
    "ledger_max_cashback_lines": [
        f"4 - A {WED} - - - - 3.00",
        f"5 - A {WED} - - - - 3.00",
    ],
    "ledger_repeated_lines": [f"{MON} A 1 1 85.00"],
    "ledger_sales_reconciliation": [
        "a count_differs 1 2 120.00 240.00 120.00",
        "b no_sale 0 1 0.00 40.00 40.00",
        "d not_settled 1 0 30.00 0.00 -30.00",
    ],
    "ledger_subtotals": [
        "0 - - - 6 2 120.00 37.00",
        "1 A - - 6 2 120.00 37.00",
        f"2 A {JANUARY} - 6 2 120.00 37.00",
        f"3 A {JANUARY} - 4 2 120.00 10.00",
        f"3 A {JANUARY} Удержание 2 0 0.00 27.00",
    ],
    "ledger_weekly_daily_reconciliation": [f"A {MON} 3 1 1 1 91.00"],
    "missing_master_data": [f"article 2 1 50.00 {TUE} {TUE}"],
    "order_lifecycle": [
        f"a returned {MON} {WED} {FRI} {WED} 3 80.00",
        f"b charged - - - {MON} 1 30.00",
        f"c open {TUE} - - - 0 0.00",
        f"d sold {TUE} {NEXT_MON} - - 0 0.00",
    ],
    "payout_incomplete_reports": [f"{MON} A 3 penalty,deduction 200.00"],
    "payout_running_balance": [
        f"A {MON} 200.00 200.00 200.00 0.00",
        f"A {TUE} 0.00 200.00 200.00 0.00",
        f"A {WED} -117.00 83.00 83.00 20.00",
    ],
    "penalties_summary": [f"{WED} A - брак 1 7.00"],
    "pnl_model_reconciliation": [
        f"0 {TUE} - - 0 - - 0 0",
        f"A {MON} 300 250 300 0 0 -20 20",
        f"A {TUE} - 0 0 - 0 0 0",
        f"A {WED} - 0 - - 0 - 0",
        f"A {NEXT_MON} - 0 - - 0 - 0",
    ],
    "price_elasticity": ["Чай 1 2 -1.0"],
    "product_abc_xyz": ["1 120.00 0.0 A 3.3166 Z", "2 30.00 0.8 B 3.3166 Z"],
    "product_ad_share": [
        f"- {JANUARY} 8.0 0.00 -",
        f"1 {JANUARY} 20.0 400.00 0.05",
        f"2 {JANUARY} 20.0 50.00 0.4",
    ],
    "product_settled_margin": [
        f"1 {JANUARY} 120.00 80.00 40.00 0 40.00 33.33",
        f"2 {JANUARY} 40.00 30.00 0.00 1 30.00 75.00",
    ],
    "sales_cost_carried_forward": [
        f"a 1 {WED} wild1 - 40.00 {TUE}",
        f"d 2 {NEXT_MON} - - - -",
    ],
    "sales_with_order_date": [
        f"a 1 {WED} 120.00 1 {MON} 2",
        f"a 1 {FRI} -120.00 0 {MON} 4",
        f"d 2 {NEXT_MON} 30.00 1 {TUE} 6",
    ],
    "stock_cover": [f"1 {NEXT_MON} 5 14 10.0 10"],
    "stockout_spells": [f"1 {TUE} {WED} 2 10 4.0"],
    "supply_lookup": ["4 0 Зорвина SUP-7100 1"],
    "supply_order_counts": ["Зорвина 3 1 2"],
    "top_products_by_account": [
        f"A {JANUARY} 1 1 120.00 2 1 0.75",
        f"A {JANUARY} 2 2 40.00 1 0 0.25",
    ],
    "unit_economics_effective_rate": [
        f"1 {MON} A 100 {JANUARY} 14.00 3.0 45 135.0",
        f"1 {TUE} A 200 {JANUARY} 14.00 - 120 -",
        f"2 {TUE} - 50 - - - - -",
    ],
    "vat_due_by_month": [f"A {JANUARY} - 40.00 -", f"A {JANUARY} 20 120.00 20.00"],
    "weekly_ledger_summary": [
        f"{MON} A 210.00 90.00 10.00 7.00 20.00 0.00 0.00 20.00 83.00"
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("example"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, example_dir, name):
    assert format_rows(JOBS[name](spark, example_dir)) == EXPECTED[name]


def test_delivery_outlier_requires_both_thresholds_and_twenty_lines_per_product(
    spark, inputs
):
    typical_charges = [8] * 6 + [10] * 5 + [12] * 7
    lines = [(1, charge) for charge in [*typical_charges, 22, 23]] + [
        (2, charge) for charge in [*typical_charges, 99]
    ]
    outliers_df = JOBS["delivery_charge_outliers"](
        spark, inputs(daily_ledger=make_rows("nm_id delivery_rub", *lines))
    )
    assert format_rows(
        outliers_df, "nm_id", "delivery_rub", "median_charge", "median_deviation"
    ) == ["1 23.00 10.00 2.00"]


def test_reload_coverage_lists_every_slice_with_landed_counts(spark, example_dir):
    coverage_df = JOBS["reload_coverage"](spark, example_dir)
    assert coverage_df.count() == 2 * 43
    assert format_rows(
        coverage_df.filter("landed > 0"), "account", "period_end", "landed"
    ) == [
        f"A {MON} 2",
        f"A {TUE} 1",
        f"A {WED} 1",
        f"A {NEXT_MON} 1",
        f"B {MON} 1",
    ]
