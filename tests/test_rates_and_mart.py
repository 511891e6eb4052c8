import pytest

from stallbook.plans.profit.product_mart import product_mart_build
from stallbook.plans.profit.rate_workbooks import rate_workbook_import
from stallbook.plans.profit.rates import RATE_CARD, rate_card_load
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    parse_date,
    make_rows,
    read_rejects,
    format_rows,
    to_sorted_tuples,
)

TEA_ARTICLE = {
    "nm_id": 1,
    "account": "a",
    "local_vendor_code": "wild1",
    "subject_name": "Чай",
}
HEADER = (
    "fbs_individual_conditions,note,date_from,subject_name,fbo_individual_conditions"
)


def test_workbook_import_maps_columns_by_header_and_reports_repriced_orders(
    spark, inputs, tmp_path
):
    workbooks = [
        [
            "9,,2026-01-01,Чай,1",
            '"10,5",typo mended,2026-01-01,Чай,1',
            "3,,someday,Чай,1",
            "3,,2026-01-01,,1",
        ],
        ["10.50,,2026-01-01,Чай,1", "12,,2026-01-10,Чай,"],
        ["11,,2026-01-01,Чай,1"],
    ]
    files = [tmp_path / f"{index}.csv" for index in range(3)]
    for file, rows in zip(files, workbooks):
        file.write_text("\n".join([HEADER, *rows]), encoding="utf-8")
    orders = make_rows(
        "date price_with_disc",
        ("2025-12-31", 1),
        ("2026-01-05", 20),
        ("2026-01-10", 300),
        article_id=1,
    )
    changes_df = rate_workbook_import(
        spark,
        inputs(articles=[TEA_ARTICLE], mp_orders=orders),
        tmp_path,
        list(map(str, files)),
    )
    assert format_rows(changes_df) == [
        "1 Чай 2026-01-01 1.00 10.50 new 2 320.00",
        "2 Чай 2026-01-01 1.00 10.50 same 0 0.00",
        "2 Чай 2026-01-10 - 12.00 new 1 300.00",
        "3 Чай 2026-01-01 1.00 11.00 changed 1 20.00",
    ]
    rate_card_df = Warehouse(spark, tmp_path).table(RATE_CARD).read()
    assert format_rows(rate_card_df) == [
        "Чай - 12.00 2026-01-10 2100-12-31",
        "Чай 1.00 11.00 2026-01-01 2100-12-31",
    ]
    assert format_rows(
        read_rejects(spark, tmp_path, "rate_workbooks"), "upload_no", "row_no"
    ) == ["1 4", "1 5"]


def test_workbook_import_fails_on_missing_rate_column(spark, empty_dir, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "subject_name,date_from,fbs_individual_conditions\n"
    )
    with pytest.raises(ValueError, match="fbo_individual_conditions"):
        rate_workbook_import(spark, empty_dir, tmp_path, [str(tmp_path / "rates.csv")])


def test_delimited_exports_and_table_load_produce_same_rate_card(
    spark, sample_dir, tmp_path
):
    rate_workbook_import(spark, sample_dir, tmp_path)
    assert to_sorted_tuples(
        Warehouse(spark, tmp_path).table(RATE_CARD).read()
    ) == to_sorted_tuples(rate_card_load(spark, sample_dir))


def test_mart_allocates_ad_spend_and_rebuilds_only_requested_dates(
    spark, inputs, empty_dir, tmp_path
):
    today = {"date": "2026-01-27"}
    charges = [(5, "Счет", 9), (5, "Бонусы", 1), (6, "Счет", 4)]
    data_dir = inputs(
        articles=[TEA_ARTICLE],
        mp_orders=make_rows(
            "article_id price_with_disc", (1, 100), (1, 100), (None, 7), **today
        ),
        mp_sales=make_rows(
            "date is_realization",
            ("2026-01-26", True),
            ("2026-01-27", False),
            article_id=1,
        ),
        advert_spend=make_rows("advert_id payment_type upd_sum", *charges, **today),
        advert_stat=make_rows("article_id", (1,), (1,), (2,), campaign_id=5, **today),
        cost_price=make_rows(
            "purchase_price", (30,), (20,), local_vendor_code="wild1", **today
        ),
        rate_sheet=[
            {
                "row_no": 1,
                "subject_name": "Чай",
                "date_from": "2026-01-01",
                "fbs_individual_conditions": 14,
            }
        ],
    )
    yesterday_row = "1 2026-01-26 A 0 0.00 1 0.00 0.0 0.0 - 14.00 - -"
    assert format_rows(product_mart_build(spark, data_dir, tmp_path)) == [
        yesterday_row,
        "1 2026-01-27 A 2 200.00 0 0.00 4.5 0.5 30.00 14.00 100.00 0.00",
        "2 2026-01-27 0 0 0.00 0 0.00 4.5 0.5 - - - -",
    ]
    rejected_rows = format_rows(
        read_rejects(spark, tmp_path, "product_mart"),
        "advert_id",
        "orders_sum_rub",
        "adv_spend",
    )
    assert rejected_rows == ["- 7.00 0.0", "6 0.00 4.0"]
    assert format_rows(
        product_mart_build(
            spark, empty_dir, tmp_path, first_day=parse_date("2026-01-27")
        )
    ) == [yesterday_row]
