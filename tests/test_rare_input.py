"""Tests for valid but unusual input. All page bodies are synthetic."""

import json

from stallbook.plans.ads.campaigns import ad_stats_daily
from stallbook.plans.catalog.cards import card_attribute_values
from stallbook.plans.ledger.audits import ledger_overflow_audit
from stallbook.plans.ledger.claims import commission_overcharge_audit
from stallbook.plans.operations.landing import landed_page_audit
from stallbook.plans.profit.unit_economics import (
    missing_master_data,
    unit_economics_effective_rate,
)
from tests.helpers import page, format_rows, to_sorted_tuples


def test_page_body_cannot_escape_json_parser_wrapper(spark, inputs):
    suffixes = [
        '],"x":[1',
        '],"values":[[{}]',
        '],"closed":[]}}',
        ']},"members":{"values":[[{}]',
        ",[]",
        "]}}",
    ]
    pages = [
        page(page_id, "ledger", '[{"rrd_id":1}]' + suffix)
        for page_id, suffix in enumerate(suffixes)
    ]
    assert format_rows(landed_page_audit(spark, inputs(api_pages=pages)), "state") == [
        "malformed"
    ] * len(suffixes)


def test_objects_are_not_parsed_as_numbers_and_duplicate_keys_do_not_drop_pages(
    spark, inputs, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    number_like_object = {"__number__": "abc"}
    stats_body = f'[{{"advertId":1,"x":{json.dumps(number_like_object)},"y":1.50}},{{"advertId":2,"z":1,"z":2}}]'
    data_dir = inputs(
        api_pages=[
            page(
                1,
                "campaigns_unified",
                [{"advertId": advert_id, "status": 9} for advert_id in (1, 2)],
            ),
            page(2, "ad_stats", stats_body, period_start="2026-01-27"),
            page(
                3,
                "cards",
                {
                    "cards": [
                        {
                            "nmID": 1,
                            "characteristics": [
                                {"name": "n", "value": [number_like_object]}
                            ],
                        }
                    ]
                },
            ),
        ]
    )
    assert format_rows(ad_stats_daily(spark, data_dir), "record") == [
        '{"advertId":1,"x":{"__number__":"abc"},"y":1.50}',
        '{"advertId":2,"z":2}',
    ]
    assert "abc" not in card_attribute_values(spark, data_dir).first()


def test_json_numbers_are_compared_unrounded_and_strings_require_decimal_notation(
    spark, inputs
):
    values = ["999.990000000000000001", '"1.5E10"', '"15E9"', "15E9", "[1000]", "true"]
    body = "[" + ",".join(f'{{"penalty":{value}}}' for value in values) + "]"
    audit_df = ledger_overflow_audit(spark, inputs(api_pages=[page(1, "ledger", body)]))
    assert to_sorted_tuples(audit_df) == [("penalty", 2, 15e9, [999.99, 15e9])]


def test_rates_expire_only_in_effective_rate_models(spark, inputs):
    tea_category = {"subject_name": "Чай"}
    expired_date = "2101-01-01"
    sale = {
        "rrd_id": 1,
        "doc_type_name": "Продажа",
        "commission_percent": 12,
        "retail_amount": 100,
    }
    data_dir = inputs(
        rate_sheet=[
            {
                "row_no": 1,
                "date_from": "2026-01-01",
                "fbs_individual_conditions": 10,
                **tea_category,
            }
        ],
        daily_ledger=[{"date_from": expired_date, **sale, **tea_category}],
        articles=[{"nm_id": 1, "account": "A", **tea_category}],
        mp_orders=[{"article_id": 1, "date": expired_date}],
    )
    assert format_rows(
        commission_overcharge_audit(spark, data_dir), "agreed_percent", "overcharge"
    ) == ["10.00 2.00"]
    assert format_rows(missing_master_data(spark, data_dir), "gap") == ["cost"]
    assert format_rows(unit_economics_effective_rate(spark, data_dir), "rate") == ["-"]
