import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stallbook.plans.catalog.cards import card_attribute_values
from stallbook.plans.catalog.families import product_family_groups
from stallbook.plans.catalog.unit_sheet import (
    unit_sheet_column_patch,
    unit_sheet_import,
    vat_enrichment,
)
from stallbook.sources import feeds
from tests.helpers import (
    as_integer,
    assert_same_rows,
    read_valid_records,
    read_input_rows,
    page,
    read_report_lines,
    to_sorted_tuples,
)


def test_attribute_values_preserve_source_text(spark, data_dir):
    def as_text(value):
        return (
            str(value).lower()
            if isinstance(value, bool)
            else str(value) if isinstance(value, str) else None
        )

    latest_cards = {
        as_integer(card.get("nmID")): (source, card)
        for source, _, card in read_valid_records(data_dir, feeds.CARDS)
    }
    expected = []
    for nm_id, (source, card) in latest_cards.items():
        attributes = card.get("characteristics")
        for attribute_index, attribute in enumerate(
            attributes if isinstance(attributes, list) and nm_id is not None else []
        ):
            name, raw_value = map(
                (attribute if isinstance(attribute, dict) else {}).get,
                ("name", "value"),
            )
            for value_index, value in enumerate(
                raw_value if isinstance(raw_value, list) and raw_value else [raw_value]
            ):
                expected.append(
                    (
                        nm_id,
                        source["account"],
                        attribute_index,
                        value_index,
                        name if type(name) is str else None,
                        as_text(value),
                    )
                )
    assert expected
    assert_same_rows(to_sorted_tuples(card_attribute_values(spark, data_dir)), expected)


def test_family_groups_match_connected_components(spark, data_dir):
    codes_by_product = defaultdict(set)
    vendor_codes = [
        (row["nm_id"], row["local_vendor_code"])
        for row in read_input_rows(data_dir, "articles")
    ]
    vendor_codes += [
        (row["nm_id"], (row["product"] or {}).get("vendorCode"))
        for row in read_input_rows(data_dir, "funnel_records")
    ]
    for nm_id, vendor_code in vendor_codes:
        if nm_id is not None:
            codes_by_product[nm_id].update(re.findall("wild[0-9]+", vendor_code or ""))
    groups = []
    for nm_id, product_codes in codes_by_product.items():
        linked = [group for group in groups if group[1] & product_codes]
        merged = {nm_id}.union(*(group[0] for group in linked)), product_codes.union(
            *(group[1] for group in linked)
        )
        groups = [group for group in groups if group not in linked] + [merged]
    expected = [
        (nm_id, min(products), len(products), len(codes))
        for products, codes in groups
        for nm_id in products
    ]
    assert to_sorted_tuples(product_family_groups(spark, data_dir)) == sorted(expected)


def test_unparseable_vat_rate_falls_back_to_earlier_card(spark, inputs, tmp_path):
    def make_card(nm_id: int, vat_rate) -> dict:
        return {
            "nmID": nm_id,
            "characteristics": [{"name": "Ставка НДС", "value": vat_rate}],
        }

    earlier_cards = [make_card(nm_id, ["5"]) for nm_id in range(1, 6)]
    later_cards = [
        make_card(1, ["10", "20"]),
        {"nmID": 2},
        make_card(3, []),
        make_card(4, ["n/a"]),
        make_card(5, "20"),
    ]
    articles = ["1", "2", "3", "4", "5", "total", "6", " 01 "]
    data_dir = inputs(
        api_pages=[
            page(1, "cards", {"cards": earlier_cards}),
            page(2, "cards", {"cards": later_cards}),
        ],
        unit_sheet=[
            {"row_no": n, "article": cell, "vat": "old"}
            for n, cell in reversed(list(enumerate(articles, 2)))
        ],
    )
    vat_enrichment(spark, data_dir, tmp_path)
    output_sheet = pq.read_table(tmp_path / "sheets/unit_sheet.parquet")
    assert output_sheet["vat"].to_pylist() == [
        "10",
        "0",
        None,
        "5",
        None,
        None,
        None,
        "10",
    ]


@pytest.mark.parametrize(
    "job, wrong",
    [
        (vat_enrichment, "target_column"),
        (vat_enrichment, "article_column"),
        (unit_sheet_column_patch, "cost_column"),
    ],
)
def test_unknown_column_raises_before_writing_output(
    spark, messy_dir, tmp_path, job, wrong
):
    with pytest.raises(ValueError, match="'nonesuch'"):
        job(spark, messy_dir, tmp_path, **{wrong: "nonesuch"})
    assert not list(tmp_path.iterdir())


def test_unit_sheet_is_exported_with_display_headers(spark, messy_dir, tmp_path):
    unit_sheet_import(spark, messy_dir, tmp_path)
    assert {"Артикул", "НДС"} <= set(read_report_lines(tmp_path)[0])
