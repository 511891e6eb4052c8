"""Tests for source readers. The malformed page bodies are synthetic."""

import pytest

from stallbook.plans.operations.landing import audit_pages
from stallbook.sources import feeds
from stallbook.sources.files import read_json_dump, read_landed_files
from stallbook.sources.pages import (
    filter_bad_pages,
    read_pages,
    filter_records,
    parse_entries,
)
from stallbook.sources.sheets import read_sheet
from tests.helpers import (
    as_integer,
    parse_date,
    read_valid_records,
    page,
    to_sorted_tuples,
)

BODIES_BY_STATE = {
    "ok": ["[{}]", ' [ {"a":[1,{"b":null}]} ]\n', '[{"order_id":1,"order_id":2}]'],
    "empty": ["[]"],
    "blank": [None, "", " \t\r\n"],
    "error": ["null", "5", '""', '{"errors":["limit"]}', "[1]", "[{},null]", "[[]]"],
    "malformed": [
        "<html>",
        '[{"a":1},{"a"',
        "[{}] x",
        "[{}][{}]",
        "[{}],[]",
        "[{}]]}",
        "[{},]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":"\n"}]',
        " ",
    ],
}


def test_page_bodies_are_classified_by_state(spark, inputs):
    cases = [
        (state, body) for state, bodies in BODIES_BY_STATE.items() for body in bodies
    ]
    pages_df = read_pages(
        spark,
        inputs(
            api_pages=[
                page(n, "supply_orders", body) for n, (_, body) in enumerate(cases)
            ]
        ),
    )
    assert [
        state
        for _, state in to_sorted_tuples(audit_pages(pages_df), "page_id", "state")
    ] == [state for state, _ in cases]

    entries_df = parse_entries(pages_df, feeds.SUPPLY_ORDERS)
    assert to_sorted_tuples(filter_records(entries_df), "page_id", "order_id") == [
        (0, None),
        (1, None),
        (2, 2),
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(
            filter_bad_pages(entries_df), "page_id", "state", "body"
        )
    ] == cases[4:]


def test_mutated_pages_yield_records_only_when_still_valid(spark, inputs):
    valid_body = '{"cards":[{"nmID":12,"characteristics":[{"name":"a\\"","value":[1.50,true]}]},{"x":{"y":-1e3}}],"z":null}'
    offsets = range(len(valid_body))
    bodies = [valid_body[:offset] for offset in offsets]
    for character in ["", *'[]{}",:\\0 ']:
        bodies += [
            valid_body[:offset] + character + valid_body[offset + skip :]
            for offset in offsets
            for skip in (0, 1)
        ]
    data_dir = inputs(
        api_pages=[page(page_id, "cards", body) for page_id, body in enumerate(bodies)]
    )
    valid_records = read_valid_records(data_dir, feeds.CARDS)
    expected = [
        (source["page_id"], position, as_integer(card.get("nmID")))
        for source, position, card in valid_records
    ]
    for preserve_raw_text in (False, True):
        records_df = filter_records(
            parse_entries(read_pages(spark, data_dir), feeds.CARDS, preserve_raw_text)
        )
        assert to_sorted_tuples(records_df, "page_id", "position", "nmID") == expected


def test_type_mismatch_nulls_only_affected_field(spark, inputs):
    records = [
        {"account": "007", "order_id": "5", "supply_id": 5},
        {"account": {"a": 1}, "order_id": 5.5, "supply_id": "S"},
        {"order_id": 2**63},
        {"order_id": 5},
    ]
    entries_df = parse_entries(
        read_pages(spark, inputs(api_pages=[page(1, "supply_orders", records)])),
        feeds.SUPPLY_ORDERS,
    )
    assert to_sorted_tuples(
        entries_df, "position", "record_account", "order_id", "supply_id"
    ) == [
        (0, "007", None, None),
        (1, None, None, "S"),
        (2, None, None, None),
        (3, None, 5, None),
    ]


def test_landed_files_are_read_as_pages(spark, tmp_path):
    for name, body in {
        "feed=ledger/account=007/load_date=2026-01-28/period=2026-01-19_2026-01-25/0012.json": "[\n{}\n]",
        "feed=cards/account=007/load_date=2026-01-28/period=none/13.json": "{}",
        "feed=cards/account=007/load_date=2026-01-28/period=none/14.json": "",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    assert to_sorted_tuples(read_landed_files(spark, str(tmp_path))) == [
        (
            12,
            "ledger",
            "007",
            parse_date("2026-01-28"),
            parse_date("2026-01-19"),
            parse_date("2026-01-25"),
            "[\n{}\n]",
        ),
        (13, "cards", "007", parse_date("2026-01-28"), None, None, "{}"),
        (14, "cards", "007", parse_date("2026-01-28"), None, None, ""),
    ]


def test_json_dump_is_read_as_dataframe(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        '[\n{"account": "007", "order_id": 1},\n{"account": "B"}]'
    )
    dump_df = read_json_dump(spark, str(tmp_path), feeds.SUPPLY_ORDERS.record_schema)
    assert to_sorted_tuples(dump_df) == [("007", 1, None), ("B", None, None)]


def test_sheet_columns_are_resolved_by_header_below_title_row(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        'Title,,\r\nНДС,other,Артикул\r\n20,x,7\r\n,,\r\n"",y,"a\nb"\r\n'.encode()
    )
    sheet_df = read_sheet(
        spark, str(csv_path), {"article": "Артикул", "vat": "НДС"}, header_row=2
    )
    assert to_sorted_tuples(sheet_df) == [
        (3, "7", "20"),
        (4, None, None),
        (5, "a\nb", None),
    ]
    with pytest.raises(ValueError, match="Цена"):
        read_sheet(spark, str(csv_path), {"price": "Цена"}, header_row=2)
