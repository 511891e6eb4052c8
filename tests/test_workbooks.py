"""Tests for reading spreadsheet export formats and validating commission workbooks."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallbook.plans.profit.rate_screening import screen_rate_workbooks
from stallbook.plans.profit.rate_workbooks import rate_workbook_import
from stallbook.plans.profit.rates import RATE_CARD
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.dialects import DELIMITERS, detect_dialect
from stallbook.sources.sheets import read_sheet
from tests.helpers import read_rejects, format_rows, to_sorted_tuples

HEADER = [
    "fbs_individual_conditions",
    "note; a, b",
    "date_from",
    "subject_name",
    "fbo_individual_conditions",
]
LINE_ENDINGS = ["\n", "\r\n", "\r"]
ENCODINGS = ["utf-8", "utf-8-sig", "utf-16", "cp1251"]


def to_csv_bytes(rows, delimiter=",", line_end="\n", encoding="utf-8") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode(encoding)


@pytest.fixture
def workbook(tmp_path_factory):
    def write(rows, *dialect, header=HEADER) -> str:
        path = tmp_path_factory.mktemp("uploads") / "rates (1).csv"
        path.write_bytes(to_csv_bytes([header, *rows], *dialect))
        return str(path)

    return write


@given(
    st.lists(st.text(',;\t|"\r\n я', max_size=8), max_size=4),
    st.tuples(*map(st.sampled_from, (DELIMITERS, LINE_ENDINGS, ENCODINGS))),
)
def test_dialect_is_detected_regardless_of_other_cells(other_cells, dialect):
    header = ["Артикул", *other_cells, "НДС"]
    detected = detect_dialect(
        to_csv_bytes([header, ["1,5"] * 9, other_cells], *dialect), ["Артикул", "НДС"]
    )
    assert (detected.delimiter, detected.line_end, detected.titles) == (
        *dialect[:2],
        header,
    )


@pytest.mark.parametrize(
    "dialect",
    [*zip(DELIMITERS, [*LINE_ENDINGS, "\r\n"], ENCODINGS), ("\t", "\r\n", "utf-8-sig")],
)
def test_cells_round_trip_in_every_dialect(spark, workbook, dialect):
    cells = [
        "Чай",
        " a ",
        "a,b;c\td|e",
        'say "hi"',
        '"',
        "back\\slash\\",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#1",
        "ё№…",
        None,
    ]
    path = workbook(zip(cells, cells), *dialect, header=["Артикул", "НДС"])
    sheet_df = read_sheet(spark, path, {"article": "Артикул", "vat": "НДС"})
    assert to_sorted_tuples(sheet_df) == [
        (row_no, cell, cell) for row_no, cell in enumerate(cells, 2)
    ]


def test_each_row_is_validated_and_invalid_rows_do_not_change_rates(
    spark, workbook, tmp_path
):
    first_upload = [
        ["9", "", "2026-01-01", "Чай", "1"],
        ["12.5", "", "2026-01-01", "Кофе", ""],
        ["x", "", "soon", "Чай", ""],
    ]
    second_upload = [
        ["10,5 %", "", "01.01.2026", "Чай", "2%"],
        ["уточнить", "", "2026-01-01", "Кофе", "3"],
        ["7", "", "2026-01-01", "Чай", "1000"],
        ["7", "", "2026-01-01", "я" * 256, ""],
    ]
    paths = [workbook(first_upload), workbook(second_upload, ";", "\r\n", "utf-8-sig")]
    for _ in range(2):
        validated_df = screen_rate_workbooks(spark, paths, tmp_path)
    assert format_rows(
        validated_df, "upload_no", "line_no", "fbs_individual_conditions", "state"
    ) == [
        "1 1 9.00 superseded",
        "1 2 12.50 stored",
        "1 3 - bad_key",
        "2 1 10.50 stored",
        "2 2 - bad_rate",
        "2 3 7.00 bad_rate",
        "2 4 7.00 bad_key",
    ]
    rate_card_df = Warehouse(spark, tmp_path).table(RATE_CARD).read()
    assert format_rows(rate_card_df) == [
        "Кофе - 12.50 2026-01-01 2100-12-31",
        "Чай 2.00 10.50 2026-01-01 2100-12-31",
    ]
    rejected_df = read_rejects(spark, tmp_path, "rate_workbooks").filter(
        "fbs_individual_conditions != '7'"
    )
    assert to_sorted_tuples(
        rejected_df, "file", "line_no", "date_from", "fbs_individual_conditions"
    ) == sorted([(paths[0], 3, "soon", "x"), (paths[1], 2, "2026-01-01", "уточнить")])


def test_import_accepts_any_dialect_and_ignores_unparseable_rate_update(
    spark, workbook, empty_dir, tmp_path
):
    for rate, actions in (("12,5", ["new"]), ("12.5%", ["same"]), ("12-13", [])):
        path = workbook([[rate, "", "2026-01-01", "Чай", ""]], ";", "\r\n")
        assert (
            format_rows(
                rate_workbook_import(spark, empty_dir, tmp_path, [path]), "action"
            )
            == actions
        )
    assert format_rows(
        Warehouse(spark, tmp_path).table(RATE_CARD).read(), "fbs_individual_conditions"
    ) == ["12.50"]


def test_missing_column_in_any_workbook_fails_before_writing(spark, workbook, tmp_path):
    paths = [
        workbook([["9", "", "2026-01-01", "Чай", "1"]]),
        workbook([], "\t", header=HEADER[:-1]),
    ]
    with pytest.raises(ValueError, match="no column 'fbo_individual_conditions'$"):
        screen_rate_workbooks(spark, paths, tmp_path)
    assert not list(tmp_path.iterdir())
