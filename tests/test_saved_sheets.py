"""Tests for merging saved worksheets, using synthetic records and deliberately malformed sheets."""

from datetime import date, datetime

from rollbook.plans.review import merge_saved_sheets, run_sheet_merge
from rollbook.sources.ledger import Ledger
from tests.support import (
    column,
    make_df,
    load,
    make_person,
    record,
    collect_rows,
    create_ledger,
)

STORED_VALUES = {
    "number": 3_577,
    "processed": date(2025, 11, 20),
    "registered_at": datetime(2025, 11, 19, 9, 5, 30),
    "grad_year": "2027.0",
    "followup_due": "2025-12-9",
    "notes": "@home",
}


def patron(row_id: int, **cells) -> dict:
    return record(row_id, make_person(f"P{row_id}", "Doe", "p@example.edu"), **cells)


def saved(save_id: int, first_row_id: int, last_row_id: int, *lines: str) -> dict:
    sheet = {
        "sheet_name": f"from {first_row_id}",
        "first_row_id": first_row_id,
        "last_row_id": last_row_id,
    }
    return {"save_id": save_id, **sheet, "csv_text": "\r\n".join(lines)}


def create_merged_ledger(spark, folder, rows, saved_sheets) -> Ledger:
    location = create_ledger(spark, folder, rows)
    run_sheet_merge(make_df(spark, "review_sheets", saved_sheets), location)
    return Ledger(spark, location)


def test_spreadsheet_autoformatting_is_not_treated_as_edit(spark, tmp_path):
    sheet = saved(
        *(1, 1, 4, f"row_id,{','.join(STORED_VALUES)},checked_by"),
        "1,3.58E+03,11/20/2025,11/19/2025 09:05,2027,12/9/2025,#NAME?,kim",
        '2.0,"3,577",45981,11/19/2025 9:05,2027,46000,@home',
        "3,B-7,########",
        '4,"1,234",45993,,2028,1/2/2026,',
        ",7.0,last week,12/1/2025 08:00,ALUM",
    )
    ledger = create_merged_ledger(
        spark,
        tmp_path,
        [patron(row_id, **STORED_VALUES) for row_id in range(1, 5)],
        [sheet],
    )
    rows = collect_rows(ledger.read().orderBy("row_id").select(*STORED_VALUES))
    assert rows[:3] == [STORED_VALUES] * 3
    assert list(rows[3].values()) == [
        1_234,
        date(2025, 12, 2),
        None,
        "2028",
        "2026-01-02",
        "",
    ]
    assert list(rows[4].values()) == [7, None, datetime(2025, 12, 1, 8), "ALUM", "", ""]


def test_only_unambiguous_sheets_delete_rows(spark, tmp_path, as_if_large):
    header = "row_id,first_name,last_name,email,notes"

    def make_line(row_id, notes="", displayed_id=None):
        return f"{displayed_id or row_id},P{row_id},Doe,p@example.edu,{notes}"

    saved_sheets = [
        saved(1, 1, 4, header, make_line(1, "early")),
        saved(
            2,
            1,
            4,
            header,
            make_line(1, "late"),
            *[make_line(2)] * 2,
            make_line(3, "a"),
            make_line(3),
            make_line(99),
        ),
        saved(3, 1, 4, "notes", "no ids"),
        saved(
            4,
            1_231,
            2**40,
            header,
            make_line(1_231, "x", "1.23E+03"),
            make_line(7, "", "1.23E+03"),
        ),
        saved(5, 50, 99, header),
    ]
    ledger = create_merged_ledger(
        spark, tmp_path, map(patron, [1, 2, 3, 4, 99, 1_231, 1_232]), saved_sheets
    )
    assert column(ledger.read(annotated=True), "_outcome") == {
        1: "edited",
        2: "unchanged",
        3: "doubtful",
        99: "not_returned",
        1_231: "edited",
        1_232: "doubtful",
    }
    assert column(ledger.read().filter("notes != ''"), "notes") == {
        1: "late",
        1_231: "x",
    }
    rejected_df = ledger.quarantined("sheets").select("save_id", "record_no", "reason")
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, 4, "unequal_copies"),
        (2, 5, "unequal_copies"),
        (2, 6, "not_of_this_sheet"),
        (3, 0, "unusable_sheet"),
        (4, 2, "unreadable_id"),
        (5, 0, "unusable_sheet"),
    ]
