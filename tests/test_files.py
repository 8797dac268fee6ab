"""Tests for sign-up and worksheet file I/O. All personal data and malformed files are synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from rollbook.errors import InvalidInput, VersionConflict
from rollbook.functions.cells import DateOrder
from rollbook.operators.review import has_changed
from rollbook.plans.assess import run_assessed_export
from rollbook.plans.cycle import run_file_cycle
from rollbook.plans.intake import run_file_intake
from rollbook.plans.review import MissingSheetPolicy, run_export, run_sheet_review
from rollbook.policy import CURRENT, LEGACY
from rollbook.reports.review import find_unsafe_cells
from rollbook.sources.csv_files import list_files, read_files
from rollbook.sources.ledger import Ledger, Stage
from rollbook.sources.worksheets import WorksheetExport, read_sheets
from tests import awkward
from tests.brute_force import parse_csv_records
from tests.support import (
    RUN_DATE,
    assert_rows,
    column,
    make_df,
    make_person,
    record,
    collect_rows,
    settings,
    create_ledger,
)

HEADER = "FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL"
ADA = make_person("Ada", "Byrne", "ab@example.edu")


def write(directory: Path, contents: dict[str, str]) -> list[str]:
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return [str(directory / name) for name in contents]


def read_exported_sheets(export_dir: str) -> list[list[list[str]]]:
    files = sorted(Path(export_dir.removeprefix("file:")).glob("*.csv"))
    return [parse_csv_records(file.read_bytes().decode()) for file in files]


def save(path: Path, records: list[list[str]]) -> str:
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(records)
    return str(path)


def test_large_files_are_split_across_tasks_even_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["a", "", '"b\n\nc"', '"\r\n""d"",\n"', '""', " "]
    lines = (",".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(600))
    body = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    contents = {
        "large [1].csv": f'{awkward.BOM}\n"x\ny",z\n{body}last',
        "small.csv": "p,q\n1\n",
        "nothing.csv": "",
        "blank.csv": "\n" * 500,
        "stray.csv": 'a,b\nO"Neil,c\n' + "d,e\n" * 300 + '24" lab\nf\n27" lab\n',
        "long cell.csv": 'a,b\n"' + "line\n" * 400 + '",c\nd,e',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        actual = collect_rows(
            read_files(
                list_files(spark, write(tmp_path, contents)), whole_file_bytes=100
            )
        )

    for file_id, text in enumerate(contents.values(), 1):
        rows = sorted(
            (r for r in actual if r["file_id"] == file_id), key=lambda r: r["record_no"]
        )
        expected = parse_csv_records(text) or [None]
        assert [(r["record_no"], r["fields"]) for r in rows] == list(
            enumerate(expected)
        )
        assert all(r["header"] == expected[0] for r in rows)


def test_whole_file_and_block_reads_match_on_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", "a", "a\n" * 30]
    contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(1, 40)))
        for i in range(60)
    }
    contents["never closed.csv"] = 'a,b\n"open,c\n' + 'd,""\n' * 60
    files = list_files(spark, write(tmp_path, contents))
    whole_file_rows = collect_rows(read_files(files))
    assert sum(row["file_id"] == len(contents) for row in whole_file_rows) == 62
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert_rows(read_files(files, whole_file_bytes=0), whole_file_rows)


def test_file_intake_evolves_schema_quarantines_bad_input_and_can_be_rerun(
    spark, tmp_path
):
    location = create_ledger(spark, tmp_path, [record(1, ADA)])
    paths = write(
        tmp_path / "drop_zone",
        {
            "z_first.csv": f"{HEADER}\nBo,Chen,bc@x,Staff\nCy,Diaz,cd@x,Staff,surplus\n",
            "a_second.csv": f"SHOE SIZE,REGISTERED AT,{HEADER}\n9,noon,Bo,Chen,bc@x,Staff\n"
            "7,2025-12-01 09:30:00,Eve,Fox\n",
            "untagged.csv": f"{HEADER}\nGil,Hart,gh@x,Staff\n",
            "b_misspelt.csv": "FIRST NAME,Last Name\n",
        },
    )
    for _ in range(2):
        run_file_intake(spark, [*paths, paths[0]], location, RUN_DATE)

    ledger = Ledger(spark, location)
    ledger_df = ledger.read().select("row_id", "batch_id", "shoe_size", "registered_at")
    assert sorted(map(tuple, ledger_df.collect())) == [
        (1, "", "", None),
        (2, "second", "9", None),
        (3, "second", "7", datetime(2025, 12, 1, 9, 30)),
    ]
    rejected_df = (
        ledger.quarantined("files").select("file_id", "record_no", "reason").distinct()
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (1, 2, "too_many_fields"),
        (3, 0, "untagged"),
        (4, 0, "missing_columns"),
        (5, 0, "repeat"),
    ]
    assert {row.text for row in ledger.quarantined("cells").collect()} == {"noon"}


def test_list_files_rejects_paths_spark_would_not_discover(spark, tmp_path):
    (hidden_path,) = write(tmp_path, {"_20251202.csv": HEADER})
    for paths in ([], [hidden_path], [f"{tmp_path}/feed_missing.csv"], [str(tmp_path)]):
        with pytest.raises(InvalidInput):
            list_files(spark, paths)


def test_legacy_file_intake_uses_first_tag_for_all_files(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    contents = {
        "f_one.csv": f"{HEADER}\nBo,Chen\n",
        "other.csv": f"{HEADER},HALL\nBo,Chen,,,East\n",
    }
    run_file_intake(spark, write(tmp_path, contents), location, RUN_DATE, LEGACY)
    assert column(Ledger(spark, location).read(), "batch_id", "hall") == {
        "": "one",
        "East": "one",
    }


def test_export_is_sorted_split_into_sheets_and_overwritten_on_rerun(
    spark, tmp_path, as_if_large
):
    rows = awkward.make_tables(seed=2)["ledger"]
    location = create_ledger(spark, tmp_path, rows)
    export_path = str(tmp_path / "export")
    sheets = read_exported_sheets(
        run_export(spark, location, export_path, records_per_file=7)
    )

    assert all(sheet[0][0] == "row_id" and len(sheet) <= 8 for sheet in sheets)
    records = [dict(zip(sheet[0], fields)) for sheet in sheets for fields in sheet[1:]]
    expected = sorted((row["row_id"], row["notes"] or "") for row in rows)
    assert [(int(row["row_id"]), row["notes"]) for row in records] == expected

    Ledger(spark, location).publish(make_df(spark, "ledger", [record(5, ADA)]))
    run_export(spark, location, export_path)
    assert column(
        WorksheetExport(spark, export_path).read_in_order(), "sheet_position"
    ) == {5: 1}


def test_unedited_worksheets_leave_ledger_unchanged(spark, tmp_path):
    location = create_ledger(spark, tmp_path, awkward.make_tables(seed=3)["ledger"])
    sheets = read_exported_sheets(
        run_export(spark, location, str(tmp_path / "export"), 40)
    )
    paths = [save(tmp_path / f"{i}.csv", sheet) for i, sheet in enumerate(sheets)]
    run_sheet_review(spark, paths, location)
    ledger = Ledger(spark, location)
    assert not has_changed(ledger.read(1), ledger.read(3))


def test_sheet_review_applies_updates_deletes_and_inserts(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [record(1, ADA), record(8, ADA)])
    ((header, row, _),) = read_exported_sheets(
        run_export(spark, location, str(tmp_path / "export"))
    )
    row[header.index("notes")] = "PhD"

    for invalid_rows in ([row, row], [["1.5", *row[1:]]], [[*row, "surplus"]]):
        with pytest.raises(InvalidInput):
            run_sheet_review(
                spark, [save(tmp_path / "bad.csv", [header, *invalid_rows])], location
            )
    valid_path = save(tmp_path / "good.csv", [header, ["", *row[1:]], row])
    assert run_sheet_review(spark, [valid_path], location).number == 3
    expected = [{"row_id": 1, "notes": "PhD"}, {"row_id": 9, "notes": "PhD"}]
    assert_rows(Ledger(spark, location).read().select("row_id", "notes"), expected)


@pytest.mark.parametrize(
    ("order", "saved", "read"),
    [
        (
            DateOrder.MDY,
            ["12/2/2025", "1/31/2026 9:05"],
            ["2025-12-02", "2026-01-31 9:05"],
        ),
        (DateOrder.DMY, ["12.2.2025", "1/31/2026"], ["2025-02-12", "1/31/2026"]),
        (DateOrder.YMD, ["12/2/2025"], ["12/2/2025"]),
    ],
)
def test_read_sheets_normalizes_dates_using_date_order(
    spark, tmp_path, order, saved, read
):
    unchanged = ["2025-12-9", "by 1/2/2026", ""]
    records = [
        ["Followup_DueDate", "Notes"],
        *([cell, cell] for cell in saved + unchanged),
    ]
    sheet_df = read_sheets(
        list_files(spark, [save(tmp_path / "s.csv", records)]), (), order
    )
    rows = sheet_df.orderBy("sheet_row").select("followup_due", "notes").collect()
    assert list(map(tuple, rows)) == list(zip(read + unchanged, saved + unchanged))


def test_find_unsafe_cells_flags_values_a_spreadsheet_would_alter(spark):
    safe_values = [
        "-1",
        "-2.5",
        "0.5",
        "1e",
        "-",
        "0",
        "1" * 15,
        "a=b",
        "x" * 32_767,
        None,
    ]
    hazards = {
        "=1+1": "formula",
        "@x": "formula",
        "-\n": "formula",
        "x" * 32_768: "too_long",
    }
    hazards |= dict.fromkeys(
        ["007", "1" * 16, "2027.0", "1E5", "+2.5", " 2", ".5", "-0"], "digits"
    )
    rows = [
        {"row_id": i, "notes": text} for i, text in enumerate([*hazards, *safe_values])
    ]
    unsafe_df = find_unsafe_cells(make_df(spark, "ledger", rows))
    assert column(unsafe_df, "hazard") == dict(enumerate(hazards.values()))


def test_sheet_review_rejects_worksheets_exported_before_intake(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [record(1, ADA)])
    (sheet,) = read_exported_sheets(
        run_export(spark, location, str(tmp_path / "export"))
    )
    ledger = Ledger(spark, location)
    ledger.publish(
        make_df(spark, "ledger", [record(1, ADA), record(2, ADA)]), stage=Stage.INTAKE
    )
    with pytest.raises(VersionConflict):
        run_sheet_review(spark, [save(tmp_path / "stale.csv", sheet)], location)


def test_missing_worksheet_deletes_rows_only_with_delete_policy(spark, tmp_path):
    location = create_ledger(
        spark, tmp_path, [record(row_id, ADA) for row_id in range(6)]
    )
    first, _, third = read_exported_sheets(
        run_export(spark, location, str(tmp_path / "export"), 2)
    )
    paths = [save(tmp_path / "1.csv", first), save(tmp_path / "3.csv", third[:-1])]
    with pytest.raises(InvalidInput, match="came back"):
        run_sheet_review(spark, paths, location)
    for policy, expected_ids in {
        MissingSheetPolicy.KEEP: {0, 1, 2, 3, 4},
        MissingSheetPolicy.DELETE: {0, 1, 4},
    }.items():
        run_sheet_review(spark, paths, location, missing=policy)
        assert set(column(Ledger(spark, location).read(), "notes")) == expected_ids


def test_assessed_export_uses_custom_headers_and_policy_sort_order(spark, tmp_path):
    rows = [record(1, ADA, number=9, actions="b"), record(2, ADA, actions="a")]
    reviewed_df = make_df(
        spark, "reviewed", [*rows, record(3, ADA, number=4, actions="c")]
    )
    for policy, expected_ids in [(CURRENT, ["3", "1", "2"]), (LEGACY, ["2", "1", "3"])]:
        export_dir = run_assessed_export(
            reviewed_df, str(tmp_path), RUN_DATE, policy, records_per_file=2
        )
        sheets = read_exported_sheets(export_dir)
        assert [fields[0] for sheet in sheets for fields in sheet[1:]] == expected_ids
        assert {tuple(sheet[0][:3]) for sheet in sheets} == {
            ("row_id", "Number", "FIRST NAME")
        }

    files = list_files(
        spark, sorted(map(str, Path(export_dir.removeprefix("file:")).glob("*.csv")))
    )
    assert set(read_sheets(files, ["row_id"]).columns) == {
        *reviewed_df.columns,
        "sheet_row",
    }


def test_late_arriving_file_triggers_new_cycle_for_completed_date(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    contents = {
        "f_1.csv": f"{HEADER}\nAda,Byrne,ab@example.edu",
        "f_2.csv": f"{HEADER}\nBo",
    }
    early, late = write(tmp_path / "drop", contents)
    lookups_df = make_df(spark, "lookups", [ADA | {"lookup_id": 1, "notes": "seen"}])
    runs = [
        run_file_cycle([path], lookups_df, location, RUN_DATE)
        for path in (early, early, late)
    ]
    assert list(map(len, runs)) == [3, 0, 2]
    assert column(Ledger(spark, location).read(), "batch_id") == {1: "", 2: "2"}
