"""End-to-end CLI tests covering two days of a library's workflow. All people are fictional."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.cli import main
from rollbook.schema import FEED_HEADERS, WORKSHEET_HEADERS
from rollbook.sources.ledger import Ledger
from rollbook.sources.versioned import VersionedTable
from tests.support import (
    make_arrow_table,
    column,
    make_person,
    record,
    make_signup,
    create_ledger,
)

ADA = make_person("Ada", "Byrne", "ab@example.edu")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.strip()

    return run_cli


def write_table_file(output_dir: Path, table_name: str, rows: list[dict]) -> Path:
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
    )
    return output_dir / f"{table_name}.parquet"


def test_workflow_from_worksheet_import_to_followup(spark, run, tmp_path):
    ledger = tmp_path / "ledger"
    sheet = tmp_path / "sheet.csv"
    feed = tmp_path / "feed_1202.csv"
    sheet.write_text(
        ",".join(WORKSHEET_HEADERS) + "\n41,Ada,Byrne,ab@uni.test,Student\n"
    )
    feed.write_text(
        ",".join(FEED_HEADERS) + "\nAda,Byrne,ada.byrne.wg19@uni.test,Student\n"
    )

    run("import", ledger, sheet)
    run(
        "intake",
        ledger,
        "--date",
        "2025-12-02",
        "--alumni-domain",
        "uni.test",
        "--files",
        feed,
    )
    run("assess", ledger, "--date", "2025-12-02", status=1)

    (export_path,) = Path(
        run("export", ledger, tmp_path / "out").removeprefix("file:")
    ).glob("*.csv")
    old_row, new_row = csv.DictReader(export_path.read_text().splitlines())
    assert new_row["warnings"] == "ALUMNI_EMAIL; KNOWN_NAME(Ada Byrne, 1202); "
    with sheet.open("w", newline="") as file:
        csv.writer(file).writerows(
            [old_row, old_row.values(), (new_row | {"has_duplicate": "Yes"}).values()]
        )

    run("review", ledger, "--sheets", sheet)
    run("assess", ledger, "--date", "2025-12-02")
    run("followups", ledger, "--date", "2025-12-09")
    actions = column(Ledger(spark, str(ledger)).read(), "actions", by="number")
    assert actions == {41: "", 42: "PICK_ACCOUNT; SEND_FOLLOWUP; "}
    assert run("restore", ledger, 1) == "version 7: restore"
    assert len(run("unused", ledger, "--keep", 2).splitlines()) == 3
    assert run("versions", ledger).splitlines()[4] == "version 5: assess 2025-12-02"


def test_cycle_with_custom_policy_and_templates(spark, run, tmp_path):
    ledger = create_ledger(spark, tmp_path, [])
    policy = tmp_path / "policy.toml"
    policy.write_text(
        'followup_days = 3\n[wording]\nPICK_ACCOUNT = "Ask {first_name}. "\n'
    )
    template_rows = [{"code": "WHICH_ACCOUNT", "wording": "Answer by {followup_due}"}]
    inputs = {
        "signups": [make_signup(1, ADA), make_signup(2, ADA, file_name="untagged.csv")],
        "lookups": [ADA | {"lookup_id": 1, "has_duplicate": "Yes"}],
        "message_templates": template_rows,
    }
    signups, lookups, templates = (
        write_table_file(tmp_path, name, rows) for name, rows in inputs.items()
    )
    options = ("--date", "2025-12-02", "--policy", policy)

    run("cycle", ledger, *options, "--signups", signups, "--lookups", lookups)
    assert "Ask Ada." in run("read", ledger)
    assert "untagged.csv" in run("read", f"{ledger}/quarantine/signups")
    assert "[has_duplicate]" in run("diff", ledger, 2, 3)
    assert (
        run("worklist", ledger, tmp_path / "tasks", *options, "--templates", templates)
        == "1 tasks"
    )
    run(
        "outbox",
        ledger,
        tmp_path / "outbox",
        *options,
        "--templates",
        templates,
        "--followup-days",
        4,
    )
    assert "Answer by 2025-12-06" in run("read", tmp_path / "outbox")

    policy.write_text("follow_up_days = 3")
    with pytest.raises(SystemExit):
        run("assess", ledger, *options)


def test_validates_and_stages_files(run, tmp_path):
    valid_file = tmp_path / "feed_1.csv"
    invalid_file = tmp_path / "feed_2.csv"
    valid_file.write_text(",".join(FEED_HEADERS) + "\nAda,Byrne,ab@uni.test,Student\n")
    invalid_file.write_text("NAME\nAda\n")
    run("validate", tmp_path / "report", valid_file)
    assert "feed_2.csv" in run(
        "validate", tmp_path / "report", valid_file, invalid_file, status=1
    )
    assert run("stage", tmp_path / "staging", valid_file, invalid_file) == "1 records"


def test_streams_process_available_data_and_stop(spark, run, tmp_path):
    ledger = create_ledger(spark, tmp_path, [record(1, ADA)])
    signup = make_signup(7, ADA)
    edit = {
        "edit_id": 1,
        "row_id": 1,
        "edited_at": signup["received_at"],
        "notes": "seen",
    }
    edits_dir = write_table_file(tmp_path / "edits", "review_edits", [edit]).parent
    run("watch", ledger, edits_dir, tmp_path / "edit-progress", "--edits")
    assert column(Ledger(spark, ledger).read(), "notes") == {1: "seen"}

    landing_dir = write_table_file(tmp_path / "drop", "signups", [signup]).parent
    run(
        "live",
        tmp_path / "live",
        landing_dir,
        tmp_path / "progress",
        "--kind",
        "latest",
    )
    latest_df = VersionedTable(spark, f"{tmp_path}/live").read()
    assert column(latest_df, "signup_id", by="first_name") == {"Ada": 7}


def test_query_writes_result_to_output_path(spark, run, built_tables, tmp_path):
    run(
        "query",
        "reports.ledger.number_gaps",
        built_tables / "awkward",
        "--output",
        tmp_path / "o",
    )
    assert spark.read.parquet(str(tmp_path / "o")).columns == [
        "gap_start",
        "gap_end",
        "missing",
    ]
    with pytest.raises(SystemExit):
        run("query", "reports.ledger.nothing", tmp_path)
