"""Tests for assessment rules and record numbering, using synthetic records."""

from datetime import date
from itertools import product

from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import assess, assign_numbers
from rollbook.policy import LEGACY, Policy
from rollbook.sources.tables import read_tables
from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    RUN_DATE,
    assert_rows,
    column,
    make_df,
    make_person,
    record,
    collect_rows,
)

ADA = make_person("Ada", "Byrne", "ab@example.edu")

INPUT_COLUMNS = "batch_id followup_due grad_year notes label in_backend has_duplicate has_licenses".split()
# Maps pipe-delimited INPUT_COLUMNS values to the expected label, actions and follow-up date.
WORKED_EXAMPLES = {
    "b||ALUM||Student|Yes|No|Yes": "Alumni|CHANGE_TO_ALUMNI; UNASSIGN_LICENSES; |",
    "b||ALUM||Alumni|No|No|No": "Alumni||",
    "b||N/A|Staffing|Student|Yes|No|Yes": "Staff|CHANGE_TO_STAFF; |",
    "b||2028|PhD|Student|Yes|No|No": "Faculty/PhD|CHANGE_TO_FACULTY; ASSIGN_LICENSES; |",
    "b||2028|Faculty|Faculty/PhD|Yes|No|Yes": "Student|CHANGE_TO_STUDENT; |",
    "b||N/A|Staff, PhD|Staff|Yes|No|Yes": "Faculty/PhD|CHANGE_TO_FACULTY; |",
    "b||Unknown|PhD|Staff|Yes|No|Yes": "Staff||",
    "b||2027||Alumni|Yes|No|Yes": "Student|CHANGE_TO_STUDENT; |",
    "b||2027||Student|No|No|No": "Student|CREATE_ACCOUNT; |",
    "b||2027||Student|No|Yes|No": "Student|PICK_ACCOUNT; ASSIGN_IF_KEPT; |2025-12-09",
    "|2025-12-02|ALUM||Student|Yes|Yes|Yes": "Student|SEND_FOLLOWUP; |",
    "b|2025-11-30|2027||Student|Yes|Yes|Yes": "Student|SEND_FOLLOWUP; PICK_ACCOUNT; |2025-12-09",
    "b|2025-12-03|ALUM||Student|Yes|No|Yes": "Student||2025-12-03",
    "b|soon|ALUM||Student|Yes|No|Yes": "Student||soon",
    "b||||Student|No||No": "Student||",
    "b||||Student||No|No": "Student|ASSIGN_LICENSES; |",
    "b||N/A|staff|Student|no|no|no": "Student||",
}


def make_ledger_df(spark, rows):
    return fill_null_strings(make_df(spark, "ledger", rows))


def test_assess_matches_worked_examples(spark):
    rows = [
        record(i, ADA) | dict(zip(INPUT_COLUMNS, inputs.split("|")))
        for i, inputs in enumerate(WORKED_EXAMPLES)
    ]
    assessed_rows = collect_rows(
        assess(make_ledger_df(spark, rows), RUN_DATE).orderBy("row_id")
    )
    outcomes = [
        f"{row['label']}|{row['actions']}|{row['followup_due']}"
        for row in assessed_rows
    ]
    assert dict(zip(WORKED_EXAMPLES, outcomes)) == WORKED_EXAMPLES
    assert {row["batch_id"] for row in assessed_rows} == {""}


def test_assess_matches_reference_and_is_idempotent_for_all_input_combinations(
    spark, tmp_path
):
    flag_values = ["Yes", "No", ""]
    values_per_column = [
        ["b", ""],
        ["", "2025-12-2", "2025-12-03", "soon"],
        ["ALUM", "N/A", "Unknown", "2027", ""],
        ["", "Staff", "PhD", "Faculty", "Staff PhD", "Staff Faculty"],
        ["Alumni", "Staff", "Faculty/PhD", "Student", "Other"],
        *[flag_values] * 3,
    ]
    base_row = brute_force.get_blank_defaults("ledger") | ADA
    rows = [
        base_row | dict(zip(INPUT_COLUMNS, inputs), row_id=i)
        for i, inputs in enumerate(product(*values_per_column))
    ]
    expected = brute_force.assess(rows, RUN_DATE)
    folder = write_tables(tmp_path, {"reviewed": rows, "ledger": expected})
    for ledger in read_tables(spark, folder, "reviewed", "ledger"):
        assert_rows(assess(ledger, RUN_DATE), expected)


def test_legacy_policy_treats_in_backend_as_account_count(spark):
    expected = {
        **dict.fromkeys(["No", "0", "-1"], "CREATE_ACCOUNT; "),
        **dict.fromkeys(["Yes", "1", ""], "ASSIGN_LICENSES; "),
        "2": "PICK_ACCOUNT; ASSIGN_LICENSES; ",
    }
    rows = [
        record(0, ADA, batch_id="b", in_backend=value, has_licenses="No")
        for value in expected
    ]
    assessed_df = assess(
        make_ledger_df(spark, rows).drop("has_duplicate"), RUN_DATE, LEGACY
    )
    assert column(assessed_df, "actions", by="in_backend") == expected


def test_assign_numbers_continues_sequence_ordered_by_date_action_and_name(
    spark, as_if_large
):
    cases = [
        (2, date(2025, 11, 3), "", "Young"),
        (7, date(2025, 11, 3), "", "Abe"),
        (None, date(2025, 12, 2), "CREATE_ACCOUNT; ", "Abe"),
        (None, date(2025, 12, 2), "", "Zed"),
        (None, date(2025, 12, 1), "UNASSIGN_LICENSES; ", "Moe"),
        (None, None, "", "Abe"),
        (None, date(2025, 12, 2), "", "Zed"),
    ]
    column_names = ("number", "processed", "actions", "last_name")
    rows = [
        record(i, ADA) | dict(zip(column_names, case)) for i, case in enumerate(cases)
    ]
    numbers = column(assign_numbers(make_ledger_df(spark, rows)), "number")
    assert numbers == dict(enumerate([2, 7, 11, 9, 8, 12, 10]))


def test_policy_sets_wording_and_follow_up_period(spark):
    wording = {
        "PICK_ACCOUNT": "Ask {first_name}. ",
        "WHICH_ACCOUNT": "Reply by {followup_due}",
    }
    ledger = make_ledger_df(spark, [record(1, ADA, batch_id="b", has_duplicate="Yes")])
    (row,) = collect_rows(
        assess(ledger, RUN_DATE, Policy(followup_days=30, wording=wording))
    )
    assert (row["actions"], row["email_text"]) == ("Ask Ada. ", "Reply by 2026-01-01")
    assert row["number"] == 1
