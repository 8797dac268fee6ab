"""Tests for batch job output, validation, quarantine and recovery. All personal data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from rollbook.errors import InvalidInput, NoSuchVersion, ReviewUnchanged, UntaggedFeed
from rollbook.operators.review import has_changed, diff_rows
from rollbook.plans.assess import (
    BECAME_DUE,
    can_start_assessment,
    run_assessment,
    run_followups,
)
from rollbook.plans.backfill import run_backfill
from rollbook.plans.cycle import run_cycle
from rollbook.plans.dispatch import run_outbox, run_worklist
from rollbook.plans.intake import run_intake
from rollbook.plans.review import run_edit_review, run_stale_edit_review
from rollbook.plans.upkeep import run_compaction, run_import, run_merge, run_restore
from rollbook.policy import LEGACY, LENIENT_POLICY, Policy
from rollbook.sources.ledger import Ledger, Stage
from rollbook.sources.versioned import VersionedTable
from tests.support import (
    RUN_DATE,
    SimulatedJobFailure,
    column,
    make_df,
    make_person,
    record,
    collect_rows,
    make_signup,
    stopping,
    create_ledger,
)

ADA = make_person("Ada", "Byrne", "abyrne@example.edu")
BO = make_person("Bo", "Chen", "bchen@example.edu", "Staff")
NO_ACCOUNT = {"in_backend": "No", "has_duplicate": "No"}


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_intake_end_to_end(spark, tmp_path):
    existing_rows = [
        record(1, ADA),
        record(2, BO),
        record(3, make_person("Cy", "Diaz", "nomail")),
    ]
    location = create_ledger(spark, tmp_path, existing_rows)
    eve = make_person("Eve", "Fox", "efox@example.edu")
    signup_rows = [
        make_signup(1, ADA, day=1),
        make_signup(2, eve, day=1),
        make_signup(3, BO | {"label": "Student"}, day=1),
        make_signup(
            4, make_person("Gil", "Hart", "gil.hart.wg19@biz.example.edu"), day=1
        ),
        make_signup(5, make_person("Ida", "Jung", "ij@example.edu"), day=1),
        make_signup(6, ADA | {"email": "ada2@example.edu"}, day=1),
        make_signup(7, eve),
        make_signup(8, make_person("Gil", "Hart", "ghart@example.edu")),
        make_signup(9, make_person("Ivo", "Jung", "ij@mail.example.org", "Staff")),
        make_signup(10, make_person("ada", "byrne", "ABYRNE@example.edu")),
        make_signup(11, make_person("Kim", "NA", "broken")),
        make_signup(12, eve, file_name="feed.csv"),
    ]
    signups_df = make_df(spark, "signups", signup_rows).withColumn(
        "line", col("signup_id")
    )
    run_intake(signups_df, location, RUN_DATE)

    ledger = Ledger(spark, location)
    new_rows = collect_rows(ledger.read().filter("row_id > 3").orderBy("row_id"))
    assert [(row["row_id"], row["line"], row["warnings"]) for row in new_rows] == [
        (4, 6, "KNOWN_NAME(Ada Byrne, 20251201); "),
        (5, 3, "KNOWN_NAME(Bo Chen, 20251201); KNOWN_EMAIL(bchen, 20251201); "),
        (6, 7, ""),
        (7, 8, "REPEATED_NAME(Gil Hart, 20251202); "),
        (8, 4, "ALUMNI_EMAIL; REPEATED_NAME(Gil Hart, 20251201); "),
        (9, 5, "REPEATED_EMAIL(ij, 20251201); "),
        (10, 9, "REPEATED_EMAIL(ij, 20251202); "),
        (11, 11, ""),
        (12, 10, ""),
    ]
    assert column(ledger.quarantined("signups"), "reason", by="signup_id") == {
        12: "untagged"
    }
    run_intake(signups_df, location, RUN_DATE)
    assert not has_changed(ledger.read(), Ledger(spark, location).read())


@pytest.mark.parametrize("size", [10, 50])
def test_intake_fills_nulls_at_any_size_and_reuses_only_managed_files(
    spark, tmp_path, as_if_large, size
):
    external_path = str(tmp_path / "given")
    location = str(tmp_path / "ledger")
    make_df(
        spark, "ledger", [record(row_id, ADA) for row_id in range(size)]
    ).write.parquet(external_path)
    Ledger(spark, location).adopt(external_path)
    for person in (BO, BO | {"label": "Student"}):
        signups_df = make_df(spark, "signups", [make_signup(1, person)]).withColumn(
            "hall", lit("East")
        )
        run_intake(signups_df, location, RUN_DATE)

    ledger = Ledger(spark, location)
    v1_files, v2_files, v3_files = (
        set(ledger.read(version).inputFiles()) for version in (1, 2, 3)
    )
    assert v2_files < v3_files and not v1_files & v3_files
    assert set(column(ledger.read(), "notes").values()) == {""}
    expected_halls = dict.fromkeys(range(size), "") | {size: "East", size + 1: "East"}
    assert column(ledger.read(), "hall") == expected_halls


def test_appended_row_can_reuse_deleted_row_id(spark, tmp_path, as_if_large):
    location = create_ledger(
        spark, tmp_path, [record(row_id, ADA) for row_id in range(50)]
    )
    deletes_df = make_df(spark, "ledger", [record(49, ADA)]).withColumn(
        "gone", lit(True)
    )
    Ledger(spark, location).upsert(deletes_df, ["row_id"], delete="gone")
    run_intake(make_df(spark, "signups", [make_signup(1, BO)]), location, RUN_DATE)
    assert column(Ledger(spark, location).read(), "first_name")[49] == "Bo"


def test_policy_sets_identity_and_alumni_domain(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [record(1, ADA)])
    signup_rows = [
        make_signup(1, ADA | {"label": "Staff"}),
        make_signup(2, BO | {"email": "b.c.wg19@uni.test"}),
    ]
    policy = Policy(identity=("email",), alumni_domain="uni.test")
    run_intake(make_df(spark, "signups", signup_rows), location, RUN_DATE, policy)
    assert column(Ledger(spark, location).read(), "warnings") == {
        1: "",
        2: "ALUMNI_EMAIL; ",
    }


def test_jobs_write_nothing_when_validation_fails(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [record(1, ADA)])
    signups_df = make_df(
        spark, "signups", [make_signup(1, BO, file_name="feed.csv"), make_signup(2, BO)]
    )
    lookups_df = make_df(spark, "lookups", [])
    edits_df = make_df(spark, "review_edits", [])
    sheet_df = make_df(spark, "ledger_sheet", [])
    files_before = list_files(tmp_path)
    failure_cases = [
        (
            InvalidInput,
            lambda: run_intake(signups_df.drop("label"), location, RUN_DATE),
        ),
        (UntaggedFeed, lambda: run_intake(signups_df, location, RUN_DATE, LEGACY)),
        (
            InvalidInput,
            lambda: run_cycle(signups_df, lookups_df.drop("notes"), location, RUN_DATE),
        ),
        (
            InvalidInput,
            lambda: run_backfill(signups_df.drop("received_at"), lookups_df, location),
        ),
        (InvalidInput, lambda: run_edit_review(edits_df.drop("removed"), location)),
        (
            InvalidInput,
            lambda: run_import(sheet_df.drop("number"), str(tmp_path / "other")),
        ),
        (InvalidInput, lambda: run_import(sheet_df, location)),
        (ReviewUnchanged, lambda: run_assessment(spark, location, RUN_DATE)),
    ]
    for expected_error, job in failure_cases:
        with pytest.raises(expected_error):
            job()
    assert list_files(tmp_path) == files_before


def test_assessment_requires_changed_data_and_runs_once(spark, tmp_path, as_if_large):
    rows = [
        record(1, BO, batch_id="b"),
        record(2, ADA, batch_id="b"),
        record(3, ADA, number=4),
    ]
    location = create_ledger(spark, tmp_path, rows)

    def publish_review(reviewed_rows):
        Ledger(spark, location).publish(
            make_df(spark, "ledger", reviewed_rows), stage=Stage.REVIEW
        )

    publish_review(row | {"notes": ""} for row in reversed(rows))
    assert not can_start_assessment(Ledger(spark, location))
    publish_review(row | NO_ACCOUNT for row in rows)
    with stopping("/ledger"), pytest.raises(SimulatedJobFailure):
        run_assessment(spark, location, RUN_DATE)
    assert run_assessment(spark, location, RUN_DATE).number == 4
    with pytest.raises(ReviewUnchanged):
        run_assessment(spark, location, RUN_DATE)

    stored_df = (
        Ledger(spark, location)
        .read()
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )
    assert [(row.number, row.row_id) for row in stored_df.collect()] == [
        (4, 3),
        (5, 2),
        (6, 1),
    ]
    run_restore(spark, location, 3)
    assert can_start_assessment(Ledger(spark, location))


def test_only_legacy_policy_accepts_missing_has_duplicate_column(spark, tmp_path):
    ledger_df = make_df(spark, "ledger", [record(1, ADA, batch_id="b", in_backend="2")])
    Ledger(spark, str(tmp_path)).publish(ledger_df.drop("has_duplicate"))
    with pytest.raises(InvalidInput, match="has_duplicate"):
        run_assessment(spark, str(tmp_path), RUN_DATE)
    run_assessment(spark, str(tmp_path), RUN_DATE, LEGACY)
    assert column(Ledger(spark, str(tmp_path)).read(), "actions") == {
        1: "PICK_ACCOUNT; "
    }


def test_detects_schema_changes(spark):
    before_df = make_df(
        spark, "ledger", [record(1, ADA, number=7), record(2, BO, notes="x")]
    )
    cast_df = before_df.withColumn("number", col("number").cast("string"))
    after_df = cast_df.drop("notes").withColumn("z", lit(""))
    assert column(diff_rows(before_df, after_df), "changed_columns") == {2: ["notes"]}
    assert has_changed(before_df, before_df.withColumn("z", lit("")))


@pytest.mark.parametrize("cell", ["grad_year", "notes", "department"])
def test_detects_value_changes_in_a_single_column(spark, cell):
    before_df = make_df(spark, "ledger", [record(1, ADA), record(2, BO, **{cell: "x"})])
    after_df = make_df(spark, "ledger", [record(1, ADA, **{cell: "x"}), record(2, BO)])
    assert has_changed(before_df, after_df)


def test_failed_cycle_resumes_from_first_incomplete_stage(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    signups_df = make_df(spark, "signups", [make_signup(1, ADA), make_signup(2, BO)])
    lookup_rows = [
        ADA | {"lookup_id": 1, "removed": True},
        BO | NO_ACCOUNT | {"lookup_id": 2},
    ]
    lookups_df = make_df(spark, "lookups", lookup_rows)

    def run_stages(only=None):
        versions = run_cycle(signups_df, lookups_df, location, RUN_DATE, only=only)
        return [version.notes["stage"] for version in versions]

    assert run_stages(only=Stage.INTAKE) == ["intake"]
    with stopping("/ledger", commits=1), pytest.raises(SimulatedJobFailure):
        run_stages()
    assert run_stages() == ["assess"]
    assert run_stages() == []
    assert column(Ledger(spark, location).read(), "actions") == {2: "CREATE_ACCOUNT; "}


def test_cycle_without_lookup_findings_leaves_records_unassessed(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    signups_df = make_df(spark, "signups", [make_signup(1, ADA)])
    run_cycle(
        signups_df,
        make_df(spark, "lookups", [ADA | {"lookup_id": 1}]),
        location,
        RUN_DATE,
    )
    (row,) = collect_rows(Ledger(spark, location).read())
    assert (row["batch_id"], row["number"]) == ("20251202", None)


def test_failed_backfill_resumes_from_first_incomplete_date(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    signup_rows = [
        make_signup(1, BO, day=1),
        make_signup(2, ADA, day=2),
        make_signup(3, ADA, day=9),
    ]
    lookup_row = ADA | {
        "lookup_id": 1,
        "grad_year": "N/A",
        "notes": "Staff",
        "has_duplicate": "Yes",
    }
    inputs = make_df(spark, "signups", signup_rows), make_df(
        spark, "lookups", [lookup_row]
    )
    with stopping("/ledger", commits=2), pytest.raises(SimulatedJobFailure):
        run_backfill(*inputs, location)
    assert [v.notes["run_date"] for v in run_backfill(*inputs, location)] == [
        "2025-12-09"
    ]

    ledger = Ledger(spark, location)
    initial_actions = "CHANGE_TO_STAFF; PICK_ACCOUNT; "
    assert column(ledger.read(2), "number") == {1: None}
    expected = {1: "", 2: f"{initial_actions}SEND_FOLLOWUP; ", 3: initial_actions}
    assert column(ledger.read(), "actions") == expected


def test_rejected_edits_are_quarantined_and_merge_is_idempotent(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [record(1, ADA), record(2, BO)])
    base_edit = {"edited_at": datetime(2025, 12, 1), "notes": "seen"}
    id_pairs = [(1, 1), (1, 1), (2, 2), (3, 2), (3, 2), (4, None), (5, 9)]
    edits_df = make_df(
        spark,
        "review_edits",
        [base_edit | {"edit_id": e, "row_id": r} for e, r in id_pairs],
    )
    with stopping("/ledger"), pytest.raises(SimulatedJobFailure):
        run_edit_review(edits_df, location)
    run_edit_review(edits_df, location)

    ledger = Ledger(spark, location)
    reasons = column(ledger.quarantined("edits"), "reason", by="edit_id")
    assert reasons == {2: "conflict", 3: "conflict", 4: "no_row_id", 5: "unknown_row"}
    assert column(ledger.read(), "notes") == {1: "seen", 2: ""}
    run_edit_review(edits_df, location)
    assert not has_changed(ledger.read(), Ledger(spark, location).read())


def test_followup_job_updates_only_due_rows_and_is_idempotent(spark, tmp_path):
    new_row_fields = {"batch_id": "b", "grad_year": "ALUM"}
    rows = [
        record(1, ADA, followup_due="2025-12-2", **new_row_fields),
        record(2, BO, **new_row_fields),
    ]
    location = create_ledger(spark, tmp_path, rows)
    for _ in range(2):
        run_followups(spark, location, RUN_DATE)
    ledger = Ledger(spark, location)
    changes = column(diff_rows(ledger.read(1), ledger.read(3)), "changed_columns")
    assert changes == {1: ["actions", "email_text", "followup_due"]}
    assert column(ledger.read(annotated=True), BECAME_DUE) == {1: None, 2: None}


def test_import_merge_and_compaction_account_for_every_row(spark, tmp_path):
    location = str(tmp_path / "ledger")
    rows = [(2, ADA, "7.0"), (3, BO, "B-7"), (4, ADA, " ")]
    sheet_df = make_df(
        spark, "ledger_sheet", [p | {"sheet_row": r, "number": n} for r, p, n in rows]
    )
    run_import(sheet_df, location)
    run_merge(sheet_df, location)
    run_merge(sheet_df, location)
    run_compaction(spark, location)

    ledger = Ledger(spark, location)
    assert column(ledger.quarantined("sheet_rows"), "number", by="sheet_row") == {
        3: "B-7"
    }
    assert column(ledger.read(2), "number") == {2: 7, 4: None, 5: 8}
    assert not has_changed(ledger.read(2), ledger.read(3))
    assert column(ledger.side_table("archive").read(), "survivor_row_id") == {2: 4}
    assert column(ledger.read(), "number") == {4: None, 5: 8}
    assert ledger.read().dtypes == ledger.read(1).dtypes


@pytest.mark.parametrize("job", [run_worklist, run_outbox])
def test_rerun_overwrites_only_its_run_date(spark, tmp_path, job):
    templates_df = make_df(spark, "message_templates", [])
    location = str(tmp_path)
    for row_id, day in [(1, 1), (2, 2), (3, 1)]:
        reviewed_df = make_df(
            spark, "reviewed", [record(row_id, ADA, batch_id="b", **NO_ACCOUNT)]
        )
        job(reviewed_df, templates_df, location, date(2025, 12, day))
    table = VersionedTable(spark, location)
    assert column(table.read(), "run_date") == {
        2: date(2025, 12, 2),
        3: date(2025, 12, 1),
    }
    if job is run_worklist:
        assert all(
            partition_dir.endswith("=CREATE_ACCOUNT") for partition_dir in table.folders
        )


def test_cycle_ingests_late_signups_and_lookups_for_completed_date(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    lookups = [
        person | NO_ACCOUNT | {"lookup_id": i} for i, person in enumerate([ADA, BO])
    ]

    def run_stages(people, lookup_rows):
        signups_df = make_df(
            spark,
            "signups",
            [make_signup(i, person) for i, person in enumerate(people)],
        )
        versions = run_cycle(
            signups_df, make_df(spark, "lookups", lookup_rows), location, RUN_DATE
        )
        return [version.notes["stage"] for version in versions]

    assert run_stages([ADA], lookups[:1]) == ["intake", "review", "assess"]
    assert run_stages([ADA, BO], lookups[:1]) == ["intake", "review"]
    assert run_stages([ADA, BO], lookups) == ["review", "assess"]
    assert run_stages([ADA, BO], lookups) == run_stages([ADA], lookups) == []
    ledger = Ledger(spark, location)
    assert column(ledger.read(), "number", "first_name") == {"Ada": 1, "Bo": 2}
    # The second intake and its reviews reuse the first assessment's files without rewriting them.
    assert set(ledger.read(4).inputFiles()) < set(ledger.read(7).inputFiles())


def test_backfill_rejects_late_signups_for_completed_date(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    lookups_df = make_df(spark, "lookups", [])
    signups_df = make_df(spark, "signups", [make_signup(1, ADA), make_signup(2, BO)])
    runs = [
        run_backfill(signups_df.filter("signup_id = 1"), lookups_df, location)
        for _ in range(2)
    ]
    assert list(map(len, runs)) == [1, 0]
    with pytest.raises(InvalidInput, match="2025-12-02"):
        run_backfill(signups_df, lookups_df, location)


def test_full_cycle_applies_custom_alumni_pattern_labels_and_keywords(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    person = ADA | {"email": "a-b.c.WG19@x.y.example.edu"}
    lookups_df = make_df(
        spark,
        "lookups",
        [person | {"lookup_id": 1, "grad_year": "1", "notes": "Ph.D."}],
    )
    run_cycle(
        make_df(spark, "signups", [make_signup(1, person)]),
        lookups_df,
        location,
        RUN_DATE,
        LENIENT_POLICY,
    )
    row = Ledger(spark, location).read().select("warnings", "label", "actions").first()
    assert tuple(row) == ("ALUMNI_EMAIL; ", "Researcher", "CHANGE_TO_FACULTY; ")


def test_stale_edits_are_quarantined_unless_fully_applied(spark, tmp_path):
    location = create_ledger(
        spark, tmp_path, [record(row_id, ADA) for row_id in range(1, 6)]
    )
    current_rows = [
        record(1, ADA),
        record(2, BO),
        record(3, ADA, notes="newer"),
        record(5, ADA),
    ]
    Ledger(spark, location).publish(make_df(spark, "ledger", current_rows))
    edit_rows = [
        {"edit_id": i, "row_id": i, "notes": "old", "removed": i == 5}
        for i in range(1, 7)
    ]
    edits_df = make_df(spark, "review_edits", edit_rows)
    files_before = list_files(tmp_path)
    with pytest.raises(NoSuchVersion):
        run_stale_edit_review(edits_df, 3, location)
    assert list_files(tmp_path) == files_before

    run_stale_edit_review(edits_df, 1, location)
    ledger = Ledger(spark, location)
    assert column(ledger.read(), "notes") == {1: "old", 2: "", 3: "newer"}
    expected_reasons = {
        2: "person_changed",
        3: "overtaken",
        4: "row_gone",
        6: "unknown_row",
    }
    assert column(ledger.quarantined("edits"), "reason") == expected_reasons
    run_stale_edit_review(edits_df, 1, location)
    assert not has_changed(ledger.read(), Ledger(spark, location).read())
