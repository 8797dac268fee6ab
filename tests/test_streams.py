"""Tests that streaming jobs yield the same table regardless of input order, batching or restarts."""

import os
import random
import re
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.errors import VersionConflict
from rollbook.operators.intake import tag_signups
from rollbook.plans.review import run_edit_review, run_export
from rollbook.policy import CURRENT
from rollbook.sources import versioned
from rollbook.sources.ledger import Ledger
from rollbook.sources.tables import read_table
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming import duckdb_sql as sql
from rollbook.streaming.bursts import read_bursts, start_retry_bursts
from rollbook.streaming.files import start_file_intake
from rollbook.streaming.intake import start_intake, ingest_batch
from rollbook.streaming.review import (
    merge_edits,
    start_lookup_assess,
    start_review_merge,
)
from rollbook.streaming.signups import (
    start_known_screen,
    start_latest_signups,
    start_repeat_alerts,
    start_signup_volume,
)
from tests import brute_force
from tests.support import (
    RUN_DATE,
    SimulatedJobFailure,
    make_arrow_table,
    assert_rows,
    column,
    make_df,
    load,
    make_person,
    rows_read,
    run_sql,
    make_signup,
    stopping,
    create_ledger,
)


@pytest.fixture
def source(built_tables):
    return str(built_tables / "awkward")


def make_edit(edit_id: int, row_id: int, **fields) -> dict:
    return {
        "edit_id": edit_id,
        "row_id": row_id,
        "edited_at": datetime(2025, 12, 2),
        **fields,
    }


def write_to_drop_folder(base_dir: Path, table: str, rows: list[dict]) -> str:
    input_dir = base_dir / table
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def run_with_failure(spark, source, tables, job, base_dir, location):
    """Stream the tables in three random batches, failing and restarting after the second is written."""
    shuffled_tables = [load(source, table) for table in tables]
    for rows in shuffled_tables:
        random.Random(0).shuffle(rows)
    for batch_id in range(3):
        input_dirs = [
            write_to_drop_folder(base_dir, table, rows[batch_id::3])
            for table, rows in zip(tables, shuffled_tables)
        ]
        start_query = partial(
            job, spark, *input_dirs, location, str(base_dir / "progress")
        )
        if batch_id == 1:
            with stopping(location, just_after=True), pytest.raises(
                StreamingQueryException
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


def assert_final_state_matches(actual_df, source, query):
    expected = run_sql(source, query)
    compared_columns = [name for name in expected.column_names if name != "edit_count"]
    assert expected.num_rows
    assert_rows(actual_df.select(*compared_columns), expected.to_pylist())


@pytest.mark.parametrize(
    ("job", "query"),
    [
        pytest.param(start_latest_signups, sql.STREAM_LATEST_SIGNUPS, id="latest"),
        pytest.param(start_signup_volume, sql.STREAM_SIGNUP_VOLUME, id="volume"),
        pytest.param(start_repeat_alerts, sql.STREAM_REPEAT_ALERTS, id="alerts"),
    ],
)
def test_signup_streams_match_sql_after_restart(spark, source, tmp_path, job, query):
    run_with_failure(spark, source, ["signups"], job, tmp_path, f"{tmp_path}/live")
    assert_final_state_matches(
        VersionedTable(spark, f"{tmp_path}/live").read(), source, query
    )


def test_known_screen_matches_sql_after_restart(spark, source, tmp_path):
    job = partial(start_known_screen, ledger=read_table(spark, source, "ledger"))
    output_dir = f"{tmp_path}/live"
    run_with_failure(spark, source, ["signups"], job, tmp_path, output_dir)
    assert_final_state_matches(
        VersionedTable(spark, output_dir).read(), source, sql.STREAM_KNOWN_SCREEN
    )


def test_retry_bursts_match_sql_after_restart(spark, source, tmp_path):
    run_with_failure(
        spark, source, ["signups"], start_retry_bursts, tmp_path, f"{tmp_path}/live"
    )
    assert_final_state_matches(
        read_bursts(spark, f"{tmp_path}/live"), source, sql.STREAM_RETRY_BURSTS
    )


def test_lookup_assess_matches_sql_after_restart(spark, source, tmp_path):
    job = partial(start_lookup_assess, run_date=RUN_DATE)
    output_dir = f"{tmp_path}/live"
    run_with_failure(spark, source, ["signups", "lookups"], job, tmp_path, output_dir)
    assert_final_state_matches(
        VersionedTable(spark, output_dir).read(), source, sql.STREAM_LOOKUP_ASSESS
    )


def run_assessment_stream(spark, base_dir, signups, lookups):
    input_dirs = write_to_drop_folder(
        base_dir, "signups", signups
    ), write_to_drop_folder(base_dir, "lookups", lookups)
    output_dir = f"{base_dir}/live"
    checkpoint_dir = f"{base_dir}/progress"
    start_lookup_assess(
        spark, *input_dirs, output_dir, checkpoint_dir, RUN_DATE
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


def test_lookup_assess_limits_rescans_of_stored_batches(spark, tmp_path, as_if_large):
    # Synthetic test data.
    people = [make_person(f"Ada{i}", "Doe", f"ada{i}@example.edu") for i in range(200)]
    signups = [make_signup(i, person) for i, person in enumerate(people)]
    lookups = [{"lookup_id": i, **person} for i, person in enumerate(people)]
    with rows_read(spark) as first_read_counts:
        run_assessment_stream(spark, tmp_path, signups[:100], lookups[100:])
    with rows_read(spark) as second_read_counts:
        assessed_df = run_assessment_stream(
            spark, tmp_path, signups[100:], lookups[:100]
        )

    assert column(assessed_df, "lookup_id", by="signup_id") == {
        i: i for i in range(200)
    }
    assert sum(first_read_counts) <= 4 * 200
    assert sum(second_read_counts) <= 9 * 200


@pytest.mark.parametrize("max_patches", [1, 32])
def test_lookup_assess_ignores_superseded_records(
    spark, tmp_path, monkeypatch, max_patches
):
    monkeypatch.setattr(versioned, "MAX_PATCHES", max_patches)
    # Synthetic test data. Nulls and empty strings resolve to the same identity.
    null_person = make_person(None, None, None)
    blank_person = make_person("", "", "")
    bo = make_person("Bo", "Doe", "")
    staff = {"label": "Staff"}
    for signups, lookups, expected in [
        (
            [
                make_signup(1, null_person),
                make_signup(1, null_person),
                make_signup(2, bo),
            ],
            [(1, blank_person), (2, bo)],
            {1: 1, 2: 2},
        ),
        (
            [make_signup(5, blank_person)],
            [(4, null_person), (3, bo | {"removed": True})],
            {5: 4},
        ),
        (
            [
                make_signup(3, null_person),
                make_signup(4, null_person | staff),
                make_signup(6, bo),
            ],
            [],
            {4: 4, 5: 4},
        ),
        ([], [(0, null_person), (7, bo)], {4: 4, 5: 4, 6: 7}),
    ]:
        lookup_rows = [
            {"lookup_id": lookup_id, **person} for lookup_id, person in lookups
        ]
        assessed_df = run_assessment_stream(spark, tmp_path, signups, lookup_rows)
        assert column(assessed_df, "lookup_id", by="signup_id") == expected


def test_review_merge_matches_sql_and_quarantines_unmatched_edits(
    spark, source, tmp_path
):
    location = create_ledger(spark, tmp_path, load(source, "ledger"))
    run_with_failure(
        spark, source, ["review_edits"], start_review_merge, tmp_path, location
    )
    ledger = Ledger(spark, location)
    assert_final_state_matches(ledger.rows(), source, sql.STREAM_REVIEW_MERGE)

    quarantined = column(ledger.quarantined("edits"), "row_id", by="edit_id")
    original_row_ids = {row["row_id"] for row in load(source, "ledger")}
    unmatched_edit_ids = {
        e["edit_id"]
        for e in load(source, "review_edits")
        if e["row_id"] not in original_row_ids
    }
    assert unmatched_edit_ids and unmatched_edit_ids == quarantined.keys()


def test_intake_matches_reference_and_quarantines_untagged_signups(
    spark, source, tmp_path
):
    location = create_ledger(spark, tmp_path, load(source, "ledger"))
    run_with_failure(spark, source, ["signups"], start_intake, tmp_path, location)

    expected, signups = (
        brute_force.load_filled(source, name) for name in ("ledger", "signups")
    )
    for day, rows in brute_force.group_by_day(signups):
        expected = brute_force.intake(rows, expected, day)
    ledger = Ledger(spark, location)
    assert_rows(ledger.rows(), expected)
    untagged_ids = {
        row["signup_id"]
        for row in signups
        if not brute_force.parse_file_tag(row["file_name"])
    }
    assert (
        set(column(ledger.quarantined("signups"), "reason", by="signup_id"))
        == untagged_ids
    )


def test_intake_does_not_rescan_batch_or_previous_days(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    # One synthetic patron with many duplicate signups.
    bo = make_person("Bo", "Doe", "bo@example.edu")
    for day in (1, 2):
        signups = make_df(
            spark,
            "signups",
            [make_signup(day * 1000 + i, bo, day) for i in range(1000)],
        )
        with rows_read(spark) as read_counts:
            ingest_batch(
                tag_signups(signups), f"batch {day}", Ledger(spark, location), CURRENT
            )
        assert sum(read_counts) < 1100
    assert column(Ledger(spark, location).read(), "processed") == {1: date(2025, 12, 1)}


def test_intake_handles_edge_case_batches_and_undated_log(spark, tmp_path):
    ledger = Ledger(spark, create_ledger(spark, tmp_path, []))
    # Synthetic test data.
    null_person = make_person(None, None, None)
    bo = make_person("Bo", "Doe", "")
    cy = make_person("Cy", "Doe", "")
    undated_df = tag_signups(
        make_df(spark, "signups", [make_signup(1, bo, 1), make_signup(2, cy)])
    )
    ledger.side_table("arrivals/since-version-1").log("batch 0", undated_df)
    edge_case_rows = [
        make_signup(4, null_person),
        make_signup(4, null_person),
        make_signup(5, bo, file_name=None),
    ]
    for batch_id, rows in enumerate(
        [[], [make_signup(3, bo, received_at=None)], edge_case_rows], 1
    ):
        ingest_batch(
            tag_signups(make_df(spark, "signups", rows)),
            f"batch {batch_id}",
            ledger,
            CURRENT,
        )

    assert column(ledger.rows(), "first_name") == {1: "", 2: "Cy"}
    assert column(ledger.quarantined("signups"), "reason", by="signup_id") == {
        5: "untagged"
    }
    assert (
        "_received_on"
        not in ledger.read().columns + ledger.quarantined("signups").columns
    )


def test_interleaved_intake_and_review_streams_do_not_lose_updates(spark, tmp_path):
    # Synthetic test data. Cy is deleted and redelivered, and Cy's row_id is then reused for Ada.
    ada, bo, cy = (
        make_person(name, "Doe", f"{name}@example.edu") for name in ("Ada", "Bo", "Cy")
    )
    location = create_ledger(spark, tmp_path, [])
    initial_signups = [make_signup(1, bo), make_signup(2, cy)]
    for job, table, rows in [
        (start_intake, "signups", initial_signups),
        (
            start_review_merge,
            "review_edits",
            [make_edit(1, 1, notes="seen"), make_edit(2, 2, removed=True)],
        ),
        (start_intake, "signups", [*initial_signups, make_signup(3, ada)]),
        (start_review_merge, "review_edits", [make_edit(3, 2, notes="new")]),
    ]:
        input_dir = write_to_drop_folder(tmp_path, table, rows)
        job(
            spark, input_dir, location, f"{tmp_path}/progress-{table}"
        ).awaitTermination()

    rows = (
        Ledger(spark, location).rows().select("row_id", "first_name", "notes").collect()
    )
    assert sorted(map(tuple, rows)) == [(1, "Bo", "seen"), (2, "Ada", "new")]


def test_exported_row_ids_are_stable_across_same_day_batches(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    # Synthetic test data. Without the export, Ada would sort before Bo and get the lower row_id.
    for signup_id, name in enumerate(["Bo", "Ada"]):
        input_dir = write_to_drop_folder(
            tmp_path, "signups", [make_signup(signup_id, make_person(name, "Doe", ""))]
        )
        start_intake(
            spark, input_dir, location, f"{tmp_path}/progress"
        ).awaitTermination()
        run_export(spark, location, f"{tmp_path}/export")
    assert column(Ledger(spark, location).read(), "first_name") == {1: "Bo", 2: "Ada"}


def test_merge_edits_recovers_from_failure_after_patch_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 1)
    location = create_ledger(spark, tmp_path, [{"row_id": 1}])

    def merge_batch(batch_id):
        edits = make_df(
            spark, "review_edits", [make_edit(batch_id, 1, notes=f"note {batch_id}")]
        )
        merge_edits(edits, f"batch {batch_id}", Ledger(spark, location))

    merge_batch(1)
    with stopping(location, just_after=True), pytest.raises(SimulatedJobFailure):
        merge_batch(2)
    merge_batch(2)
    assert column(Ledger(spark, location).read(), "notes") == {1: "note 2"}


def test_raw_files_are_ingested_exactly_once_by_arrival_date(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    input_dir = tmp_path / "drop zone"
    input_dir.mkdir()
    for day, email in [(2, "bo@example.edu"), (1, "chen@example.edu")]:
        # Synthetic test data.
        file = input_dir / f"feed_{day} (1).csv"
        file.write_text(
            f"LABEL,FIRST NAME,LAST NAME,COMPANY EMAIL\nStaff,Bo,Chen,{email}\n"
        )
        os.utime(file, (0, datetime(2025, 12, day, 12, tzinfo=UTC).timestamp()))
    for _ in range(2):
        start_file_intake(
            spark, str(input_dir), location, f"{tmp_path}/progress"
        ).awaitTermination()

    ledger = Ledger(spark, location)
    warnings = column(ledger.read(), "warnings", by="processed")
    assert warnings == {
        date(2025, 12, 1): "",
        date(2025, 12, 2): "KNOWN_NAME(Bo Chen, 2 (1)); ",
    }
    assert ledger.head.number == 2


def test_same_day_files_form_single_intake_across_restarts(spark, tmp_path):
    location = create_ledger(spark, tmp_path, [])
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    start_query = partial(
        start_file_intake, spark, str(input_dir), location, f"{tmp_path}/progress"
    )
    for hour, extra_column in [(12, "HALL"), (13, "CAMPUS")]:
        # Synthetic test data.
        file = input_dir / f"feed_{hour}.csv"
        file.write_text(
            f"LABEL,FIRST NAME,LAST NAME,COMPANY EMAIL,{extra_column}\n{hour},Bo,Chen,,East"
        )
        os.utime(file, (0, datetime(2025, 12, 2, hour, tzinfo=UTC).timestamp()))
        with stopping("landed_files", just_after=True), pytest.raises(
            StreamingQueryException
        ):
            start_query().awaitTermination()
        start_query().awaitTermination()

    rows = Ledger(spark, location).rows().select("hall", "campus", "warnings").collect()
    assert sorted(map(tuple, rows)) == [
        ("", "East", "REPEATED_NAME(Bo Chen, 13); "),
        ("East", "", "REPEATED_NAME(Bo Chen, 12); "),
    ]


def test_intake_preserves_custom_schema_and_uses_rocksdb_without_python_udfs(
    spark, tmp_path, capsys
):
    location = create_ledger(spark, tmp_path, [])
    input_dir = f"{tmp_path}/drop"
    # Synthetic test data.
    signups = make_df(spark, "signups", [make_signup(1, make_person("Bo", "Doe", ""))])
    signups = signups.selectExpr("*", "'East' AS campus")
    signups.write.parquet(input_dir)
    query = start_intake(
        spark, input_dir, location, f"{tmp_path}/progress", schema=signups.schema
    )
    query.awaitTermination()

    assert column(Ledger(spark, location).read(), "campus") == {1: "East"}
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    query.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    with pytest.raises(VersionConflict):
        run_edit_review(
            make_df(spark, "review_edits", [make_edit(1, 1, notes="whose?")]), location
        )
