"""Check exact queries that have no reference SQL against row-by-row reference implementations."""

import random
import string
import unicodedata

from rollbook.linkage.chains import alumni_link_distance, clusters, graduate_distances
from rollbook.linkage.duckdb_sql import PATRON_CLUSTERS
from rollbook.plans.backfill import backfill_cycles
from rollbook.plans.cycle import cycle_from_files
from rollbook.plans.intake import intake_from_files
from rollbook.plans.staging import read_signup_files, validate_signup_files
from rollbook.reports.feed import feed_header_drift
from rollbook.schema import NAME
from rollbook.sources.tables import read_table
from rollbook.streaming.files import file_intake_stream
from rollbook.streaming.intake import intake_stream
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import key, load_filled
from tests.support import assert_matches_sql, assert_rows


def load_file_signups_and_ledger(data_dir, arrival_times=None):
    signups = brute_force.load_feed_records(data_dir, arrival_times)
    for signup_id, row in enumerate(signups):
        row.update(
            signup_id=signup_id,
            received_at=arrival_times and arrival_times[row["file_id"]],
        )
        row.update(
            {
                name.lower(): row["cells"].get(name, "")
                for name in ("DEPARTMENT", "CAMPUS")
            }
        )
    return signups, [row | {"campus": ""} for row in load_filled(data_dir, "ledger")]


def compute_distances_from_graduates(data_dir):
    def get_match_keys(row):
        return [k for k in (key(row, NAME), (row["email_local"],)) if any(k)]

    rows = load_filled(data_dir, "reviewed")
    graduates = [row for row in rows if row["grad_year"] == "ALUM"]
    frontier = [row | {"alumni_row_id": row["row_id"]} for row in graduates]
    expected, hops = [], 0
    while frontier:
        hops += 1
        source_by_key = {}
        for row in sorted(frontier, key=lambda row: -row["alumni_row_id"]):
            source_by_key.update(
                dict.fromkeys(get_match_keys(row), row["alumni_row_id"])
            )
        visited_ids = {row["row_id"] for row in frontier}
        rows = [row for row in rows if row["row_id"] not in visited_ids]
        frontier = [
            row
            | {
                "hops": hops,
                "alumni_row_id": min(source_ids),
                "is_new": row["batch_id"] != "",
            }
            for row in rows
            if (
                source_ids := [
                    source_by_key[k] for k in get_match_keys(row) if k in source_by_key
                ]
            )
        ]
        expected += frontier
    return expected


def test_graph_queries_match_reference_when_graph_exceeds_task_limit(
    spark, built_tables
):
    data_dir = str(built_tables / "awkward")
    reviewed_df = read_table(spark, data_dir, "reviewed")
    assert_rows(
        graduate_distances(reviewed_df, task_edges=4),
        compute_distances_from_graduates(data_dir),
    )
    assert_matches_sql(clusters(reviewed_df, task_edges=4), data_dir, PATRON_CLUSTERS)
