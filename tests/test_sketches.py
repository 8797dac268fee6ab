"""Tests that sketch estimates stay within their stated error bounds."""

from datetime import date, datetime, timedelta

import pytest
from rollbook.sketches.membership import approx_known_filter, write_identity_filter
from rollbook.sources.tables import read_table
from tests.awkward import write_tables
from tests.brute_force import key, load_filled, parse_file_tag
from tests.support import column, load, make_person, record, make_signup


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write synthetic tables with cardinality high enough to force every sketch to approximate."""

    def make_patron(i):
        return make_person(
            f"F{i}", "L", f"shared{i % 170}@x" if i % 17 == 0 else f"own{i}@x"
        )

    ids_by_day = {
        1: range(290_000),
        2: range(280_000, 320_000),
        3: range(400_000, 400_050),
    }
    signups = [
        make_signup(day * 10**6 + i, make_patron(i), day)
        for day, ids in ids_by_day.items()
        for i in ids
    ]
    start, ids = datetime(2025, 1, 1), range(60_000)
    batch_fields = {"batch_id": "b", "registered_at": start}
    ledger = [
        record(i, make_patron(i), processed=date(2025, 1 + i % 3, 1), **batch_fields)
        for i in ids
    ]
    edits = [
        {"edit_id": i, "row_id": i, "edited_at": start + timedelta(0, i**1.5)}
        for i in ids
    ]
    tables = {"signups": signups, "ledger": ledger, "review_edits": edits}
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def test_identity_filter_uses_under_five_bytes_per_identity(
    spark, crowded_tables, tmp_path
):
    ledger = read_table(spark, crowded_tables, "ledger")
    write_identity_filter(ledger, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5 * ledger.count()
    )
