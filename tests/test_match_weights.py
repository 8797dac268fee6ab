"""Shuffle and spill tests for match weight estimation. All personal data is synthetic."""

from rollbook.linkage.probabilistic import FIELDS, patron_match_weights
from tests.awkward import write_tables
from tests.support import (
    column,
    make_person,
    record,
    make_signup,
    sorts_spilling,
    work_done,
)


def test_weight_estimation_has_bounded_shuffle_size_per_person(
    spark, tmp_path, as_if_large
):
    people = [
        make_person(f"F{i % 99}", f"L{i}", f"m{i}@x", department="Law")
        for i in range(5_000)
    ]
    tables = {
        "ledger": [record(i, person) for i, person in enumerate(people[:2_000])],
        "signups": [make_signup(i, person) for i, person in enumerate(people[1_000:])],
    }
    with work_done(spark) as metrics:
        weights_df = patron_match_weights(spark, write_tables(tmp_path, tables))
    bits = column(weights_df, "agreement_bits", by="field")
    assert (
        tuple(bits) == FIELDS
        and bits["last_name"] > bits["first_name"] > bits["department"]
    )
    assert 0 < metrics["shuffled"] < 400 * len(people)


def test_weight_estimation_does_not_spill_with_low_sort_spill_threshold(
    spark, tmp_path
):
    people = [
        make_person(f"F{i % 99}", f"L{i}", f"m{i}@x", department="Law")
        for i in range(5_000)
    ]
    tables = {
        "ledger": [record(i, person) for i, person in enumerate(people[:2_000])],
        "signups": [make_signup(i, person) for i, person in enumerate(people[1_000:])],
    }
    with sorts_spilling(spark, beyond_rows=200) as spill_sizes:
        assert patron_match_weights(
            spark, write_tables(tmp_path, tables)
        ).count() == len(FIELDS)
    assert spill_sizes and sum(spill_sizes) == 0
