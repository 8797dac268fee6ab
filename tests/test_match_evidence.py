"""Tests that match evidence is exact for rare and common values. All personal data is synthetic."""

import random

from rollbook.linkage import probabilistic
from rollbook.linkage.probabilistic import (
    FIELDS,
    PATTERNS,
    build_linkage_records,
    compute_match_evidence,
)
from tests.support import (
    assert_rows,
    make_df,
    make_person,
    record,
    collect_rows,
    make_signup,
    work_done,
)


def make_comparable_records(spark, people):
    signups_df = make_df(
        spark,
        "signups",
        [make_signup(i, person) for i, person in enumerate(people[::2])],
    )
    ledger_df = make_df(
        spark, "ledger", [record(i, person) for i, person in enumerate(people[1::2])]
    )
    return build_linkage_records(signups_df, ledger_df)


def test_evidence_matches_brute_force_for_common_rare_and_blank_values(
    spark, as_if_large
):
    rng = random.Random(0)

    def sample_value():
        return rng.choices(["usual", "", f"v{rng.randrange(40)}"], [12, 1, 7])[0]

    people = [
        make_person(
            sample_value(),
            sample_value(),
            f"{sample_value()}@x",
            department=sample_value(),
        )
        for _ in range(700)
    ]
    records_df = make_comparable_records(spark, people)
    ledger_rows = [row for row in collect_rows(records_df) if row["row_id"] is not None]
    signup_profiles = {
        row["profile"] for row in collect_rows(records_df) if row["row_id"] is None
    }
    num_ledger_profiles = len({row["profile"] for row in ledger_rows})
    evidence = collect_rows(compute_match_evidence(records_df))
    assert sorted(profile["profile"] for profile in evidence) == sorted(signup_profiles)
    for profile in evidence:
        agreeing_fields = [
            {n for n in FIELDS if row[n] == profile[n] is not None}
            for row in ledger_rows
        ]
        for i, pattern in enumerate(PATTERNS):
            matches = [
                row
                for row, fields in zip(ledger_rows, agreeing_fields)
                if fields.issuperset(pattern)
            ]
            assert profile["rows"][i] == (len(matches) or None)
            assert profile["latest"][i] == max(
                (row["row_id"] for row in matches), default=None
            )
            assert profile["shares"][i] == (
                len({row["profile"] for row in matches}) / num_ledger_profiles or None
            )


def test_profiles_are_not_shuffled_once_per_pattern(spark, as_if_large):
    people = [
        make_person(f"F{i % 99}", f"L{i}", f"m{i}@x", department="Law")
        for i in range(6_000)
    ]
    records_df = make_comparable_records(spark, people)
    with work_done(spark) as metrics:
        compute_match_evidence(records_df)
    assert 0 < metrics["shuffled"] < 350 * len(people)


def test_exceeding_profiles_per_task_adds_tasks_without_changing_evidence(
    spark, monkeypatch
):
    rng = random.Random(0)

    def sample_value():
        return rng.choices(["usual", "", f"v{rng.randrange(60)}"], [1, 1, 12])[0]

    people = [
        make_person(
            sample_value(),
            sample_value(),
            f"{sample_value()}@x",
            department=sample_value(),
        )
        for _ in range(3_000)
    ]
    records_df = make_comparable_records(spark, people)
    with work_done(spark) as baseline_metrics:
        expected = collect_rows(compute_match_evidence(records_df))
    monkeypatch.setattr(probabilistic, "PROFILES_PER_TASK", 100)
    with work_done(spark) as low_limit_metrics:
        assert_rows(compute_match_evidence(records_df), expected)
    assert low_limit_metrics["tasks"] > baseline_metrics["tasks"] + 50
