"""Tests that models learn injected signals, generalize to held-out data and avoid label leakage.

All personal data is synthetic.
"""

import random
import string
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from rollbook.linkage import probabilistic
from rollbook.linkage.probabilistic import FIELDS, PATTERNS
from rollbook.models.evaluation import cumulative_gains
from rollbook.models.predictions import (
    alumni_score_gains,
    predict_alumni,
    predict_duplicate_account,
    predict_removal,
)
from rollbook.models.unusual import unusual_signup_scores
from rollbook.sources.tables import read_tables
from tests.awkward import write_tables
from tests.support import column, load, make_person, record, collect_rows, make_signup

# Per model: (minimum ROC AUC, maximum gap between the mean score and the positive rate).
TARGETS = {
    predict_alumni: (0.85, 0.05),
    predict_duplicate_account: (0.65, 0.06),
    predict_removal: (0.65, 0.05),
}


def make_random_person(rng):
    first, last = ("".join(rng.choices(string.ascii_lowercase, k=k)) for k in (2, 6))
    department = rng.choice(["Finance", "Law", "Arts", "Physics"])
    return make_person(
        first.title(), last.title(), f"{last}@example.edu", department=department
    )


def assert_accurate(scores_df, min_auc, max_bias):
    labeled_pdf = pd.DataFrame(collect_rows(scores_df)).dropna()
    labels = labeled_pdf.actual.astype(bool)
    auc = (labeled_pdf.score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert min(labels.sum(), (~labels).sum()) >= 100
    assert auc >= min_auc
    assert abs(labeled_pdf.score.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize("predict", TARGETS)
def test_held_out_accuracy(spark, data_root, predict):
    assert_accurate(predict(spark, str(data_root / "sf0.1")), *TARGETS[predict])


def test_removal_model_trains_only_on_earlier_records(spark, tmp_path):
    rng = random.Random(0)
    ledger_rows = [
        record(
            i,
            make_random_person(rng),
            batch_id="b",
            processed=date(2025, 11, 17 + i % 2),
        )
        for i in range(2_000)
    ]
    retained_rows = [row for row in ledger_rows if row["department"] != "Law"]
    early_rows = [row for row in retained_rows if row["processed"].day == 17]
    baseline_df, early_only_df = (
        predict_removal(
            spark,
            write_tables(tmp_path / name, {"ledger": ledger_rows, "reviewed": rows}),
        )
        for name, rows in [("honest", retained_rows), ("blind", early_rows)]
    )
    assert_accurate(baseline_df, 0.99, 0.03)
    assert column(baseline_df, "score") == pytest.approx(column(early_only_df, "score"))


def test_cumulative_gains_match_expected_values(spark):
    scores = [(1.0, True), (0.995, False), (0.5, True), (0.5, None), (0.0, False)]
    gains_df = cumulative_gains(
        spark.createDataFrame(scores, "score double, actual boolean")
    )
    assert sorted(map(tuple, gains_df.collect()), reverse=True) == [
        pytest.approx((0.99, 2, 1, 0.9975, 0.5, 0.5, 0.5)),
        pytest.approx((0.5, 1, 1, 0.5, 1, 0.75, 1)),
        pytest.approx((0, 1, 0, 0, 0, 1, 1)),
    ]


def test_evidence_matches_brute_force_pair_counts(spark, built_tables):
    inputs = read_tables(spark, str(built_tables / "awkward"), "signups", "ledger")
    records_df = probabilistic.build_linkage_records(*inputs)
    ledger_rows = [row for row in collect_rows(records_df) if row["row_id"] is not None]
    for profile in collect_rows(probabilistic.compute_match_evidence(records_df)):
        agreeing_fields = [
            {n for n in FIELDS if row[n] == profile[n] is not None}
            for row in ledger_rows
        ]
        expected = [
            sum(set(pattern) <= fields for fields in agreeing_fields)
            for pattern in PATTERNS
        ]
        assert [count or 0 for count in profile["rows"]] == expected


def test_high_frequency_name_alone_does_not_produce_match(spark, tmp_path):
    rng = random.Random(0)
    common_name = {"first_name": "Pat", "last_name": "Smith"}
    patrons = [
        make_random_person(rng) | (common_name if i % 3 == 0 else {})
        for i in range(30_000)
    ]

    def perturb(person):
        field = rng.choice(["first_name", "last_name", "email", "department", "label"])
        return person | {field: make_random_person(rng)[field]}

    tables = {
        "ledger": [record(i, patrons[i]) for i in range(20_000)],
        "signups": [make_signup(i, perturb(patrons[i])) for i in range(17_000, 30_000)],
    }
    matches_df = probabilistic.learn_patron_matches(
        spark, write_tables(tmp_path, tables)
    )
    matched_ids = column(matches_df, "ledger_row_id", by="signup_id")
    true_positives = sum(
        signup_id == row_id for signup_id, row_id in matched_ids.items()
    )
    assert true_positives >= 0.98 * len(matched_ids)
    # Recall is limited: 1 in 15 returning patrons has the common name and a new email address.
    assert true_positives >= 0.9 * 3_000


def test_matches_returning_patrons_but_not_new_patrons(spark, tmp_path):
    rng = random.Random(0)
    shared_email = {"email": "desk@example.edu"}
    patrons = [
        make_random_person(rng) | (shared_email if i % 10 == 0 else {})
        for i in range(1_600)
    ]

    def perturb(person):
        field = rng.choice(["first_name", "last_name", "email", "department", "label"])
        return {name: f" {value.upper()}" for name, value in person.items()} | {
            field: make_random_person(rng)[field]
        }

    tables = {
        "ledger": [record(i, patrons[i]) for i in range(1_000)],
        "signups": [make_signup(i, perturb(patrons[i])) for i in range(600, 1_600)],
    }
    matches_df = probabilistic.learn_patron_matches(
        spark, write_tables(tmp_path, tables)
    )
    matched_ids = column(matches_df, "ledger_row_id", by="signup_id")
    true_positives = sum(
        signup_id == row_id for signup_id, row_id in matched_ids.items()
    )
    assert true_positives >= 0.98 * len(matched_ids)
    assert true_positives >= 0.95 * 400


def test_matches_patron_with_twelve_ledger_rows(spark, tmp_path):
    rng = random.Random(0)
    repeat_patron, *others = (make_random_person(rng) for _ in range(900))
    aliases = [repeat_patron | {"email": f"alias{i}@example.edu"} for i in range(13)]
    new_email_patrons = [
        person | {"email": make_random_person(rng)["email"]} for person in others[:50]
    ]
    tables = {
        "ledger": [
            record(i, person) for i, person in enumerate([*aliases[1:], *others[:600]])
        ],
        "signups": [
            make_signup(i, person)
            for i, person in enumerate([aliases[0], *new_email_patrons, *others[400:]])
        ],
    }
    matches_df = probabilistic.learn_patron_matches(
        spark, write_tables(tmp_path, tables)
    )
    match = matches_df.where("signup_id = 0").first()
    assert (match.ledger_row_id, match.equal_matches) == (11, 12)


def test_value_seen_once_in_large_ledger_scores_lower_than_unseen_value(
    spark, tmp_path
):
    typical = make_random_person(random.Random(0))
    seen_once, unseen = (typical | {"label": label} for label in ("Visitor", "Wizard"))
    tables = {
        "ledger": [
            record(i, person)
            for i, person in enumerate([seen_once, *[typical] * 60_000])
        ],
        "signups": [
            make_signup(i, person)
            for i, person in enumerate([typical, seen_once, unseen])
        ],
    }
    scores_df = unusual_signup_scores(spark, write_tables(tmp_path, tables))
    scores = column(scores_df, "score", by="signup_id")
    assert scores[0] < scores[1] == pytest.approx(scores[2] - 1)


def test_injected_anomalies_score_highest_without_triggering_warnings(spark, tmp_path):
    rng = random.Random(0)
    noon = {"registered_at": datetime(2025, 12, 1, 12)}
    anomalies = {
        "mail_domain": lambda person: {
            "email": person["email"].replace("example.edu", "spam.test")
        },
        "first_name_shape": lambda person: {"first_name": "xX_1337_Xx"},
        "hour": lambda person: {"registered_at": datetime(2025, 12, 1, 3)},
    }
    people = [make_random_person(rng) | noon for _ in range(700)]
    for person, make_anomaly in zip(people, anomalies.values()):
        person.update(make_anomaly(person))
    tables = {
        "signups": [make_signup(i, person) for i, person in enumerate(people[:200])],
        "ledger": [record(i, person) for i, person in enumerate(people[200:])],
    }
    scores_df = unusual_signup_scores(spark, write_tables(tmp_path, tables))
    top_rows = scores_df.orderBy("score", ascending=False).take(3)
    assert {row.signup_id: row.top_trait for row in top_rows} == dict(
        enumerate(anomalies)
    )
    assert all(row.admitted and not row.warned for row in top_rows)
