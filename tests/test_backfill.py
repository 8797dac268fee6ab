"""Check that each backfill day receives only the history it needs. All people are fictional."""

from rollbook.operators.intake import intake
from rollbook.plans import backfill
from rollbook.sources.ledger import Ledger
from tests.support import column, make_df, make_person, make_signup, create_ledger


def test_history_is_pruned_to_closed_records_with_matching_keys(
    spark, tmp_path, monkeypatch
):
    ada = make_person("Ada", "Byrne", "ab@x")
    bo = make_person("Bo", "Chen", "bc@x")
    people_by_day = {
        1: [ada, bo, *(make_person("Cy", f"Diaz {i}", f"cd{i}@x") for i in range(200))],
        2: [make_person("Eve", "Fox", "bc@y")],
        3: [ada | {"label": "Staff"}, bo | {"email": "chen@x"}],
    }
    signups = [
        make_signup(1_000 * d + i, person, d)
        for d in people_by_day
        for i, person in enumerate(people_by_day[d])
    ]
    relabel_lookup = ada | {"lookup_id": 1, "grad_year": "N/A", "notes": "Staff"}
    ledger_path = create_ledger(spark, tmp_path, [])
    history_counts = []

    def spy_on_intake(tagged_df, history_df, *args):
        history_counts.append(history_df.count())
        return intake(tagged_df, history_df, *args)

    monkeypatch.setattr(backfill, "intake", spy_on_intake)
    inputs = make_df(spark, "signups", signups), make_df(
        spark, "lookups", [relabel_lookup]
    )
    backfill.run_backfill(*inputs, ledger_path)

    warnings = column(
        Ledger(spark, ledger_path).read().filter("row_id > 202"), "warnings", by="email"
    )
    warning_codes = {
        email: warning.partition("(")[0] for email, warning in warnings.items()
    }
    assert warning_codes == {"bc@y": "KNOWN_EMAIL", "chen@x": "KNOWN_NAME"}
    assert len(history_counts) == 3 and max(history_counts) < 10
