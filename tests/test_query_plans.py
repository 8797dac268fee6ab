"""Physical plan checks for performance issues that correctness tests on small tables would miss."""

import re

import pytest

from rollbook.models.unusual import unusual_signup_scores
from rollbook.operators.intake import select_new_identities
from rollbook.operators.rows import drop_existing_keys
from rollbook.plans.dispatch import tasks
from rollbook.reports.assessment import (
    assess_policy_comparison,
    followup_calendar,
    label_corrections,
    license_balance,
    other_accounts,
    reassess_history,
    relabel_until_stable,
    rule_decisions,
)
from rollbook.schema import IDENTITY_KEY
from rollbook.sources.tables import read_tables
from tests.support import RUN_DATE, settings

# The JVM skips JIT compilation for larger methods and interprets them, which is many times slower.
MAX_COMPILED_BYTES = 8_000


@pytest.fixture
def folder(built_tables):
    return str(built_tables / "awkward")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    """Return the operator names in a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "query", [rule_decisions, reassess_history, relabel_until_stable]
)
def test_rules_use_single_scan_without_shuffle_or_python_udfs(
    spark, folder, plan, query
):
    operators = parse_plan_operators(plan(query(spark, folder)))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


def test_new_row_filter_is_pushed_down(spark, folder, plan):
    plan_text = plan(label_corrections(spark, folder))
    assert "Not(EqualTo(batch_id,))" in re.search("PushedFilters: (.*)", plan_text)[1]


def test_select_new_identities_shuffles_only_preaggregated_keys(
    spark, folder, plan, as_if_large
):
    plan_text = plan(
        select_new_identities(*read_tables(spark, folder, "signups", "ledger"))
    )
    assert f"ReadSchema: struct<{':string,'.join(IDENTITY_KEY)}:string>" in plan_text
    operators = parse_plan_operators(plan_text)
    shuffle_inputs = [
        operators[i - 1] for i, op in enumerate(operators) if op == "Exchange"
    ]
    assert shuffle_inputs == ["HashAggregate"]


def test_existing_keys_are_dropped_after_aggregation(spark, folder, plan):
    signups, ledger = read_tables(spark, folder, "signups", "ledger")
    operators = parse_plan_operators(
        plan(
            drop_existing_keys(
                signups.groupBy(*IDENTITY_KEY).count(), ledger, IDENTITY_KEY
            )
        )
    )
    assert "HashAggregate" not in operators[operators.index("BroadcastHashJoin") :]


def worklist_tasks(spark, folder):
    return tasks(*read_tables(spark, folder, "reviewed", "message_templates"), RUN_DATE)


@pytest.mark.parametrize(
    "query",
    [
        assess_policy_comparison,
        followup_calendar,
        label_corrections,
        license_balance,
        other_accounts,
        reassess_history,
        unusual_signup_scores,
        worklist_tasks,
    ],
)
def test_codegen_methods_fit_jit_size_limit(spark, folder, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, folder).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(
        0 < int(size) <= MAX_COMPILED_BYTES for size in method_sizes
    )
