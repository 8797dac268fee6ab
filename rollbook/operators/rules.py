"""Assessment: follow-ups, label corrections, account and license actions, and record numbers.

Every rule depends only on its own row, so the rules run as projections. Only numbering requires a
shuffle. The operators expect blank strings to be '' (see `fill_null_strings`).
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    when,
)

from rollbook.functions.cells import is_above_one, is_at_most_zero, is_integer, iso_date
from rollbook.functions.logs import format_log_entries, true_condition_names
from rollbook.functions.text import render
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.rows import max_or_zero
from rollbook.policy import (
    CURRENT,
    GRADUATED,
    NO,
    YEAR_NOT_APPLICABLE,
    YEAR_UNKNOWN,
    YES,
    Action,
    Draft,
    Keyword,
    Label,
    Policy,
)

# Intermediate columns that `apply_rules` adds, along with one boolean column per `Action`.
ELIGIBLE = "_eligible"
OLD_LABEL = "_old_label"
DRAFT = "_draft"
NEW_ACTIONS = "_new_actions"
WORKING_COLUMNS = (
    ELIGIBLE,
    OLD_LABEL,
    DRAFT,
    NEW_ACTIONS,
    *(action.column for action in Action),
)

# Sort order for assigning record numbers. Records without a date sort last.
NUMBERING_ORDER = ("processed", "actions", "last_name", "first_name", "email", "row_id")

_RELABEL_ACTIONS = {
    Label.ALUMNI: Action.CHANGE_TO_ALUMNI,
    Label.STAFF: Action.CHANGE_TO_STAFF,
    Label.FACULTY: Action.CHANGE_TO_FACULTY,
    Label.STUDENT: Action.CHANGE_TO_STUDENT,
}

# In priority order: a row gets only the draft for its first matching action.
_DRAFTS_BY_ACTION = {
    Action.PICK_ACCOUNT: Draft.WHICH_ACCOUNT,
    Action.CREATE_ACCOUNT: Draft.READY,
    Action.SEND_FOLLOWUP: Draft.REMINDER,
}


def is_new() -> Column:
    """Return whether a record is pending assessment. Also works as a filter when blanks are null."""
    return col("batch_id") != ""


def is_settled() -> Column:
    """Return the null-safe negation of `is_new`. Both predicates are pushed down to the file scan."""
    return isnull("batch_id") | (col("batch_id") == "")


def is_due(run_date: date) -> Column:
    """Return whether the follow-up is due by `run_date`. Unparseable dates are never due."""
    return coalesce(iso_date("followup_due") <= lit(run_date), lit(False))


def corrected_label(label: Column, policy: Policy = CURRENT) -> Column:
    """Return the first label that matches the lookups and differs from `label`, or else `label`.

    Because the new label must differ, a matching label can be replaced by a later one that also matches.
    """

    def notes_contain(keyword: Keyword) -> Column:
        return reduce(
            or_, map(col("notes").contains, policy.spellings(keyword)), lit(False)
        )

    year = col("grad_year")
    has_year = is_integer(year)
    no_year = year == YEAR_NOT_APPLICABLE
    conditions = {
        Label.ALUMNI: year == GRADUATED,
        Label.STAFF: no_year & notes_contain(Keyword.STAFF),
        Label.FACULTY: (has_year | no_year)
        & (notes_contain(Keyword.PHD) | notes_contain(Keyword.FACULTY)),
        Label.STUDENT: (has_year | (year == YEAR_UNKNOWN))
        & ~notes_contain(Keyword.PHD),
    }
    candidates = zip(map(policy.label, conditions), conditions.values())
    return coalesce(
        *(when(cond & (label != target), target) for target, cond in candidates), label
    )


def apply_rules(
    ledger: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Update `label`, `followup_due`, `email_text` and `actions`, and add the `WORKING_COLUMNS`.

    The follow-up rule applies to every row. All other rules apply only to new rows with no
    follow-up still pending after that. The `WORKING_COLUMNS` hold the row's eligibility for those
    rules, its previous label, this run's draft and log text, and a flag for each action.
    """
    due = col(Action.SEND_FOLLOWUP.column)
    eligible = col(ELIGIBLE)
    label = col("label")
    old_label = col(OLD_LABEL)
    followup = col("followup_due")
    relabelled = (
        ledger.withColumns(
            {Action.SEND_FOLLOWUP.column: is_due(run_date), OLD_LABEL: label}
        )
        .withColumn(ELIGIBLE, is_new() & (due | (followup == "")))
        .withColumn(
            "label", when(eligible, corrected_label(label, policy)).otherwise(label)
        )
    )

    changed = label != old_label
    is_alumni = label == policy.label(Label.ALUMNI)
    entitled = eligible & ~is_alumni
    account_rules = _legacy_account_rules() if policy.legacy else _account_rules()
    conditions = {
        **{
            action: changed & (label == policy.label(target))
            for target, action in _RELABEL_ACTIONS.items()
        },
        Action.UNASSIGN_LICENSES: eligible & is_alumni & (col("has_licenses") == YES),
        **{action: entitled & cond for action, cond in account_rules.items()},
    }
    flagged = relabelled.withColumns(
        {action.column: cond for action, cond in conditions.items()}
    )
    return _apply_decisions(flagged, run_date, policy)


def action_codes() -> Column:
    """Return the action codes that `apply_rules` assigned to a row, in log order."""
    return true_condition_names({action: col(action.column) for action in Action})


def raise_followups(
    ledger: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Apply only the follow-up rule. New rows remain pending assessment."""
    settled = ledger.withColumns({"_batch_id": col("batch_id"), "batch_id": lit("")})
    updated = apply_rules(settled, run_date, policy)
    return updated.withColumn("batch_id", col("_batch_id")).drop(
        "_batch_id", *WORKING_COLUMNS
    )


def assign_numbers(ledger: DataFrame, rest: DataFrame | None = None) -> DataFrame:
    """Number the unnumbered rows, continuing from the current maximum. Other rows are not shuffled.

    If `ledger` is a subset, pass the remaining rows as `rest` so their numbers are not reused.
    """
    number = col("number")
    used_numbers = (
        ledger if rest is None else ledger.select(number).union(rest.select(number))
    )
    order_by = [asc_nulls_last(name) for name in NUMBERING_ORDER]
    ranked = with_global_row_number(ledger.filter(number.isNull()), order_by, "number")
    numbered = ranked.withColumn("number", max_or_zero(used_numbers, "number") + number)
    return ledger.filter(number.isNotNull()).unionByName(numbered)


def assess(
    ledger: DataFrame,
    run_date: date,
    policy: Policy = CURRENT,
    *,
    rest: DataFrame | None = None
) -> DataFrame:
    """Apply the rules, mark all rows as settled and, unless the policy is legacy, assign numbers.

    Records that no rule can change may be omitted from `ledger` and passed as `rest`.
    """
    assessed = apply_rules(ledger, run_date, policy).drop(*WORKING_COLUMNS)
    settled = assessed.withColumn("batch_id", lit(""))
    return settled if policy.legacy else assign_numbers(settled, rest)


def sort_for_sheet(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Sort an assessed ledger by number, or by action text under the legacy rules."""
    return ledger.orderBy("actions" if policy.legacy else "number", "row_id")


def _account_rules() -> dict[Action, Column]:
    """Return the account and license action conditions for patrons entitled to the product."""
    no_duplicate = col("has_duplicate") == NO
    has_duplicate = col("has_duplicate") == YES
    no_account = col("in_backend") == NO
    unlicensed = col("has_licenses") == NO
    return {
        Action.CREATE_ACCOUNT: no_duplicate & no_account,
        Action.PICK_ACCOUNT: has_duplicate,
        Action.ASSIGN_LICENSES: no_duplicate & ~no_account & unlicensed,
        Action.ASSIGN_IF_KEPT: has_duplicate & unlicensed,
    }


def _legacy_account_rules() -> dict[Action, Column]:
    """Return the account rules for ledgers that count accounts in `in_backend` and lack `has_duplicate`."""
    account_count = col("in_backend")
    no_account = (account_count == NO) | is_at_most_zero(account_count)
    return {
        Action.CREATE_ACCOUNT: no_account,
        Action.PICK_ACCOUNT: is_above_one(account_count),
        Action.ASSIGN_LICENSES: ~no_account & (col("has_licenses") == NO),
        Action.ASSIGN_IF_KEPT: lit(False),
    }


def _apply_decisions(flagged: DataFrame, run_date: date, policy: Policy) -> DataFrame:
    """Update each row's follow-up date, email draft and action log from its action flags."""
    columns = flagged.columns
    deadline = (run_date + timedelta(days=policy.followup_days)).isoformat()
    followup = (
        when(col(Action.PICK_ACCOUNT.column), deadline)
        .when(col(Action.SEND_FOLLOWUP.column), "")
        .otherwise(col("followup_due"))
    )
    draft = coalesce(
        *(when(col(action.column), code) for action, code in _DRAFTS_BY_ACTION.items())
    )
    email_texts = [
        when(col(DRAFT) == code, render(policy.template(code), columns))
        for code in Draft
    ]
    return (
        flagged.withColumns({"followup_due": followup, DRAFT: draft})
        .withColumn(NEW_ACTIONS, format_log_entries(Action, policy, columns))
        .withColumn("actions", concat("actions", NEW_ACTIONS))
        .withColumn("email_text", coalesce(*email_texts, "email_text"))
    )
