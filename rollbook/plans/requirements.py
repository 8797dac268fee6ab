"""Input validation for the daily stages. Jobs run these checks before writing any output."""

from pyspark.sql import DataFrame

from rollbook.errors import InvalidInput
from rollbook.policy import Policy
from rollbook.schema import (
    IDENTITY_KEY,
    LEDGER_COLUMNS,
    LOOKUP_COLUMNS,
    LOOKUPS_SCHEMA,
    PERSON_KEY,
    require_columns,
)


def check_signups(signups: DataFrame, policy: Policy) -> None:
    require_columns(
        signups, ["signup_id", "file_name", *IDENTITY_KEY, *policy.identity], "sign-ups"
    )


def check_ledger_for_intake(ledger: DataFrame, policy: Policy) -> None:
    required_columns = [
        "row_id",
        *IDENTITY_KEY,
        *policy.identity,
        "batch_id",
        "email_local",
    ]
    require_columns(ledger, required_columns, "the ledger")


def check_lookups(lookups: DataFrame, ledger: DataFrame) -> None:
    require_columns(lookups, LOOKUPS_SCHEMA.names, "lookups")
    require_columns(
        ledger, ["row_id", "batch_id", *PERSON_KEY, *LOOKUP_COLUMNS], "the ledger"
    )


def check_edits(edits: DataFrame, ledger: DataFrame) -> None:
    require_columns(edits, ["edit_id", "row_id", "removed", *LOOKUP_COLUMNS], "edits")
    require_columns(ledger, ["row_id", *LOOKUP_COLUMNS], "the ledger")


def check_ledger_for_assessment(ledger: DataFrame, policy: Policy) -> None:
    optional_columns = {"warnings", "email_local"}
    if policy.legacy:
        optional_columns |= {"has_duplicate", "number", "processed"}
    require_columns(
        ledger,
        (name for name in LEDGER_COLUMNS if name not in optional_columns),
        "the ledger",
    )


def check_cycle(lookups: DataFrame, ledger: DataFrame, policy: Policy) -> None:
    check_ledger_for_intake(ledger, policy)
    check_lookups(lookups, ledger)
    check_ledger_for_assessment(ledger, policy)


def check_policy_for_days(policy: Policy) -> None:
    if policy.legacy:
        raise InvalidInput(
            "the legacy rules do not date records, so they cannot work day by day"
        )
