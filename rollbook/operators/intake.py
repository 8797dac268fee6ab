"""Intake: select the sign-ups to append to the ledger and flag those that need review.

Sign-ups are ordered by `signup_id`, which may be of any sortable type. Unless noted otherwise,
the operators expect missing strings as '' rather than null (see `fill_null_strings`).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    grouping,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    unix_date,
)

from rollbook.errors import UntaggedFeed
from rollbook.functions.logs import format_log_entries
from rollbook.functions.text import file_tag, is_alumni_address, mailbox_name
from rollbook.operators.history import prefilter_history
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.rows import (
    drop_existing_keys,
    fill_null_strings,
    max_or_zero,
    keep_first,
    keep_last,
    find_new_keys,
    widen_schema,
)
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, Flag, Policy
from rollbook.schema import DELIVERY_COLUMNS, IDENTITY_KEY, MAILBOX_KEY, NAME
from rollbook.storage.scratch import materialize

# New records are appended in this order.
APPEND_ORDER = ("last_name", "first_name", "email")

# Each entry is (match keys, flag for a duplicate within the batch, flag for a match in the ledger).
_COMPARISONS = (
    (NAME, Flag.REPEATED_NAME, Flag.KNOWN_NAME),
    (MAILBOX_KEY, Flag.REPEATED_EMAIL, Flag.KNOWN_EMAIL),
)
_BY_NAME = "by_name"
_POSITION = "_place"


def is_tagged() -> Column:
    return col("batch_id") != ""


def with_tag(
    df: DataFrame, file_name: Column, order_by: str, policy: Policy
) -> DataFrame:
    """Add `batch_id`, the tag parsed from each row's file name, or '' if there is none.

    Raises:
        UntaggedFeed: If the first file has no tag under the legacy rules, which apply that
            file's tag to every row.
    """
    if not policy.legacy:
        return df.withColumn("batch_id", file_tag(file_name))
    first_tag = df.select(file_tag(min_by(file_name, order_by))).first()[0]
    if first_tag == "":
        raise UntaggedFeed("the first file's name has no tag between '_' and '.'")
    return df.withColumn("batch_id", lit(first_tag or ""))


def tag_signups(signups: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Fill null strings and add the source file's tag as `batch_id`."""
    return with_tag(fill_null_strings(signups), col("file_name"), "signup_id", policy)


def untagged_signups(tagged: DataFrame) -> DataFrame:
    """Return untagged sign-ups, rejected because they would look already assessed in the ledger."""
    return (
        tagged.filter(~is_tagged())
        .drop("batch_id")
        .withColumn("reason", lit("untagged"))
    )


def latest_signups(tagged: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Return the latest tagged sign-up for each identity."""
    return keep_last(_candidates(tagged), policy.identity, "signup_id")


def select_new_signups(
    tagged: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Deduplicate the sign-ups and drop those already in the ledger."""
    if policy.legacy:
        return _admit_distinct_rows(tagged, ledger)
    return drop_existing_keys(latest_signups(tagged, policy), ledger, policy.identity)


def select_new_identities(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return only the `signup_id`, identity and mailbox of new sign-ups.

    Selects the same rows as `select_new_signups` under the default policy. Accepts both tables as
    stored, and shuffles no other columns.
    """
    tagged = tag_signups(signups).filter(is_tagged())
    return with_mailbox(find_new_keys(tagged, ledger, IDENTITY_KEY, "signup_id"))


def with_mailbox(signups: DataFrame) -> DataFrame:
    return signups.withColumn("email_local", mailbox_name("email"))


def relevant_history(
    ledger: DataFrame, signups: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Prefilter the ledger for matching against `signups` on identity, name and mailbox."""
    return prefilter_history(
        ledger, with_mailbox(signups), [policy.identity, NAME, MAILBOX_KEY]
    )


def filter_matchable_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows that can match on `keys`. Empty names match each other; empty mailboxes never do."""
    return df.filter(col("email_local") != "") if "email_local" in keys else df


def add_warning_flags(
    admitted: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Add `email_local` and one boolean column per `Flag`. No rows are added or dropped."""
    return _flag_materialized(materialize(with_mailbox(admitted)), ledger, policy)


def intake(
    tagged: DataFrame, ledger: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Return the rows that a single intake run appends to the ledger."""
    processed = lit(None if policy.legacy else run_date).cast("date")
    history = relevant_history(ledger, tagged, policy)
    admitted = select_new_signups(tagged, ledger if policy.legacy else history, policy)
    return _to_ledger_rows(
        admitted.withColumn("processed", processed), history, ledger, policy
    )


def intake_by_day(
    tagged: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return the rows that one intake run per `received_at` date would append under current rules.

    Intake is append-only, so the days need not run sequentially: each identity is added on the first
    day it appears, using that day's latest sign-up. The ledger is read once for all days.
    """
    candidates = _candidates(tagged.withColumn("processed", to_date("received_at")))
    precedence = struct(-unix_date("processed"), "signup_id")
    history = relevant_history(ledger, tagged, policy)
    admitted = drop_existing_keys(
        keep_last(candidates, policy.identity, precedence), history, policy.identity
    )
    return _to_ledger_rows(admitted, history, ledger, policy, day=["processed"])


def _to_ledger_rows(
    admitted: DataFrame,
    history: DataFrame,
    ledger: DataFrame,
    policy: Policy,
    day: Sequence[str] = (),
) -> DataFrame:
    """Convert admitted sign-ups to ledger rows, with warnings and a `row_id` above the current max.

    Row numbering runs first so that the comparisons can reuse the copy it materializes.
    """
    numbered = with_global_row_number(
        with_mailbox(admitted), ["processed", *APPEND_ORDER, "signup_id"], _POSITION
    )
    flagged = _flag_materialized(numbered, history, policy, day)
    ledger_columns = {
        "warnings": format_log_entries(Flag, policy, flagged.columns),
        "row_id": max_or_zero(ledger, "row_id") + col(_POSITION),
    }
    temp_columns = ("signup_id", _POSITION, *(code.column for code in Flag))
    return flagged.withColumns(ledger_columns).drop("number", *temp_columns)


def _flag_materialized(
    materialized: DataFrame, ledger: DataFrame, policy: Policy, day: Sequence[str] = ()
) -> DataFrame:
    """Implement `add_warning_flags` for rows that have `email_local` and are cheap to rescan.

    If `day` names a column, each date is treated as a separate intake run: duplicates are detected
    within a day, and sign-ups from earlier days count as known.
    """
    matches = materialize(_matched_keys(materialized, ledger, day), split_by=_BY_NAME)
    flagged = materialized
    for keys, repeated, known in _COMPARISONS:
        flag_columns = (col("count") > 1).alias(repeated.column), col("known").alias(
            known.column
        )
        # The counts include the empty mailbox, which never matches but may be a hot key.
        key_counts = matches.filter(col(_BY_NAME) == (keys == NAME))
        matched = filter_matchable_rows(key_counts, keys).select(
            *keys, *day, *flag_columns
        )
        flagged = salted_lookup_join(
            flagged,
            matched,
            [*keys, *day],
            spread_by="signup_id",
            like=materialized,
            counts=key_counts,
        )
    flagged = flagged.withColumn(
        Flag.ALUMNI_EMAIL.column, is_alumni_address("email", policy)
    )
    return flagged.na.fill(False, [code.column for code in Flag])


def _candidates(tagged: DataFrame) -> DataFrame:
    """Keep tagged sign-ups and drop the file metadata columns."""
    return tagged.filter(is_tagged()).drop("file_name", "received_at")


def _admit_distinct_rows(tagged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep the first of any exact duplicates, then drop rows the ledger has under the same tag."""
    data_columns = [name for name in tagged.columns if name not in DELIVERY_COLUMNS]
    # Compare as structs for null-safe equality.
    row_struct = struct(*data_columns).alias("_row")
    deduplicated = keep_first(
        tagged.select(row_struct, "signup_id"), ["_row"], "signup_id"
    )
    unassessed = widen_schema(ledger.filter(is_tagged()), tagged).select(row_struct)
    return drop_existing_keys(deduplicated, unassessed, ["_row"]).select(
        "signup_id", "_row.*"
    )


def _matched_keys(
    admitted: DataFrame, ledger: DataFrame, day: Sequence[str]
) -> DataFrame:
    """Return the admitted sign-ups' names and mailboxes that are duplicated, `known`, or both.

    `count` is the number of admitted sign-ups with the key. One scan of each table covers both key
    types, and `_BY_NAME` distinguishes them.
    """
    keys = [*NAME, *MAILBOX_KEY]
    signup_keys = admitted.select(*keys, *day, lit(True).alias("new"))
    counts = (
        signup_keys.unionByName(ledger.select(*keys), allowMissingColumns=True)
        .groupingSets([[*NAME, *day], [*MAILBOX_KEY, *day]], *keys, *day)
        .agg(
            count("new").alias("signups"),
            bool_or(isnull("new")).alias("known"),
            (grouping("email_local") == 1).alias(_BY_NAME),
        )
    )
    if day:
        # A key's null-dated ledger row, if any, sorts first, followed by one row per day it appears.
        window = Window.partitionBy(*keys).orderBy(*day)
        counts = counts.withColumn("known", row_number().over(window) > 1)
    signup_count = col("signups")
    matched = counts.filter((signup_count > 1) | ((signup_count == 1) & col("known")))
    return matched.select(*keys, *day, signup_count.alias("count"), "known", _BY_NAME)
