"""Dry-run reports that preview and explain intake outcomes for sign-ups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from rollbook.functions.logs import format_log_entries
from rollbook.operators.intake import (
    select_new_signups,
    select_new_identities,
    filter_matchable_rows,
    add_warning_flags,
    is_tagged,
    latest_signups,
    tag_signups,
    with_mailbox,
)
from rollbook.operators.ordering import with_neighbours
from rollbook.operators.rows import drop_existing_keys, fill_null_strings, union_tables
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, YES, Flag, Policy
from rollbook.schema import IDENTITY_KEY, MAILBOX_KEY, NAME, PERSON_KEY
from rollbook.sources.tables import read_tables
from rollbook.storage.scratch import materialize, stores_result

# The identity keys that an institution might choose between.
CANDIDATE_KEYS = {
    "identity": IDENTITY_KEY,
    "name_email": PERSON_KEY,
    "name": NAME,
    "email": ("email",),
}


def preview_warnings(
    signups: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return the sign-ups that intake would admit, with their warning flags and log text."""
    ledger = fill_null_strings(ledger)
    flagged = add_warning_flags(
        select_new_signups(tag_signups(signups, policy), ledger, policy), ledger, policy
    )
    return flagged.select(
        "signup_id",
        *IDENTITY_KEY,
        "batch_id",
        *(col(code.column).alias(code.lower()) for code in Flag),
        format_log_entries(Flag, policy, flagged.columns).alias("warnings"),
    )


def signup_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new sign-ups and flag those that need review, before anything is written."""
    return preview_warnings(*read_tables(spark, data_dir, "signups", "ledger"))


def classify_signups(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each sign-up as untagged, superseded, known or admitted.

    Tagged sign-ups also get the IDs of the latest sign-up and ledger row with the same identity.
    """
    tagged = tag_signups(signups).select("signup_id", "batch_id", *IDENTITY_KEY)
    latest_signup_ids = (
        tagged.filter(is_tagged())
        .groupBy(*IDENTITY_KEY)
        .agg(F.max("signup_id").alias("kept"))
    )
    latest_ledger_ids = (
        fill_null_strings(ledger)
        .groupBy(*IDENTITY_KEY)
        .agg(F.max("row_id").alias("known"))
    )
    latest_ids = latest_signup_ids.join(latest_ledger_ids, list(IDENTITY_KEY), "left")
    outcome = (
        when(~is_tagged(), "untagged")
        .when(col("signup_id") < col("kept"), "superseded")
        .when(col("known").isNotNull(), "known")
        .otherwise("admitted")
    )
    deduplicated = tagged.dropDuplicates(["signup_id"])
    return salted_lookup_join(
        deduplicated, latest_ids, IDENTITY_KEY, spread_by="signup_id", like=tagged
    ).select(
        "signup_id",
        "batch_id",
        outcome.alias("outcome"),
        when(is_tagged(), col("kept")).alias("kept_signup_id"),
        when(is_tagged(), col("known")).alias("ledger_row_id"),
    )


def signup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intake outcome of every sign-up in `signups`."""
    return classify_signups(*read_tables(spark, data_dir, "signups", "ledger"))


@stores_result
def reconciliation(
    signups: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Count the sign-ups read, dropped and admitted, and the warnings raised, per batch."""
    ledger = fill_null_strings(ledger)
    columns = dict.fromkeys(["signup_id", "batch_id", *IDENTITY_KEY, *policy.identity])
    tagged = tag_signups(signups).filter(is_tagged()).select(*columns)
    deduplicated = materialize(latest_signups(tagged, policy))
    flags = [col(code.column) for code in Flag]

    input_counts = tagged.groupBy("batch_id").agg(
        count_distinct("signup_id").alias("signup_count")
    )
    deduplicated_counts = deduplicated.groupBy("batch_id").agg(count("*").alias("kept"))
    admitted_counts = (
        add_warning_flags(
            drop_existing_keys(deduplicated, ledger, policy.identity), ledger, policy
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("admitted"),
            *(count_if(flag).alias(code.lower()) for code, flag in zip(Flag, flags)),
            count_if(greatest(*flags)).alias("flagged"),
        )
    )
    counts = (
        input_counts.join(deduplicated_counts, "batch_id", "left")
        .join(admitted_counts, "batch_id", "left")
        .na.fill(0)
    )
    return counts.select(
        "batch_id",
        "signup_count",
        (col("signup_count") - col("kept")).alias("superseded"),
        (col("kept") - col("admitted")).alias("known"),
        *admitted_counts.columns[1:],
    )


def intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch totals that account for every tagged sign-up in `signups`."""
    return reconciliation(*read_tables(spark, data_dir, "signups", "ledger"))


def get_match_evidence(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize the ledger matches of each admitted sign-up with a known name or email local part.

    To avoid a many-to-many join, the ledger is pre-aggregated by name, by local part and by both.
    Counts of rows that match on either key are derived by inclusion-exclusion.
    """
    match_stats = struct(
        count("*").alias("rows"),
        count_if(col("has_licenses") == YES).alias("licensed"),
        F.max(struct("row_id", "label")).alias("latest"),
    )
    all_signups = with_mailbox(fill_null_strings(signups))
    matched = select_new_identities(signups, ledger)
    for match_on, keys in {
        "by_name": NAME,
        "by_email": MAILBOX_KEY,
        "by_both": NAME + MAILBOX_KEY,
    }.items():
        summary = (
            filter_matchable_rows(fill_null_strings(ledger), keys)
            .groupBy(*keys)
            .agg(match_stats.alias(match_on))
        )
        matched = salted_lookup_join(
            matched, summary, keys, spread_by="signup_id", like=all_signups
        )

    def get_count(match_on: str, metric: str) -> Column:
        return coalesce(col(match_on)[metric], lit(0))

    licensed_count = get_count("by_name", "licensed") + get_count(
        "by_email", "licensed"
    )
    latest_match = greatest("by_name.latest", "by_email.latest")
    return matched.filter(latest_match.isNotNull()).select(
        "signup_id",
        get_count("by_name", "rows").alias("name_matches"),
        get_count("by_email", "rows").alias("email_matches"),
        get_count("by_both", "rows").alias("both_matches"),
        (licensed_count - get_count("by_both", "licensed")).alias("licensed_matches"),
        latest_match["row_id"].alias("latest_row_id"),
        latest_match["label"].alias("latest_label"),
    )


def known_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger matches that trigger each KNOWN_NAME and KNOWN_EMAIL warning."""
    return get_match_evidence(*read_tables(spark, data_dir, "signups", "ledger"))


@stores_result
def repeated_members(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return admitted sign-ups that share a name or email local part, numbered per group."""

    def build_match_key(match_on: str, keys: tuple[str, ...]) -> Column:
        return struct(lit(match_on).alias("match_on"), array(*keys).alias("shared"))

    group_keys = ["match_on", "shared"]
    match_keys = inline(
        array(build_match_key("name", NAME), build_match_key("email", MAILBOX_KEY))
    )
    candidates = (
        materialize(select_new_identities(signups, ledger))
        .select("signup_id", "email", "email_local", match_keys)
        .filter((col("match_on") == "name") | (col("email_local") != ""))
    )
    groups = candidates.groupBy(*group_keys).agg(
        F.min("signup_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("email").alias("distinct_emails"),
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    members = salted_lookup_join(
        candidates, duplicate_groups, group_keys, "inner", spread_by="signup_id"
    )
    members = materialize(members.drop("shared", "email", "email_local"))
    return with_neighbours(members, ["match_on", "group_id"], ["signup_id"]).select(
        "match_on",
        "signup_id",
        "group_id",
        "group_size",
        col("place").alias("member_no"),
        "distinct_emails",
    )


def repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report REPEATED_NAME and REPEATED_EMAIL groups so their members can be resolved together."""
    return repeated_members(*read_tables(spark, data_dir, "signups", "ledger"))


def find_readmissions(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return admitted sign-ups for people already in the ledger under a different label."""
    was_corrected = col("actions").contains("CHANGE_TO_").alias("corrected")
    ledger_by_person = (
        fill_null_strings(ledger)
        .groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("match_count"),
            F.max(struct("row_id", "label", was_corrected)).alias("latest"),
        )
    )
    admitted = select_new_identities(signups, ledger)
    all_signups = fill_null_strings(signups)
    return salted_lookup_join(
        admitted,
        ledger_by_person,
        PERSON_KEY,
        "inner",
        spread_by="signup_id",
        like=all_signups,
    ).select(
        "signup_id",
        col("label").alias("claimed_label"),
        col("latest.row_id").alias("ledger_row_id"),
        col("latest.label").alias("ledger_label"),
        "match_count",
        col("latest.corrected").alias("was_corrected"),
    )


def readmitted_after_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report people who are readmitted only because the label is part of the identity key."""
    return find_readmissions(*read_tables(spark, data_dir, "signups", "ledger"))


def compare_candidate_keys(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the superseded, known and admitted sign-ups under each of `CANDIDATE_KEYS`."""
    signup_keys = (
        tag_signups(signups)
        .filter(is_tagged())
        .select("signup_id", *IDENTITY_KEY)
        .distinct()
    )
    combined = union_tables(signup_keys, ledger.select("row_id", *IDENTITY_KEY))
    # Spark's grouping ID has a bit set for each column excluded from the grouping set.
    grouping_ids = {
        key_name: int(
            "".join("0" if column in keys else "1" for column in IDENTITY_KEY), 2
        )
        for key_name, keys in CANDIDATE_KEYS.items()
    }
    groups = combined.groupingSets(
        [list(keys) for keys in CANDIDATE_KEYS.values()], *IDENTITY_KEY
    ).agg(
        grouping_id().alias("grouping"),
        count("signup_id").alias("signups"),
        (count("row_id") > 0).alias("known"),
    )

    def summarize_key(key_name: str) -> Column:
        in_grouping_set = col("grouping") == grouping_ids[key_name]
        is_known = col("known")
        group_size = when(in_grouping_set, col("signups"))
        return struct(
            lit(key_name).alias("key_name"),
            coalesce(F.sum(group_size - 1), lit(0)).alias("superseded"),
            count_if(in_grouping_set & is_known).alias("known"),
            count_if(in_grouping_set & ~is_known).alias("admitted"),
            coalesce(F.max(group_size), lit(0)).alias("largest_group"),
        )

    signup_groups = groups.filter(col("signups") > 0)
    return signup_groups.select(
        array(*map(summarize_key, CANDIDATE_KEYS)).alias("keys")
    ).select(inline("keys"))


def identity_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how changing `Policy.identity` would affect this intake."""
    return compare_candidate_keys(*read_tables(spark, data_dir, "signups", "ledger"))
