"""Dry-run reports that assess a reviewed ledger without persisting the results."""

from dataclasses import replace
from datetime import date
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    when,
)

from rollbook.functions.cells import iso_date
from rollbook.functions.logs import logged_codes
from rollbook.functions.text import is_alumni_address
from rollbook.operators.rows import fill_null_strings, filter_without_pushdown
from rollbook.operators.rules import (
    DRAFT,
    ELIGIBLE,
    NEW_ACTIONS,
    OLD_LABEL,
    action_codes,
    apply_rules,
    corrected_label,
    is_new,
    is_settled,
)
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import (
    CURRENT,
    DEFAULT_RUN_DATE,
    LENIENT_POLICY,
    YES,
    Action,
    Label,
    Policy,
    Profile,
)
from rollbook.schema import ASSESS_COLUMNS, NAME, PERSON_KEY
from rollbook.sources.tables import read_table


def get_rule_decisions(
    reviewed_df: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Return the assessment status and rule results for every record."""
    status = (
        when(col(ELIGIBLE), "assessed")
        .when(is_new(), "followup_pending")
        .otherwise("settled")
    )
    return apply_rules(fill_null_strings(reviewed_df), run_date, policy).select(
        "row_id",
        status.alias("reach"),
        col(OLD_LABEL).alias("old_label"),
        col("label").alias("new_label"),
        action_codes().alias("codes"),
        col(DRAFT).alias("draft_code"),
    )


def rule_decisions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Dry-run the assessment of `reviewed` and return the decisions for each record."""
    return get_rule_decisions(read_table(spark, data_dir, "reviewed"), run_date)


def count_upcoming_followups(
    reviewed_df: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Count newly scheduled and carried-over follow-ups by due date after the assessment."""
    is_newly_scheduled = col(Action.PICK_ACCOUNT.column)
    assessed_df = apply_rules(fill_null_strings(reviewed_df), run_date, policy)
    with_due_date_df = assessed_df.withColumn("due_date", iso_date("followup_due"))
    daily_counts_df = (
        filter_without_pushdown(with_due_date_df, isnotnull("due_date"))
        .groupBy("due_date")
        .agg(
            count_if(is_newly_scheduled).alias("scheduled_now"),
            count_if(~is_newly_scheduled).alias("carried_over"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    running_total = F.sum(col("scheduled_now") + col("carried_over")).over(
        Window.orderBy("due_date")
    )
    return daily_counts_df.withColumn("cumulative", running_total)


def followup_calendar(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the follow-up counts by due date after assessing `reviewed`."""
    return count_upcoming_followups(read_table(spark, data_dir, "reviewed"), run_date)


def count_label_transitions(reviewed_df: DataFrame, run_date: date) -> DataFrame:
    """Count assessed records by original and corrected label."""
    transitions_df = (
        apply_rules(fill_null_strings(reviewed_df.filter(is_new())), run_date)
        .filter(col(ELIGIBLE))
        .groupBy(col(OLD_LABEL).alias("old_label"), col("label").alias("new_label"))
        .agg(count("*").alias("row_count"))
    )
    # Each window partition has at most one row per corrected label.
    old_label_total = F.sum("row_count").over(Window.partitionBy("old_label"))
    return transitions_df.withColumn("share", col("row_count") / old_label_total)


def label_corrections(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the accuracy of the self-reported patron labels in `reviewed`."""
    return count_label_transitions(read_table(spark, data_dir, "reviewed"), run_date)


def project_license_usage(
    reviewed_df: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Count licenses before and after the recommended actions, by corrected label and in total.

    The high projection also includes accounts pending creation or selection.
    """
    count_conditions = {
        "row_count": lit(True),
        "held": col("has_licenses") == YES,
        "to_unassign": col(Action.UNASSIGN_LICENSES.column),
        "to_assign": col(Action.ASSIGN_LICENSES.column),
        "to_assign_if_kept": col(Action.ASSIGN_IF_KEPT.column),
        "to_create": col(Action.CREATE_ACCOUNT.column),
    }
    by_label_df = (
        apply_rules(fill_null_strings(reviewed_df), run_date, policy)
        .groupBy("label")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    sums = (coalesce(F.sum(name), lit(0)) for name in count_conditions)
    total_df = by_label_df.select(lit(True), lit(""), *sums)
    low = col("held") - col("to_unassign") + col("to_assign")
    high = low + col("to_assign_if_kept") + col("to_create")
    report_df = by_label_df.select(lit(False).alias("is_total"), "*").union(total_df)
    return report_df.withColumns({"projected_low": low, "projected_high": high})


def license_balance(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the projected license usage for `reviewed` after its recommended actions."""
    return project_license_usage(read_table(spark, data_dir, "reviewed"), run_date)


def find_alternate_addresses(
    reviewed_df: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Find other email addresses under the same name for each patron asked to pick an account.

    `other_addresses` is their count. `other_email` and `other_row_id` identify the most recently
    registered one; both are null if the ledger has no other address.
    """
    ledger_df = fill_null_strings(reviewed_df)
    pick_account_df = filter_without_pushdown(
        apply_rules(ledger_df, run_date, policy), col(Action.PICK_ACCOUNT.column)
    )
    has_address = col("email") != ""
    addresses_df = (
        ledger_df.filter(has_address & (concat(*NAME) != ""))
        .groupBy(*PERSON_KEY)
        .agg(F.max("row_id").alias("row_id"))
    )
    # The latest two addresses per name suffice, since at most one is the patron's own. Spark
    # applies this limit in every task before the shuffle, which avoids skew on common names.
    recency = row_number().over(Window.partitionBy(*NAME).orderBy(desc("row_id")))
    latest_two_df = addresses_df.withColumn("recency", recency).filter(
        col("recency") <= 2
    )
    address = struct("row_id", "email")
    name_lookup_df = (
        latest_two_df.groupBy(*NAME)
        .agg(F.max(address).alias("last"), F.min(address).alias("before"))
        .join(addresses_df.groupBy(*NAME).count(), list(NAME))
    )

    def null_if_same_email(column_name: str) -> Column:
        return when(col(column_name)["email"] != col("email"), col(column_name))

    alternate = coalesce(null_if_same_email("last"), null_if_same_email("before"))
    patrons_df = pick_account_df.select("row_id", *PERSON_KEY)
    return salted_lookup_join(
        patrons_df, name_lookup_df, NAME, spread_by="row_id", like=ledger_df
    ).select(
        "row_id",
        "email",
        coalesce(col("count") - has_address.cast("int"), lit(0)).alias(
            "other_addresses"
        ),
        alternate["email"].alias("other_email"),
        alternate["row_id"].alias("other_row_id"),
    )


def other_accounts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the alternate address to include in each WHICH_ACCOUNT draft for `reviewed`."""
    return find_alternate_addresses(read_table(spark, data_dir, "reviewed"), run_date)


def find_missed_actions(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Reassess settled records as if they were new and return actions missing from their logs."""
    reopened_df = fill_null_strings(ledger.filter(is_settled())).withColumns(
        {"batch_id": lit("reopened"), "followup_due": lit(""), "_log": col("actions")}
    )
    # With no follow-up pending, the run date has no effect on the codes.
    assessed_df = apply_rules(reopened_df, DEFAULT_RUN_DATE, policy)
    comparison_df = assessed_df.select(
        "row_id",
        col(OLD_LABEL).alias("label"),
        col("label").alias("new_label"),
        array_except(action_codes(), logged_codes("_log")).alias("missed_codes"),
    )
    return filter_without_pushdown(comparison_df, size("missed_codes") > 0)


def reassess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled records in `reviewed` that were assessed too early or under other rules."""
    return find_missed_actions(read_table(spark, data_dir, "reviewed"))


def compare_with_legacy_rules(
    reviewed_df: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Count records by the pair of action strings produced by the current and legacy rules."""
    modified_columns = ("label", *ASSESS_COLUMNS)
    original_df = fill_null_strings(reviewed_df).withColumn(
        "_stored", struct(*modified_columns)
    )
    current_df = apply_rules(
        original_df, run_date, replace(policy, profile=Profile.CURRENT)
    )
    restored_df = current_df.withColumns(
        {
            "current_actions": col(NEW_ACTIONS),
            **{c: col("_stored")[c] for c in modified_columns},
        }
    )
    return (
        apply_rules(restored_df, run_date, replace(policy, profile=Profile.LEGACY))
        .groupBy("current_actions", col(NEW_ACTIONS).alias("legacy_actions"))
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .withColumn("agree", col("current_actions") == col("legacy_actions"))
    )


def assess_policy_comparison(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the actions that the current and legacy rules produce for `reviewed`."""
    return compare_with_legacy_rules(read_table(spark, data_dir, "reviewed"), run_date)


def compare_policies(
    reviewed_df: DataFrame, run_date: date, proposed: Policy, current: Policy = CURRENT
) -> DataFrame:
    """Return records whose alumni email flag, label or new actions differ between the policies."""
    modified_columns = ("label", *ASSESS_COLUMNS)
    df = fill_null_strings(reviewed_df).withColumn("_stored", struct(*modified_columns))
    policies = {"current": current, "proposed": proposed}
    for variant, policy in policies.items():
        alumni_flag = is_alumni_address("email", policy).alias("alumni_email")
        result = struct(alumni_flag, "label", col(NEW_ACTIONS).alias("actions"))
        original_values = {c: col("_stored")[c] for c in modified_columns}
        df = apply_rules(df, run_date, policy).withColumns(
            {f"_{variant}": result, **original_values}
        )
    pairs = product(("alumni_email", "label", "actions"), policies)
    return filter_without_pushdown(df, col("_current") != col("_proposed")).select(
        "row_id",
        *(
            col(f"_{variant}")[name].alias(f"{variant}_{name}")
            for name, variant in pairs
        ),
    )


def policy_change_preview(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    proposed: Policy = LENIENT_POLICY,
) -> DataFrame:
    """Preview how the proposed email pattern, labels and keywords would affect `reviewed`."""
    return compare_policies(read_table(spark, data_dir, "reviewed"), run_date, proposed)


def trace_label_corrections(ledger: DataFrame) -> DataFrame:
    """Apply label correction repeatedly and return each mislabelled record's label sequence.

    A correction only produces known labels, so `len(Label) + 1` iterations always reach a fixed
    point or a cycle. The iterations are unrolled into projections and require no shuffle.
    """
    step_columns = ["label", *(f"_step_{i}" for i in range(len(Label) + 1))]
    label = col("label")
    trace_df = fill_null_strings(ledger).filter(corrected_label(label) != label)
    for prev_column, next_column in pairwise(step_columns):
        trace_df = trace_df.withColumn(next_column, corrected_label(col(prev_column)))
    return trace_df.select(
        "row_id",
        array_distinct(array(*step_columns)).alias("label_path"),
        (col(step_columns[-1]) == col(step_columns[-2])).alias("settles"),
    )


def relabel_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels in `reviewed` converge and which oscillate under repeated assessment."""
    return trace_label_corrections(read_table(spark, data_dir, "reviewed"))
