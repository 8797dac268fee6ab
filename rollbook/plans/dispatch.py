"""Generate administrator tasks and draft emails to patrons from an assessment.

Both jobs apply the rules directly to a reviewed ledger, so they output only what the assessment
for `run_date` adds, and can be run before it as a preview. No emails are sent.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode_outer, when

from rollbook.functions.text import render
from rollbook.operators.rows import fill_null_strings, filter_without_pushdown
from rollbook.operators.rules import (
    DRAFT,
    NUMBERING_ORDER,
    action_codes,
    apply_rules,
    assign_numbers,
)
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, DEFAULT_RUN_DATE, Action, Code, Draft, Policy
from rollbook.schema import IDENTITY_KEY
from rollbook.sources.ledger import Ledger, Stage
from rollbook.sources.tables import read_tables
from rollbook.sources.versioned import VersionedTable
from rollbook.storage.scratch import materialize, create_scratch_folder, scratch_scope

# Columns that a message template can reference.
PLACEHOLDERS = (*IDENTITY_KEY, "followup_due")


def read_assessment_input(ledger: Ledger, run_date: date) -> DataFrame:
    """Read the input to the assessment for `run_date`, or the current version if it has not run."""
    expected_notes = {"stage": Stage.ASSESS, "run_date": run_date.isoformat()}
    assessed_version = next(
        (version for version in ledger.lineage() if version.notes == expected_notes),
        None,
    )
    return ledger.read(assessed_version.parent if assessed_version else None)


def render_template(
    code: Column, codes: Iterable[Code], templates: DataFrame
) -> Column:
    """Render the `wording` template for `code` with the row's values, falling back to the code."""
    matching_df = templates.filter(col("code").isin(*codes))
    # Safe to collect: at most one row per code, and there are few codes.
    template_rows = matching_df.groupBy("code").agg(F.max("wording")).collect()
    cases = (
        when(code == template_code, render(template, PLACEHOLDERS))
        for template_code, template in template_rows
    )
    return coalesce(*cases, code)


def tasks(
    reviewed: DataFrame, templates: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Return one task per recommended action, with its record number and rendered instruction."""
    evaluated_df = apply_rules(fill_null_strings(reviewed), run_date, policy)
    required_columns = dict.fromkeys(["number", *NUMBERING_ORDER, *PLACEHOLDERS])
    records_df = evaluated_df.select(*required_columns, action_codes().alias("codes"))
    numbered_df = records_df if policy.legacy else assign_numbers(records_df)
    # With a non-outer explode, Spark would infer a filter and inline every rule expression in it.
    exploded_df = numbered_df.select(
        "*", posexplode_outer("codes").alias("index", "code")
    )
    return exploded_df.filter(isnotnull("code")).select(
        "row_id",
        (col("index") + 1).alias("task_no"),
        "number",
        "code",
        render_template(col("code"), Action, templates).alias("instruction"),
    )


def drafts(
    reviewed: DataFrame, templates: DataFrame, run_date: date, policy: Policy = CURRENT
) -> DataFrame:
    """Return the assessment's draft emails, with the number of drafts per recipient."""
    evaluated_df = apply_rules(fill_null_strings(reviewed), run_date, policy)
    drafts_df = materialize(
        filter_without_pushdown(evaluated_df, isnotnull(DRAFT)).select(
            "row_id", DRAFT, *PLACEHOLDERS
        )
    )
    counts_df = drafts_df.groupBy("email").count()
    return salted_lookup_join(
        drafts_df, counts_df, ["email"], "inner", spread_by="row_id"
    ).select(
        "row_id",
        col("email").alias("recipient"),
        col(DRAFT).alias("draft_code"),
        render_template(col(DRAFT), Draft, templates).alias("body"),
        col("count").alias("drafts_to_recipient"),
    )


@scratch_scope()
def run_worklist(
    reviewed: DataFrame,
    templates: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
) -> DataFrame:
    """Write the day's tasks partitioned by action code, overwriting any for the same date."""
    worklist = VersionedTable(reviewed.sparkSession, location)
    tasks_df = tasks(reviewed, templates, run_date, policy).withColumn(
        "run_date", lit(run_date)
    )
    folders = list(worklist.stage_split(tasks_df, col("code"), "action").values())
    worklist.commit_parts(
        {**worklist.head.parts, run_date.isoformat(): folders}, tasks_df.schema
    )
    return worklist.read().filter(col("run_date") == lit(run_date))


@scratch_scope()
def run_outbox(
    reviewed: DataFrame,
    templates: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
) -> DataFrame:
    """Write the day's drafts to the outbox table, overwriting any for the same date."""
    drafts_df = drafts(reviewed, templates, run_date, policy).withColumn(
        "run_date", lit(run_date)
    )
    return VersionedTable(reviewed.sparkSession, location).put(
        run_date.isoformat(), drafts_df
    )


def action_worklist(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return administrator tasks from assessing `reviewed`, using the library's templates."""
    inputs = read_tables(spark, data_dir, "reviewed", "message_templates")
    return run_worklist(
        *inputs, create_scratch_folder(spark, "worklist"), run_date
    ).drop("run_date")


def email_outbox(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return draft emails from assessing `reviewed`, using the library's templates."""
    inputs = read_tables(spark, data_dir, "reviewed", "message_templates")
    return run_outbox(*inputs, create_scratch_folder(spark, "outbox"), run_date).drop(
        "run_date"
    )
