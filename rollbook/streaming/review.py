"""Streaming jobs that apply reviewer findings, which may arrive out of order."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.review import (
    FINDING,
    finding_struct,
    is_removed,
    with_finding_applied,
)
from rollbook.operators.rows import fill_null_strings, union_tables
from rollbook.operators.rules import apply_rules
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, DEFAULT_RUN_DATE, Policy
from rollbook.schema import (
    ASSESS_COLUMNS,
    IDENTITY_KEY,
    LOOKUP_COLUMNS,
    LOOKUPS_SCHEMA,
    PERSON_KEY,
    REVIEW_EDITS_SCHEMA,
    SIGNUPS_SCHEMA,
    require_columns,
)
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.versioned import BUCKET, VersionedTable, with_bucket
from rollbook.storage.scratch import materialize
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_drop_folder,
    replay,
    start,
)

# Ledger side table that logs every edit the stream has received.
EDIT_LOG = "edit_log"

_IS_LOOKUP = "is_lookup"


def start_review_merge(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge incoming edits into the ledger at `location`, writing only the affected rows."""
    require_columns(
        Ledger(spark, location).read(), ["row_id", *LOOKUP_COLUMNS], "the ledger"
    )
    edits = deduplicate_stream(
        read_drop_folder(spark, drop_folder, REVIEW_EDITS_SCHEMA, pacing), "edit_id"
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        merge_edits(batch_df, batch_label, Ledger(spark, location))

    return start(edits, process_batch, progress, pacing)


def merge_edits(edits: DataFrame, batch_label: str, ledger: Ledger) -> None:
    """Apply a micro-batch's deletes and any cell updates not superseded by a later edit.

    Edits that match neither a ledger row nor a row deleted by an edit are quarantined as `edits`.
    Only the parts of the ledger and the edit log affected by the batch are read.
    """
    edit_log = ledger.side_table(EDIT_LOG)
    logged_edits = edit_log.log(
        batch_label, with_bucket(edits, "row_id").withColumn("batch", lit(batch_label))
    )
    last_review = ledger.latest(Stage.REVIEW)
    if last_review and last_review.notes.get("batch") == batch_label:
        return

    edited_ids = logged_edits.select("row_id").distinct()
    in_id_range = col("row_id").between(
        *logged_edits.select(F.min("row_id"), F.max("row_id")).first()
    )
    target_rows = materialize(
        ledger.rows().filter(in_id_range).join(edited_ids, "row_id", "left_semi")
    )
    matched_ids = target_rows.select("row_id")

    tombstones = ledger.side_table("removed_rows")
    removed_ids = logged_edits.filter("removed").select("row_id", BUCKET).distinct()
    tombstones.log(batch_label, removed_ids.join(matched_ids, "row_id"))
    known_ids = matched_ids.union(
        tombstones.read_buckets(logged_edits).select("row_id")
    ).distinct()
    unmatched_edits = salted_lookup_join(
        logged_edits, known_ids, ["row_id"], "left_anti", spread_by="edit_id"
    )
    reason = when(isnull("row_id"), "no_row_id").otherwise("unknown_row")
    ledger.quarantine(
        "edits",
        unmatched_edits.select(*edits.columns, reason.alias("reason")),
        batch_label,
    )

    latest_edits = _get_latest_edits(
        edit_log.read_buckets(logged_edits), matched_ids, batch_label
    )
    merged = with_finding_applied(target_rows.join(latest_edits, "row_id"))
    changes = merged.select(*target_rows.columns, is_removed().alias("_removed"))
    ledger.upsert(
        changes, ["row_id"], delete="_removed", stage=Stage.REVIEW, batch=batch_label
    )


def stream_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `review_edits` as a stream and return each ledger row's lookup columns and edit count."""
    location = create_scratch_ledger(spark, data_dir)
    ledger = Ledger(
        spark, replay(spark, data_dir, ["review_edits"], start_review_merge, location)
    )
    edits = ledger.side_table(EDIT_LOG).read()
    edit_counts = edits.groupBy("row_id").agg(count("*").alias("edit_count"))
    lookup_values = ledger.rows().select("row_id", *LOOKUP_COLUMNS)
    return lookup_values.join(edit_counts, "row_id", "left").na.fill(0, ["edit_count"])


def start_lookup_assess(
    spark: SparkSession,
    signup_folder: str,
    lookup_folder: str,
    location: str,
    progress: str,
    run_date: date,
    policy: Policy = CURRENT,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of rule-based recommendations for each identity that has a lookup.

    A stream-stream join cannot retract results. The stream instead keeps the latest record from
    each side, and the people affected by a batch are rejoined and reassessed.
    """
    signups = fill_null_strings(
        read_drop_folder(spark, signup_folder, SIGNUPS_SCHEMA, pacing)
    )
    lookups = fill_null_strings(
        read_drop_folder(spark, lookup_folder, LOOKUPS_SCHEMA, pacing)
    )
    findings = lookups.select(
        *PERSON_KEY, struct("lookup_id", finding_struct()).alias("lookup")
    )
    state_key = [*IDENTITY_KEY, _IS_LOOKUP]
    latest = (
        union_tables(signups.select(*IDENTITY_KEY, "signup_id"), findings)
        .withColumn(_IS_LOOKUP, isnotnull("lookup"))
        .groupBy(*state_key)
        .agg(F.max("signup_id").alias("signup_id"), F.max("lookup").alias("lookup"))
    )

    def process_batch(updates: DataFrame, _: str) -> None:
        previous_snapshot, inputs_table = (
            _LatestInputs(spark, f"{location}/inputs") for _ in range(2)
        )
        upserted = inputs_table.upsert(
            with_bucket(updates, *PERSON_KEY), [BUCKET, *state_key]
        )
        joined_inputs = _join_latest_inputs(upserted, previous_snapshot)
        VersionedTable(spark, location).upsert(
            _build_recommendations(joined_inputs, run_date, policy),
            [*PERSON_KEY, "claimed_label"],
            delete="removed",
        )

    return start(latest, process_batch, progress, pacing)


def stream_lookup_assess(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay `signups` and `lookups` as streams and return the current recommendations."""
    job = partial(start_lookup_assess, run_date=run_date)
    recommendations = VersionedTable(
        spark, replay(spark, data_dir, ["signups", "lookups"], job)
    )
    return recommendations.read().drop(*PERSON_KEY, "claimed_label")


def _get_latest_edits(
    edit_log: DataFrame, row_ids: DataFrame, batch_label: str
) -> DataFrame:
    """Return a finding for each of `row_ids` with the cells whose latest edit is in this batch.

    Earlier batches only determine precedence. Reapplying them could overwrite subsequent changes.
    """
    in_current_batch = col("batch") == batch_label
    sort_key = struct("edited_at", "edit_id")
    latest_values = (
        max_by(
            when(in_current_batch, col(column)), when(isnotnull(column), sort_key)
        ).alias(column)
        for column in LOOKUP_COLUMNS
    )
    removed = bool_or(in_current_batch & col("removed")).alias("removed")
    findings = edit_log.groupBy("row_id").agg(
        struct(removed, *latest_values).alias(FINDING)
    )
    return findings.join(row_ids, "row_id", "left_semi")


class _LatestInputs(VersionedTable):
    """Table of the latest sign-up per identity and the latest lookup per person.

    Files are sorted by record type so that reads filtering on one type can skip the other.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.sortWithinPartitions(_IS_LOOKUP, BUCKET))


def _join_latest_inputs(
    updates: DataFrame, previous_snapshot: VersionedTable
) -> DataFrame:
    """Join each identity's latest sign-up to the latest `lookup` for the people in `updates`.

    The latest record has the highest ID, so patches in `previous_snapshot` need not be merged.
    """
    is_lookup = col(_IS_LOOKUP)
    identities = updates.filter(~is_lookup)
    lookups = updates.filter(is_lookup)
    if previous_snapshot.exists:
        previous_rows = previous_snapshot.read_buckets(updates, superseded=True)
        person_keys = identities.select(*PERSON_KEY).distinct()
        previous_lookups = previous_rows.filter(is_lookup).join(
            person_keys, list(PERSON_KEY), "left_semi"
        )
        identities = identities.unionByName(previous_rows.filter(~is_lookup))
        lookups = lookups.unionByName(previous_lookups)
    latest_lookups = lookups.groupBy(*PERSON_KEY).agg(F.max("lookup").alias("lookup"))
    signups = identities.select(*IDENTITY_KEY, "signup_id")
    joined_inputs = salted_lookup_join(
        signups, latest_lookups, PERSON_KEY, "inner", spread_by="signup_id"
    )
    return joined_inputs.groupBy(*IDENTITY_KEY, "lookup").agg(
        F.max("signup_id").alias("signup_id")
    )


def _build_recommendations(
    joined_inputs: DataFrame, run_date: date, policy: Policy
) -> DataFrame:
    """Apply the rules to each sign-up/lookup pair, treating it as a new ledger row."""
    rows = joined_inputs.select(
        *IDENTITY_KEY,
        "signup_id",
        "lookup.lookup_id",
        f"lookup.{FINDING}.*",
        col("label").alias("claimed_label"),
        lit("stream").alias("batch_id"),
        *(lit("").alias(column) for column in ASSESS_COLUMNS),
    )
    result_columns = ("label", "actions", "email_text", "followup_due")
    return apply_rules(rows, run_date, policy).select(
        *PERSON_KEY,
        "claimed_label",
        "signup_id",
        "lookup_id",
        *result_columns,
        "removed",
    )
