"""Streaming ingestion: one intake per delivery day, with the ledger as the persistent state.

The ledger must not depend on micro-batch boundaries. A day therefore stays open until the ledger is
exported or written by another job. If more sign-ups arrive for that day or an earlier one, all open
days from that date onward are reprocessed. Each day is stored as a separate ledger part, so neither
reprocessing nor a normal batch rewrites older rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.operators.intake import (
    intake_by_day,
    is_tagged,
    tag_signups,
    untagged_signups,
)
from rollbook.operators.rows import fill_null_strings
from rollbook.plans.requirements import check_ledger_for_intake, check_policy_for_days
from rollbook.policy import CURRENT, Policy
from rollbook.schema import IDENTITY_KEY, INTAKE_COLUMNS, SIGNUPS_SCHEMA
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_table
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    replay,
    read_signup_stream,
    start,
)

_DAY_PREFIX = "day "
# Logged with each arrival, since Spark can push date filters down to Parquet but not timestamp_ntz.
_RECEIVED_ON = "_received_on"


def start_intake(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    policy: Policy = CURRENT,
    pacing: TriggerConfig = AVAILABLE_NOW,
    schema: StructType = SIGNUPS_SCHEMA,
) -> StreamingQuery:
    """Stream sign-ups into the ledger at `location`, dated by the day they were received.

    `schema` is the schema of the input files. Any extra columns are added to the ledger's schema.
    """
    check_policy_for_days(policy)
    check_ledger_for_intake(Ledger(spark, location).read(), policy)

    def process_batch(signups: DataFrame, batch_label: str) -> None:
        ingest_batch(tag_signups(signups), batch_label, Ledger(spark, location), policy)

    return start(
        read_signup_stream(spark, drop_folder, pacing, schema=schema),
        process_batch,
        progress,
        pacing,
    )


def ingest_batch(
    tagged_signups: DataFrame,
    batch_label: str,
    ledger: Ledger,
    policy: Policy,
    source: str = "sign-ups",
) -> None:
    """Idempotently add one micro-batch to the ledger in a single commit.

    A change of `source` closes the open days, because sign-ups cannot be ordered across sources.
    """
    last_intake = ledger.latest(Stage.STREAM_INTAKE)
    if ledger.head.patches:
        ledger.consolidate()
    if (
        last_intake
        and last_intake.number > ledger.head.base
        and last_intake.notes.get("source") != source
    ):
        ledger.seal(stage="consolidate")
    arrival_log = ledger.side_table(f"arrivals/since-version-{ledger.head.base}")
    logged_signups, first_day, has_untagged = _log_arrivals(
        tagged_signups, batch_label, arrival_log
    )
    if first_day is None or (last_intake and last_intake.notes["batch"] == batch_label):
        return
    if has_untagged:
        ledger.quarantine("signups", untagged_signups(logged_signups), batch_label)

    unchanged_parts = {
        label: folders
        for label, folders in ledger.head.parts.items()
        if not label.startswith(_DAY_PREFIX) or label < f"{_DAY_PREFIX}{first_day}"
    }
    pending = fill_null_strings(_read_arrivals_since(first_day, arrival_log))
    records = intake_by_day(
        pending, fill_null_strings(ledger.read_parts(unchanged_parts)), policy
    )
    staged = ledger.stage_split(records, col("processed"), "_day")
    daily_parts = {_DAY_PREFIX + day: [folder] for day, folder in staged.items()}
    commit_metadata = {
        "stage": Stage.STREAM_INTAKE,
        "source": source,
        "batch": batch_label,
    }
    ledger.commit_parts(
        unchanged_parts | daily_parts, records.schema, **commit_metadata
    )


def intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return the resulting ledger."""
    job = partial(start_intake, schema=read_table(spark, data_dir, "signups").schema)
    location = replay(
        spark, data_dir, ["signups"], job, create_scratch_ledger(spark, data_dir)
    )
    return (
        Ledger(spark, location).rows().select("row_id", *IDENTITY_KEY, *INTAKE_COLUMNS)
    )


def _log_arrivals(
    tagged_signups: DataFrame, batch_label: str, arrival_log: VersionedTable
) -> tuple[DataFrame, date | None, bool]:
    """Log a batch and return the stored rows, their earliest date, and whether any are untagged.

    Both metrics are observed during the write and are unaffected by task retries.
    """
    observation = Observation()
    dated_signups = tagged_signups.withColumn(_RECEIVED_ON, to_date("received_at"))
    metrics = F.min(_RECEIVED_ON).alias("first_day"), bool_or(~is_tagged()).alias(
        "untagged"
    )
    logged_signups = arrival_log.log(
        batch_label, dated_signups.observe(observation, *metrics)
    )
    return (
        logged_signups.drop(_RECEIVED_ON),
        observation.get["first_day"],
        bool(observation.get["untagged"]),
    )


def _read_arrivals_since(start_date: date, arrival_log: VersionedTable) -> DataFrame:
    """Read logged sign-ups received on or after `start_date`, pruning batches that ended earlier."""
    logged_signups = arrival_log.read()
    received_on = col(_RECEIVED_ON)
    start_time = lit(start_date).cast(logged_signups.schema["received_at"].dataType)
    # The oldest batches in a long-running log may lack the date column.
    recent = logged_signups.filter(
        received_on.isNull() | (received_on >= lit(start_date))
    )
    return recent.filter(col("received_at") >= start_time).drop(_RECEIVED_ON)
