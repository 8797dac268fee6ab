"""Detect bursts of sign-ups from one email address, which indicate repeated registration failures.

Spark's streaming session windows require a watermark and would drop late sign-ups, so burst state
is stored in a table. Event time is divided into slots the length of the session gap. All of an
address's sign-ups in one slot belong to the same burst, so bursts are built from slots. This limits
skew: even a desk address with a third of all sign-ups has at most 48 slots per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.clock import period_number
from rollbook.operators.skew import salted_lookup_join
from rollbook.schema import IDENTITY_KEY, NAME
from rollbook.sources.versioned import BUCKET, VersionedTable, with_bucket
from rollbook.storage.scratch import materialize
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    replay,
    read_signup_stream,
    start,
)

# Session gap: a longer interval between sign-ups ends a burst.
MAX_GAP = timedelta(minutes=30)

_BURST_KEY = ["email", "burst_start"]


def start_retry_bursts(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that maintains the bursts table at `location`. Read it with `read_bursts`."""
    signup_stream = (
        read_signup_stream(spark, drop_folder, pacing, *IDENTITY_KEY, "registered_at")
        .filter((col("email") != "") & isnotnull("registered_at"))
        .withColumn("slot", _time_slot("registered_at"))
    )

    def process_batch(signups: DataFrame, batch_label: str) -> None:
        history = VersionedTable(spark, f"{location}/signups")
        bursts = VersionedTable(spark, location)
        changes = compute_burst_changes(
            history.log(batch_label, _with_day_bucket(signups)), history, bursts
        )
        bursts.upsert(
            with_bucket(changes, "email"), [BUCKET, *_BURST_KEY], delete="absorbed"
        )

    return start(signup_stream, process_batch, progress, pacing)


def read_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Read bursts of two or more sign-ups. Singletons are stored too, as late data may join them."""
    return (
        VersionedTable(spark, location)
        .read()
        .filter(col("signup_count") > 1)
        .drop(BUCKET)
    )


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return the resulting bursts."""
    return read_bursts(spark, replay(spark, data_dir, ["signups"], start_retry_bursts))


def compute_burst_changes(
    new_signups: DataFrame, history: VersionedTable, bursts: VersionedTable
) -> DataFrame:
    """Return the bursts that `new_signups` creates or updates, with counts taken from `history`.

    An existing burst that was merged into an earlier one is returned with `absorbed` true. Reads
    are pruned to the bursts of the incoming addresses and the history of the days they span.
    """
    spans = new_signups.groupBy("email", "slot").agg(
        F.min("registered_at").alias("since"), F.max("registered_at").alias("until")
    )
    spans = spans.select("email", "since", "until", lit(True).alias("fresh"))
    if bursts.exists:
        existing = bursts.read_buckets(with_bucket(new_signups, "email"))
        affected = existing.join(
            new_signups.select("email").distinct(), "email", "left_semi"
        )
        spans = spans.union(affected.select(*_BURST_KEY, "burst_end", lit(False)))
    merged = materialize(_merge_spans(spans))

    slots = explode(sequence(_time_slot("burst_start"), _time_slot("burst_end")))
    burst_slots = (
        merged.select(*_BURST_KEY, "burst_end").distinct().withColumn("slot", slots)
    )
    pruned_history = history.read_buckets(_with_day_bucket(burst_slots))
    burst_counts = (
        salted_lookup_join(
            pruned_history,
            burst_slots,
            ["email", "slot"],
            "inner",
            spread_by="signup_id",
        )
        .groupBy(*_BURST_KEY, "burst_end")
        .agg(
            count("*").alias("signup_count"),
            count_distinct(*NAME, "label").alias("identities"),
        )
    )
    absorbed = merged.filter(~col("fresh") & (col("since") != col("burst_start")))
    changes = burst_counts.unionByName(
        absorbed.select("email", "since").toDF(*_BURST_KEY), True
    )
    return changes.withColumn("absorbed", isnull("signup_count"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Sessionize time spans, adding burst start and end. Keep only bursts with a `fresh` span."""
    email_window = Window.partitionBy("email").orderBy("since", "until", "fresh")
    max_prior_end = F.max("until").over(
        email_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = max_prior_end.isNull() | (
        col("since") - max_prior_end > lit(MAX_GAP)
    )
    burst_window = Window.partitionBy(*_BURST_KEY)
    return (
        spans.withColumn("opening", when(is_burst_start, col("since")))
        .withColumn("burst_start", F.max("opening").over(email_window))
        .withColumns(
            {
                "burst_end": F.max("until").over(burst_window),
                "new": F.max("fresh").over(burst_window),
            }
        )
        .filter("new")
        .select(*_BURST_KEY, "burst_end", "since", "fresh")
    )


def _with_day_bucket(df: DataFrame) -> DataFrame:
    return with_bucket(df, floor(col("slot") / (timedelta(days=1) // MAX_GAP)))


def _time_slot(timestamp_column: str) -> Column:
    return period_number(col(timestamp_column), int(MAX_GAP.total_seconds()))
