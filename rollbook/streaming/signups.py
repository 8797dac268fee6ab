"""Streaming views of incoming sign-ups before the daily intake, including untagged files."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.clock import hour_start
from rollbook.functions.text import is_alumni_address
from rollbook.operators.intake import (
    filter_matchable_rows,
    relevant_history,
    with_mailbox,
)
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, Policy
from rollbook.schema import IDENTITY_KEY, MAILBOX_KEY, NAME
from rollbook.sources.tables import read_table
from rollbook.sources.versioned import BUCKET, VersionedTable, with_bucket
from rollbook.storage.scratch import materialize
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    replay,
    read_signup_stream,
    start,
)

# A sign-up is late if the delay between form submission and file arrival exceeds this threshold.
LATE_THRESHOLD = timedelta(hours=72)

_SCREENING_KEYS = {
    "known_identity": IDENTITY_KEY,
    "known_name": NAME,
    "known_email": MAILBOX_KEY,
}


def start_latest_signups(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of the latest sign-up and the sign-up count per identity."""
    latest = (
        read_signup_stream(
            spark, drop_folder, pacing, *IDENTITY_KEY, "file_name", "department"
        )
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.max(struct("signup_id", "file_name", "department")).alias("last"),
            F.min("signup_id").alias("first_signup_id"),
            count("*").alias("signup_count"),
        )
        .select(*IDENTITY_KEY, "last.*", "first_signup_id", "signup_count")
    )

    def process_batch(updates: DataFrame, _: str) -> None:
        VersionedTable(spark, location).upsert(updates, IDENTITY_KEY)

    return start(latest, process_batch, progress, pacing)


def stream_latest_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return the latest sign-up per identity."""
    return VersionedTable(
        spark, replay(spark, data_dir, ["signups"], start_latest_signups)
    ).read()


def start_signup_volume(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of total and late sign-up counts per hour and label."""
    registered_at = col("registered_at")
    counts = (
        read_signup_stream(
            spark, drop_folder, pacing, "label", "registered_at", "received_at"
        )
        .filter(registered_at.isNotNull())
        .groupBy(hour_start(registered_at).alias("hour_start"), "label")
        .agg(
            count("*").alias("signup_count"),
            count_if(col("received_at") - registered_at > lit(LATE_THRESHOLD)).alias(
                "late_count"
            ),
        )
    )

    def process_batch(updates: DataFrame, _: str) -> None:
        VersionedTable(spark, location).upsert(updates, ["hour_start", "label"])

    return start(counts, process_batch, progress, pacing)


def stream_signup_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return hourly counts per claimed label."""
    return VersionedTable(
        spark, replay(spark, data_dir, ["signups"], start_signup_volume)
    ).read()


def screen_signups(
    signups: DataFrame, ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Flag each sign-up for identity, name and mailbox matches in the ledger, and for an alumni email."""
    base_df = screened = with_mailbox(signups)
    history = relevant_history(ledger, signups)
    for flag_column, join_keys in _SCREENING_KEYS.items():
        known_keys = (
            filter_matchable_rows(history, join_keys)
            .select(*join_keys)
            .distinct()
            .withColumn(flag_column, lit(True))
        )
        screened = salted_lookup_join(
            screened, known_keys, join_keys, spread_by="signup_id", like=base_df
        )
    is_alumni = is_alumni_address("email", policy).alias("alumni_email")
    return screened.select(
        "signup_id", "email_local", *_SCREENING_KEYS, is_alumni
    ).na.fill(False)


def start_known_screen(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    ledger: DataFrame,
    policy: Policy = CURRENT,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Screen incoming sign-ups against a static ledger and append each result to a table exactly once."""

    def process_batch(signups: DataFrame, batch_label: str) -> None:
        screened = screen_signups(
            materialize(signups, spark), fill_null_strings(ledger), policy
        )
        VersionedTable(spark, location).log(batch_label, screened)

    signup_stream = read_signup_stream(spark, drop_folder, pacing, *IDENTITY_KEY)
    return start(signup_stream, process_batch, progress, pacing)


def stream_known_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return the results of screening them against `ledger`."""
    job = partial(start_known_screen, ledger=read_table(spark, data_dir, "ledger"))
    return VersionedTable(spark, replay(spark, data_dir, ["signups"], job)).read()


def build_repeat_alerts(identities: DataFrame) -> DataFrame:
    """Build alerts for mailboxes with multiple identities from per-identity `signups` and `first_id`."""
    alerts = (
        identities.groupBy(*MAILBOX_KEY)
        .agg(
            count("*").alias("identities"),
            F.sum("signups").alias("signup_count"),
            F.min("first_id").alias("first_signup_id"),
        )
        .filter(col("identities") > 1)
    )
    first_signup_ids = alerts.select(col("first_signup_id").alias("first_id"))
    repeat_signup_ids = (
        identities.join(first_signup_ids, "first_id", "left_anti")
        .groupBy(*MAILBOX_KEY)
        .agg(F.min("first_id").alias("repeat_signup_id"))
    )
    return alerts.join(repeat_signup_ids, list(MAILBOX_KEY))


def start_repeat_alerts(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table with one alert per mailbox name shared by multiple identities.

    State is keyed by identity rather than mailbox to avoid skew from shared desk addresses. Alerts
    are then recomputed for the mailboxes affected by each batch.
    """
    identity_stats = (
        filter_matchable_rows(
            with_mailbox(read_signup_stream(spark, drop_folder, pacing, *IDENTITY_KEY)),
            MAILBOX_KEY,
        )
        .groupBy(*MAILBOX_KEY, *IDENTITY_KEY)
        .agg(count("*").alias("signups"), F.min("signup_id").alias("first_id"))
    )

    def process_batch(updates: DataFrame, _: str) -> None:
        identities = VersionedTable(spark, f"{location}/identities")
        upserted = identities.upsert(
            with_bucket(updates, *MAILBOX_KEY), [BUCKET, *MAILBOX_KEY, *IDENTITY_KEY]
        )
        bucket_rows = identities.read_buckets(upserted)
        mailboxes = upserted.select(*MAILBOX_KEY).distinct()
        affected = salted_lookup_join(
            bucket_rows, mailboxes, MAILBOX_KEY, "left_semi", spread_by=IDENTITY_KEY
        )
        alerts = build_repeat_alerts(materialize(affected.drop(*IDENTITY_KEY, BUCKET)))
        VersionedTable(spark, location).upsert(alerts, MAILBOX_KEY)

    return start(identity_stats, process_batch, progress, pacing)


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `signups` as a stream and return the current alerts."""
    return VersionedTable(
        spark, replay(spark, data_dir, ["signups"], start_repeat_alerts)
    ).read()
