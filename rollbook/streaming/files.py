"""Automated ingestion of the raw CSV files that the vendor delivers to the drop folder."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from rollbook.errors import InvalidInput
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.rows import max_or_zero
from rollbook.plans.intake import prepare_signups, with_campus
from rollbook.plans.requirements import check_ledger_for_intake, check_policy_for_days
from rollbook.policy import CURRENT, Policy
from rollbook.schema import IDENTITY_KEY, INTAKE_COLUMNS
from rollbook.sources.archive import extract_archive
from rollbook.sources.csv_files import FileList, small_file_packing
from rollbook.sources.feed import FILE_ORDER, read_feed
from rollbook.sources.ledger import Ledger, create_scratch_ledger
from rollbook.sources.tables import read_tables
from rollbook.sources.versioned import VersionedTable
from rollbook.storage.filesystem import escape_glob
from rollbook.storage.scratch import materialize, create_scratch_folder
from rollbook.streaming.intake import ingest_batch
from rollbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    split_in_half,
    read_drop_folder,
    start,
)

# Transfer log schema: maps each file's location to its source path and arrival time.
RECEIPTS_SCHEMA = (
    "location string, file_id bigint, file_path string, arrived_at timestamp_ntz"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_intake(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    progress: str,
    policy: Policy = CURRENT,
    pacing: TriggerConfig = AVAILABLE_NOW,
    receipts: str | None = None,
) -> StreamingQuery:
    """Ingest raw files as they arrive, with one intake per day regardless of batch boundaries.

    Files are processed in arrival order, and a previously seen path is flagged as a duplicate.
    Extra columns and invalid input are handled as in `run_file_intake`.

    Args:
        receipts: Optional Parquet transfer log with `RECEIPTS_SCHEMA`. Without it, a file's location
            is used as its path and its modification time as its arrival time.
    """
    check_policy_for_days(policy)
    check_ledger_for_intake(Ledger(spark, location).read(), policy)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        ledger = Ledger(spark, location)
        listing = materialize(batch_df, spark)
        registry = ledger.side_table("landed_files")
        files = (
            _join_receipts(listing, receipts)
            if receipts
            else _with_listing_metadata(listing, registry, batch_label)
        )
        min_modified_ms = listing.select(unix_millis(F.min("modified"))).first()[0]
        file_list = FileList(
            _register_and_flag_duplicates(files, registry, batch_label),
            [drop_folder],
            min_modified_ms,
        )
        parsed = read_feed(file_list, policy)
        signups = prepare_signups(
            parsed, ledger, policy, ("arrived_at", *FILE_ORDER), batch_label
        )
        timestamped = signups.withColumn("received_at", col("signup_id.arrived_at"))
        ingest_batch(timestamped, batch_label, ledger, policy, source="files")

    with small_file_packing(spark):
        return start(
            _read_file_arrivals(spark, drop_folder, pacing),
            process_batch,
            progress,
            pacing,
        )


def file_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `feed_files` according to `feed_arrivals`, restarting halfway, and return the ledger."""
    archive, arrivals = read_tables(spark, data_dir, "feed_files", "feed_arrivals")
    file_contents = archive.select("file_id", "file_path", "csv_text")
    drop_folder, checkpoint_dir, receipts_dir = (
        create_scratch_folder(spark, name) for name in ("drop", "progress", "receipts")
    )
    location = create_scratch_ledger(spark, data_dir)
    for half in split_in_half(arrivals.select("file_id", "arrived_at"), "arrived_at"):
        extract_archive(
            file_contents.join(half, "file_id"), drop_folder
        ).files.write.parquet(receipts_dir, mode="append")
        start_file_intake(
            spark, drop_folder, location, checkpoint_dir, receipts=receipts_dir
        ).awaitTermination()
    ledger_rows = with_campus(Ledger(spark, location).rows())
    return ledger_rows.select(
        "row_id", *IDENTITY_KEY, "department", "campus", *INTAKE_COLUMNS
    )


def _read_file_arrivals(
    spark: SparkSession, drop_folder: str, pacing: TriggerConfig
) -> DataFrame:
    """Stream each file's `location` and `modified` time using a snapshot of the session config.

    A file source rereads its session config on every batch, so it uses a cloned session. A global
    temp view exposes the stream to `spark` so that the query appears in `spark.streams`.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    arrivals = read_drop_folder(
        cloned_session, drop_folder, _BINARY_FILE_SCHEMA, pacing, "binaryFile"
    )
    view_name = f"landings_{uuid4().hex}"
    arrivals.select("path", "modificationTime").createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return spark.readStream.table(f"{database}.{view_name}").toDF(
            "location", "modified"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _join_receipts(listing: DataFrame, receipts: str) -> DataFrame:
    transfer_log = listing.sparkSession.read.schema(RECEIPTS_SCHEMA).parquet(
        escape_glob(receipts)
    )
    if unmatched_file := listing.join(transfer_log, "location", "left_anti").first():
        raise InvalidInput(f"{unmatched_file.location} has no receipt yet")
    return listing.join(transfer_log, "location")


def _with_listing_metadata(
    listing: DataFrame, registry: VersionedTable, batch_label: str
) -> DataFrame:
    files = with_global_row_number(listing, ["modified", "location"], "file_id")
    if registry.exists:
        last_id = max_or_zero(
            registry.read().filter(col("batch") != batch_label), "file_id"
        )
        files = files.withColumn("file_id", last_id + col("file_id"))
    arrived_at = col("modified").cast("timestamp_ntz")
    return files.withColumns({"file_path": col("location"), "arrived_at": arrived_at})


def _register_and_flag_duplicates(
    files: DataFrame, registry: VersionedTable, batch_label: str
) -> DataFrame:
    """Append the files to the file registry and flag duplicate paths in the `repeat` column."""
    entries = files.select("location", "file_id", "file_path", "arrived_at")
    registered = registry.log(
        batch_label, entries.withColumn("batch", lit(batch_label))
    )
    sort_key = struct(col("batch") == batch_label, "arrived_at", "file_id")
    same_path_files = registry.read().join(
        registered.select("file_path"), "file_path", "left_semi"
    )
    first_ids = same_path_files.groupBy("file_path").agg(
        min_by("file_id", sort_key).alias("first_id")
    )
    is_duplicate = (col("file_id") != col("first_id")).alias("repeat")
    return materialize(
        registered.join(first_ids, "file_path").select(*entries.columns, is_duplicate)
    )
