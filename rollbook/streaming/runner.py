"""Helpers for streaming from a drop folder, processing micro-batches, and replaying archives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.operators.rows import fill_null_strings
from rollbook.schema import SIGNUPS_SCHEMA
from rollbook.session import preferring
from rollbook.sources.tables import read_table
from rollbook.storage.filesystem import escape_glob
from rollbook.storage.scratch import create_scratch_folder, scratch_scope

# Stream state never expires, so it is kept on disk rather than on the executors' heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of salt buckets used to spread a row's duplicates across tasks.
_DEDUP_SALT_BUCKETS = 256

# The column that defines arrival order for each archived table.
_ARRIVAL_ORDER_COLUMNS = {
    "signups": "received_at",
    "lookups": "lookup_id",
    "review_edits": "edit_id",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming job.

    Attributes:
        every: Processing-time trigger interval, such as `5 minutes`. By default the job processes
            all available input and then stops.
        max_bytes: Maximum input size per micro-batch. Remaining input is deferred to the next.
    """

    every: str | None = None
    max_bytes: int = 16 * 1024**3


AVAILABLE_NOW = TriggerConfig()


def read_drop_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    trigger_config: TriggerConfig,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving in a folder as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", trigger_config.max_bytes
    )
    # By default Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").load(escape_glob(folder), file_format)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a file stream on `id_column`, however far apart the duplicates arrive.

    Spark's stateful deduplication shuffles every row, so millions of copies of one row would skew
    a single task. To avoid this, a first pass deduplicates on a key salted by file block.
    """
    block_hash = F.hash("_metadata.file_path", "_metadata.file_block_start")
    salted = stream.select(
        "*", pmod(block_hash, lit(_DEDUP_SALT_BUCKETS)).alias("_salt")
    )
    return (
        salted.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )


def read_signup_stream(
    spark: SparkSession,
    folder: str,
    trigger_config: TriggerConfig,
    *columns: str,
    schema: StructType = SIGNUPS_SCHEMA,
) -> DataFrame:
    """Stream deduplicated sign-ups with null strings filled, limited to the ID and `columns` if given."""
    if columns:
        schema = StructType([schema[name] for name in ("signup_id", *columns)])
    return fill_null_strings(
        deduplicate_stream(
            read_drop_folder(spark, folder, schema, trigger_config), "signup_id"
        )
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and label to `process_batch`.

    After a restart the last batch may be replayed with the same label, so `process_batch` must be
    idempotent. It should materialize the rows so that they are evaluated exactly once.
    """
    spark_context = stream.sparkSession.sparkContext

    @scratch_scope()
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df,
            f"stream {spark_context.getLocalProperty('sql.streaming.queryId')} batch {batch_id}",
        )

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with preferring(stream.sparkSession, _ROCKSDB_STATE_CONF):
        return writer.trigger(**trigger_options).foreachBatch(on_batch).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    start_job: Callable[..., StreamingQuery],
    location: str | None = None,
) -> str:
    """Rebuild a streaming job's output table from archived input tables and return its location.

    The job processes the earlier half of each table and stops. It then restarts from its
    checkpoint to process the later half.
    """
    location = location or create_scratch_folder(spark, "live")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    drop_folders = [create_scratch_folder(spark, "drop") for _ in tables]
    halves = [
        split_in_half(read_table(spark, data_dir, name), _ARRIVAL_ORDER_COLUMNS[name])
        for name in tables
    ]
    for input_dfs in zip(*halves):
        for df, folder in zip(input_dfs, drop_folders):
            df.write.parquet(folder, mode="append")
        start_job(spark, *drop_folders, location, checkpoint_dir).awaitTermination()
    return location


def split_in_half(df: DataFrame, order_column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into earlier and later rows at the approximate median of `order_column`."""
    median = df.select(
        percentile_approx(order_column, 0.5, 100).cast("string")
    ).first()[0]
    is_after_median = col(order_column) > lit(median).cast(
        df.schema[order_column].dataType
    )
    return df.filter(~is_after_median.eqNullSafe(True)), df.filter(is_after_median)
