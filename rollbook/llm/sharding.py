"""Sharding: split ordered rows into contiguous shards of nearly equal size in bytes.

Each task sorts one range partition. Adding the total size of the preceding partitions turns its
running sum into a global one, and each row is assigned to the shard containing its byte midpoint.
A shard's size therefore differs from the mean by at most the largest row. All of it runs in the JVM.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    crc32,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from rollbook.llm.columns import null_to_empty
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, scratch_scope

SHARDS = 40
# Per-record overhead in bytes, in addition to the text.
RECORD_BYTES = 16


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus `RECORD_BYTES`."""
    return octet_length(null_to_empty("text")).cast("bigint") + RECORD_BYTES


def assign_shards(
    rows: DataFrame,
    shards: int = SHARDS,
    *,
    size: Column | None = None,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and zero-based `slot` (position in the shard).

    Existing columns with these names are replaced. Every row, including duplicates, gets its own
    slot. A shard can be empty if there are too few rows, or if a row exceeds the target shard size.

    Args:
        size: Row size expression. Defaults to `text_size`. Nulls and values below 1 count as 1.
        order: Sort keys, ascending with nulls first. Defaults to `doc_id`, then a hash of `text`.
            Tied rows get adjacent positions.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    order = order or ["doc_id", xxhash64("text")]
    size = greatest(text_size() if size is None else size.cast("bigint"), lit(1))
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            struct("*").alias("row"),
            size.alias("size"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("index"),
        )
    )
    # Small enough to broadcast: one row per range partition, plus one per shard boundary.
    shard_bounds_df = broadcast(
        materialize(_assign_ranges_to_shards(partitioned_df, shards))
    )
    sharded_df = partitioned_df.join(shard_bounds_df, "range").filter(
        "index BETWEEN first_index AND last_index"
    )
    slot = col("first_slot") + col("index") - col("first_index")
    row = col("row").withField("size", col("size")).withField("shard", col("shard"))
    return sharded_df.select(row.withField("slot", slot).alias("row")).select("row.*")


@scratch_scope()
def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write the documents to a new folder, with one Parquet file per `shard=N`, sorted by slot."""
    sharded_df = assign_shards(docs, shards).repartitionById(shards, "shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, size_col: str
) -> tuple[Column, int]:
    """Return a column with the total size of all preceding partitions, and the grand total."""
    # Collects only one row per shuffle partition.
    totals = dict(rows.groupBy(partition_col).sum(size_col).collect())
    sizes = (
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    )
    *offsets, total_size = accumulate(sizes, initial=0)
    return (
        expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
            col(partition_col)
        ],
        total_size,
    )


def _assign_ranges_to_shards(partitioned_df: DataFrame, shards: int) -> DataFrame:
    """Compute the row index bounds and first slot for each (range partition, shard) pair."""
    partition_offset, total_size = compute_partition_offsets(
        partitioned_df, "range", "size"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = partition_offset + F.sum("size").over(running_window)
    doubled_midpoint = (2 * end_offset - col("size")).cast("decimal(20)")
    shard = call_function("div", doubled_midpoint * shards, lit(2 * max(total_size, 1)))
    shard_bounds_df = (
        partitioned_df.select("range", "index", shard.cast("int").alias("shard"))
        .groupBy("range", "shard")
        .agg(F.min("index").alias("first_index"), F.max("index").alias("last_index"))
    )
    num_rows = col("last_index") - col("first_index") + 1
    shard_window = Window.partitionBy("shard").orderBy("range")
    return shard_bounds_df.withColumn(
        "first_slot", F.sum(num_rows).over(shard_window) - num_rows
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 size-balanced shards, with the CRC-32 of its text."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sharded_df.select(
        "doc_id",
        text_size().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


SHARD_PLACES_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + {RECORD_BYTES} AS size FROM documents),
cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS}
        // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut"""
