"""Joins for skewed data, where one key, such as a shared desk address, accounts for most rows."""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook.storage.scratch import materialize

# A key is hot if its row count exceeds this value or the average shuffle partition size, whichever
# is smaller. That threshold is also the target number of rows per salt.
ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536
# Only this many of the largest keys are considered. The rest hold too few of the rows to matter.
MAX_HOT_KEYS = 4_096
PROBE_FRACTION = 0.01
# Keys that appear fewer times than this in the sample may be sampling noise.
MIN_SAMPLE_HITS = 5
# Rows to sample per average shuffle partition when detecting keys that exceed one partition.
SAMPLE_ROWS = 100

_HASH = "_key_hash"
_SALT = "_salt"
_SALT_COUNT = "_salts"


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, without running a job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless Spark already estimates it to be small enough to broadcast.

    Use this on the side of a join that is usually tiny. Spark then plans with its actual size,
    instead of starting to shuffle the other side before finding that a broadcast was possible.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the estimated row count of each hot key, keyed by `key_hash`.

    The estimate affects only partitioning, never results.
    """
    return _sample_hot_keys(rows, keys)[0]


def find_oversized_keys(
    materialized: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the keys too large for one shuffle partition, with the number of `salts` for each.

    Returns at most `num_partitions` rows, which defaults to the session's shuffle partition count.
    As with `estimate_hot_keys`, the result is an estimate.
    """
    num_partitions = num_partitions or get_shuffle_partitions(materialized)
    fraction = min(1.0, SAMPLE_ROWS * num_partitions / max(materialized.count(), 1))
    salt_count = F.ceil(F.count("*") / SAMPLE_ROWS).alias("salts")
    salts_per_key = (
        materialized.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(salt_count)
    )
    return (
        salts_per_key.filter(col("salts") > 1)
        .orderBy(desc("salts"))
        .limit(num_partitions)
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table that has one row per join key, salting any hot keys.

    Rows with a hot key are salted, and the matching lookup row is replicated once per salt. All
    other keys join as usual. Spark still broadcasts the lookup table if it is small at runtime.

    Args:
        how: `left`, `inner`, `left_semi` or `left_anti`.
        spread_by: Columns that distinguish rows with the same key. The salt is derived from their
            hash, so a retried task sends every row to the same partition.
        like: A table with a similar key distribution to `rows` that is cheaper to scan. Hot keys
            are sampled eagerly from this table, which defaults to `rows`.
        counts: An optional precomputed row `count` per key, covering at least every repeated key.
            If given, hot keys are read from it and no rows are sampled.
    """
    like = rows if like is None else like
    if is_broadcastable(like) or is_broadcastable(lookup):
        return rows.join(lookup, list(keys), how)
    hot_keys, rows_per_salt = (
        _sample_hot_keys(like, keys)
        if counts is None
        else _hot_keys_from_counts(counts, keys)
    )
    if not hot_keys:
        return rows.join(lookup, list(keys), how)

    salts = [min(ceil(count / rows_per_salt), MAX_SALTS) for count in hot_keys.values()]
    # Safe to broadcast: at most MAX_HOT_KEYS rows of two integers.
    salts_per_key = broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({_HASH: [*hot_keys], _SALT_COUNT: salts})
        )
    )
    salt_count = coalesce(_SALT_COUNT, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(_HASH, key_hash(keys)).join(salts_per_key, _HASH, "left")
        return joined.withColumn(_SALT, salt).drop(_HASH, _SALT_COUNT)

    row_hash = key_hash([spread_by] if isinstance(spread_by, str) else spread_by)
    salted_rows = add_salt(rows, pmod(row_hash, salt_count))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_rows.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], float]:
    """Sample `rows` and return the estimated row count per hot key hash, and the hot key threshold."""
    sample = rows.select(key_hash(keys).alias(_HASH)).sample(PROBE_FRACTION, seed=0)
    frequent_keys = sample.rollup(_HASH).count().filter(col("count") >= MIN_SAMPLE_HITS)
    coalesced = frequent_keys.coalesce(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    top_keys = coalesced.orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    counts = {hash_value: int(count / PROBE_FRACTION) for hash_value, count in top_keys}
    threshold = min(ROWS_PER_SALT, counts.pop(None, 0) / get_shuffle_partitions(rows))
    return {
        hash_value: count for hash_value, count in counts.items() if count > threshold
    }, threshold


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], float]:
    """Like `_sample_hot_keys`, but using a precomputed `count` per key."""
    # Keys too rare to be detected by sampling are aggregated into a single null group.
    frequent_key_hash = when(
        col("count") >= MIN_SAMPLE_HITS / PROBE_FRACTION, key_hash(keys)
    )
    grouped = counts.groupBy(frequent_key_hash.alias(_HASH)).agg(
        F.sum("count").alias("count")
    )
    key_counts = dict(grouped.orderBy(desc("count")).take(MAX_HOT_KEYS))
    threshold = min(
        ROWS_PER_SALT, sum(key_counts.values()) / get_shuffle_partitions(counts)
    )
    key_counts.pop(None, 0)
    return {
        hash_value: count
        for hash_value, count in key_counts.items()
        if count > threshold
    }, threshold
