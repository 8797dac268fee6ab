"""Distinct counts, heavy hitters, overlaps and quantiles from Spark's built-in sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from rollbook.functions.clock import elapsed_seconds
from rollbook.functions.text import mailbox_name
from rollbook.operators.intake import is_tagged, tag_signups
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import is_new
from rollbook.schema import IDENTITY_KEY
from rollbook.sources.tables import read_table, read_tables
from rollbook.storage.scratch import materialize, stores_result

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# With 2^17 hashes, an overlap is within 10%, or 0.2% of the two set sizes, at five standard errors.
_THETA_BITS = 17
# With this many counters, the count error is less than 1 in 4,000 rows.
_TRACKED_MAILBOXES = 10_000
# Midpoint between the frequency that must be reported (1/1000) and the one that must not (1/2000).
_FREQUENT_SHARE = 0.00075
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Per-task sketches are first merged into this many groups, so that no single task has to merge
# every sketch from a large scan.
_MERGE_GROUPS = 256
# Block size for pairwise tag comparison. A full sketch takes up to 1 MB.
_TAGS_PER_BLOCK = 32


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")


def estimate_monthly_patrons(ledger: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct mailbox counts for each intake month."""
    valid_rows = ledger.filter(isnotnull("processed") & (col("email_local") != ""))
    monthly_sketches = (
        valid_rows.groupBy(trunc("processed", "month").alias("month"), _merge_group())
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("email_local", _HLL_BITS).alias("sketch"),
        )
        .groupBy("month")
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
    )
    # The unpartitioned window holds only one sketch per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        date_format("month", "yyyy-MM").alias("intake_month"),
        "row_count",
        hll_sketch_estimate("sketch").alias("patrons"),
        hll_sketch_estimate(cumulative_sketch).alias("patrons_to_date"),
    )


def approx_distinct_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patron growth in `ledger` without shuffling mailbox names."""
    return estimate_monthly_patrons(read_table(spark, data_dir, "ledger"))


def estimate_frequent_mailboxes(signups: DataFrame) -> DataFrame:
    """Return all mailbox names with at least 1/1000 of the sign-ups, and none below 1/2000."""
    mailboxes = signups.select("signup_id", mailbox_name("email").alias("email_local"))
    deduped = mailboxes.filter(col("email_local") != "").distinct()
    max_items = lit(_TRACKED_MAILBOXES)
    sketch = call_function("approx_top_k_accumulate", col("email_local"), max_items)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items)
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        deduped.groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Without a grouping key, approx_top_k_combine fails in any task that gets no rows.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_k), "total")
        .filter(col("count") >= col("total") * _FREQUENT_SHARE)
        .toDF("email_local", "signup_estimate", "total_signups")
    )


def approx_frequent_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared and generic mailboxes in `signups` that cause many REPEATED_EMAIL warnings."""
    return estimate_frequent_mailboxes(read_table(spark, data_dir, "signups"))


@stores_result
def tag_overlaps(signups: DataFrame) -> DataFrame:
    """Estimate the distinct identity counts and intersection size for each pair of file tags.

    The sign-ups are scanned once to build one theta sketch per tag. The sketches are compared in a
    blocked self-join, so each is shuffled once per block rather than once per other tag.
    """
    sketches = (
        tag_signups(signups)
        .filter(is_tagged())
        .groupBy("batch_id", _merge_group())
        .agg(theta_sketch_agg(xxhash64(*IDENTITY_KEY), _THETA_BITS).alias("sketch"))
        .groupBy("batch_id")
        .agg(theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )
    tags = with_global_row_number(materialize(sketches), ["batch_id"], "place")
    tags = tags.select(
        "batch_id", "sketch", F.ceil(col("place") / _TAGS_PER_BLOCK).alias("own")
    )
    block = col("own")
    last_block = lit(ceil(tags.count() / _TAGS_PER_BLOCK))
    left = tags.select("*", explode(sequence(block, last_block))).toDF(
        "batch_a", "a", "i", "j"
    )
    right = tags.select("*", explode(sequence(lit(1), block))).toDF(
        "batch_b", "b", "j", "i"
    )
    pairs = left.join(right, ["i", "j"]).filter(col("batch_a") < col("batch_b"))
    return pairs.select(
        "batch_a",
        "batch_b",
        theta_sketch_estimate("a").alias("identities_a"),
        theta_sketch_estimate("b").alias("identities_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared"),
    )


def approx_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batch overlap in `signups` to detect files resent under a different tag."""
    return tag_overlaps(read_table(spark, data_dir, "signups"))


def estimate_review_wait_quantiles(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Estimate per-label quantiles of the time from a new record's sign-up to its first edit."""
    registered_at = col("registered_at")
    first_edited_at = col("first_look")
    first_edits = edits.groupBy("row_id").agg(F.min("edited_at").alias("first_look"))
    wait_times = (
        fill_null_strings(ledger.filter(is_new()))
        .join(first_edits, "row_id")
        .filter(first_edited_at >= registered_at)
        .select("label", elapsed_seconds(registered_at, first_edited_at).alias("wait"))
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "wait", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return wait_times.groupBy("label").agg(
        count("*").alias("row_count"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new patrons in `ledger` wait for their first edit in `review_edits`."""
    return estimate_review_wait_quantiles(
        *read_tables(spark, data_dir, "ledger", "review_edits")
    )
