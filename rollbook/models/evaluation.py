"""Evaluate how well scores predict review outcomes, and how much manual lookup they can save."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    least,
    lit,
    try_divide,
)

# Number of equal-width score bins.
BANDS = 100


def cumulative_gains(scores: DataFrame) -> DataFrame:
    """Compute cumulative gains by descending `score`, over rows with a non-null `actual`.

    Returns one row per score bin, with lower bound `min_score`. For a calibrated model, a bin's
    `mean_score` is close to its `hit_rate`. `workload` is the fraction of rows in this bin and all
    higher ones, and `recall` is the fraction of positives they contain.
    """
    bin_index = least(floor(col("score") * BANDS), lit(BANDS - 1))
    bins = (
        scores.filter(isnotnull("actual"))
        .groupBy((bin_index / BANDS).alias("min_score"))
        .agg(
            count("*").alias("row_count"),
            count_if("actual").alias("hits"),
            avg("score").alias("mean_score"),
        )
    )
    # Unpartitioned windows are safe here because they hold at most BANDS rows.
    cumulative_window = Window.orderBy(desc("min_score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_fractions = {
        name: try_divide(
            F.sum(count_col).over(cumulative_window),
            F.sum(count_col).over(total_window),
        )
        for name, count_col in {"workload": "row_count", "recall": "hits"}.items()
    }
    return bins.withColumns(
        {"hit_rate": col("hits") / col("row_count"), **cumulative_fractions}
    )
