"""Anomaly scoring of sign-ups against the ledger.

The score is histogram-based (Goldstein and Dengel, 2012). The rarer a feature value is in the
ledger, the higher its surprisal. A sign-up's score sums, in bits, each feature's surprisal in excess
of its entropy. A typical sign-up scores near 0, and each additional point halves the likelihood.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rollbook.models.traits import form_features
from rollbook.operators.intake import select_new_identities, add_warning_flags
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import Flag
from rollbook.sources.tables import read_tables
from rollbook.storage.scratch import materialize, stores_result


@stores_result
def surprise(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each sign-up's anomaly `score` and its top contributor (`top_trait`, `top_value`)."""
    hour = coalesce(F.hour("registered_at").cast("string"), lit(""))
    features = {**form_features(), "label": col("label"), "hour": hour}

    def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
        exploded = posexplode(array(*features)).alias("trait", "value")
        unpivoted = (
            fill_null_strings(df).withColumns(features).select(*id_columns, exploded)
        )
        return unpivoted.withColumn("key", xxhash64("trait", "value"))

    counts = materialize(unpivot_features(ledger).groupBy("trait", "key").count())
    signup_features = unpivot_features(signups, "signup_id")
    with_counts = salted_lookup_join(
        signup_features, counts, ["trait", "key"], spread_by="signup_id"
    )
    scored = with_counts.withColumn("bits", _excess_surprisal(counts, len(features)))
    # Duplicate rows have identical features, so take the max to count each feature once.
    bits = (F.max(when(col("trait") == i, col("bits"))) for i in range(len(features)))
    top_feature = F.min(struct(-col("bits"), "trait", "value"))
    return scored.groupBy("signup_id").agg(
        F.round(sum(bits), 6).alias("score"),
        lit(list(features))[top_feature["trait"]].alias("top_trait"),
        top_feature["value"].alias("top_value"),
    )


def unusual_signup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score `signups` against `ledger` and report whether intake would admit or flag each one.

    High-scoring sign-ups that are `admitted` but not `warned` are the ones worth reviewing.
    """
    signups, ledger = read_tables(spark, data_dir, "signups", "ledger")
    intake_status = add_warning_flags(
        select_new_identities(signups, ledger), fill_null_strings(ledger)
    ).select(
        "signup_id",
        lit(True).alias("admitted"),
        greatest(*(code.column for code in Flag)).alias("warned"),
    )
    return (
        surprise(signups, ledger)
        .join(intake_status, "signup_id", "left")
        .na.fill(False)
    )


def _excess_surprisal(counts: DataFrame, num_features: int) -> Column:
    """Return a value's surprisal in excess of the entropy of its `trait`, given its ledger `count`."""
    count = col("count")
    entropy = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
    # Safe to collect: one row per feature.
    unseen_scores = dict(
        counts.groupBy("trait").agg(log2(F.sum(count) + 1) - entropy).collect()
    )
    unseen_score = lit([unseen_scores.get(i, 0.0) for i in range(num_features)])[
        col("trait")
    ]
    return greatest(unseen_score - log2(coalesce(count, lit(0)) + 1), lit(0.0))
