"""Predict review outcomes for new records.

Each `*_scores` function trains a model, saves it to `model_path` and scores with the saved model.
The corresponding query joins the scores to the actual review outcomes, held out from training.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from rollbook.models.classifier import score, train
from rollbook.models.evaluation import cumulative_gains
from rollbook.models.traits import (
    FeatureColumns,
    form_features,
    warning_features,
    with_shared_key_features,
)
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import is_new
from rollbook.policy import GRADUATED, NO, YES
from rollbook.sources.tables import read_tables
from rollbook.storage.scratch import materialize, create_scratch_folder

DEFAULT_REMOVAL_CUTOFF = date(2025, 11, 18)


def alumni_scores(ledger: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that each new record belongs to a graduate.

    Trains on previously reviewed records with a known graduation status. The `label` column is not
    a feature: it has been corrected on those records and would leak the target.
    """
    target = when(~is_new(), _is_graduate())
    return _train_and_score(
        fill_null_strings(ledger), form_features(), target, is_new(), model_path
    )


def duplicate_scores(ledger: DataFrame, model_path: str) -> DataFrame:
    """Predict each new record's duplicate account probability, training on reviewed records."""
    df, shared_key_features = with_shared_key_features(fill_null_strings(ledger))
    features = {**form_features(), **warning_features(), **shared_key_features}
    return _train_and_score(
        df, features, when(~is_new(), _has_duplicate()), is_new(), model_path
    )


def removal_scores(
    ledger: DataFrame, reviewed: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict deletion probability for new records from `cutoff` on, training on earlier ones."""
    df, shared_key_features = with_shared_key_features(fill_null_strings(ledger))
    retained = reviewed.select("row_id", lit(True).alias("_kept"))
    df = df.filter(is_new()).join(retained, "row_id", "left")
    features = {
        **form_features(),
        **warning_features(),
        **shared_key_features,
        "label": col("label"),
    }
    before_cutoff = (col("processed") < lit(cutoff)).eqNullSafe(True)
    return _train_and_score(
        df, features, when(before_cutoff, isnull("_kept")), ~before_cutoff, model_path
    )


def predict_alumni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which new `ledger` records are graduates, beyond those identifiable by address."""
    ledger, reviewed = read_tables(spark, data_dir, "ledger", "reviewed")
    actual = reviewed.select("row_id", _is_graduate().alias("actual"))
    return alumni_scores(ledger, _model_path(spark)).join(actual, "row_id", "left")


def alumni_score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many graduates are found by reviewing only the top `predict_alumni` scores."""
    return cumulative_gains(predict_alumni(spark, data_dir))


def predict_duplicate_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new `ledger` records to prioritize duplicate account lookups."""
    ledger, reviewed = read_tables(spark, data_dir, "ledger", "reviewed")
    actual = reviewed.select("row_id", _has_duplicate().alias("actual"))
    return duplicate_scores(ledger, _model_path(spark)).join(actual, "row_id", "left")


def predict_removal(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_REMOVAL_CUTOFF
) -> DataFrame:
    """Predict which of the latest `ledger` records reviewers will delete."""
    ledger, reviewed = read_tables(spark, data_dir, "ledger", "reviewed")
    retained = reviewed.select("row_id", lit(False).alias("actual"))
    scores = removal_scores(ledger, reviewed, cutoff, _model_path(spark))
    return scores.join(retained, "row_id", "left").na.fill(True)


def _train_and_score(
    df: DataFrame,
    features: FeatureColumns,
    target: Column,
    to_score: Column,
    model_path: str,
) -> DataFrame:
    """Train on rows with a non-null `target`, and score those where `to_score` is true."""
    features_df = materialize(
        df.select(
            "row_id",
            target.alias("target"),
            to_score.alias("to_score"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    train(features_df.filter(isnotnull("target")), list(features), model_path)
    unscored = features_df.filter("to_score").select("row_id", *features)
    return score(unscored, model_path).select("row_id", "score")


def _is_graduate() -> Column:
    return when(col("grad_year") != "", col("grad_year") == GRADUATED)


def _has_duplicate() -> Column:
    return when(col("has_duplicate").isin(YES, NO), col("has_duplicate") == YES)


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
