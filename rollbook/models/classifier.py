"""Logistic regression with feature hashing, which needs no vocabulary and handles unseen values."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rollbook.storage.scratch import materialize, scratch_scope

HASH_BUCKETS = 2**14
# Precision of the Gaussian prior (L2 penalty) on each coefficient. It matters less with more data.
PRIOR_PRECISION = 8.0
# Each iteration is a Spark job, and further iterations lower the loss by only about a thousandth.
MAX_ITERATIONS = 30


@scratch_scope()
def train(
    examples: DataFrame,
    traits: Sequence[str],
    model_path: str,
    iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit and save a model that predicts the boolean `target` from the feature columns `traits`.

    Identical examples are aggregated into one weighted row, so each iteration scans the distinct
    combinations rather than every record. Training stops at convergence or after `iterations`.
    """
    target = col("target").cast("double").alias("target")
    weighted = examples.groupBy(*traits, target).agg(
        count("*").cast("double").alias("weight")
    )
    # A pseudocount of 0.5 per class keeps the fit well defined for single-class or empty input.
    pseudocounts = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("target"), lit(0.5).alias("weight")
    )
    training_df = materialize(
        weighted.unionByName(pseudocounts, allowMissingColumns=True)
    )
    total_weight = training_df.select(F.sum("weight")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(traits), outputCol="features", numFeatures=HASH_BUCKETS
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(training_df).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add a `score` column with the saved model's predicted probability of the positive class."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
