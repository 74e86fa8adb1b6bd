"""Churn classifiers on MLlib, and scoring with them.

Every model is an ``ml.Pipeline`` whose first stage assembles the model's
ordered feature list, so the list travels with the saved model and scoring
aligns any table to it.  Training input is hash-partitioned on the key into
a number of partitions set by its row count and sorted within them, so
seeded learners see the same rows in the same places on every run.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import request_band, round_half_even, table_band
from churnwise.operators.selection import class_weights

LABEL = "churn_flag"
WEIGHT = "weight"
ROWS_PER_PARTITION = 50_000
#: Boosted trees get a second partition beyond so many rows.
BOOSTED_ROWS = 100_000

# Learner settings of the three candidate churn models.
FOREST = {"numTrees": 300, "maxDepth": 5, "minInstancesPerNode": 5,
          "featureSubsetStrategy": "sqrt", "seed": 42}
BOOSTED = {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5, "subsamplingRate": 0.8,
           "featureSubsetStrategy": "0.8", "seed": 42,
           # A child weight of 3 is read as rows in a child.  A split must lower the loss by 1 in
           # all; MLlib asks for the gain of each row, so 1 is spread over ten thousand rows.
           "minInstancesPerNode": 3, "minInfoGain": 1e-4}
# Execution setting of the forest (it does not change the model): keep each
# row's node ids on the executors instead of shipping the trees each level.
# Boosted trees are shallow and rebuilt every round, where this costs more.
TREE_EXECUTION = {"cacheNodeIds": True}
LOGISTIC_C = 0.5
LOGISTIC_MAX_ITER = 1000

CANDIDATES = ["boosted_trees", "random_forest", "logistic_regression"]


def stable_partitions(df: DataFrame, key: str = "account_id",
                      partitions: int | None = None) -> DataFrame:
    """Hash partitioning on the key into a number of partitions set by the row
    count (about 50,000 rows each), sorted within partitions: the same rows
    always land in the same places, and small tables are not spread over
    many tiny tasks that iterative learners would schedule hundreds of times."""
    if partitions is None:
        rows = df.count()
        partitions = max(1, -(-rows // ROWS_PER_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def boosted_partitions(rows: int) -> int:
    """Partitions for boosted trees, growing with the square root of the rows.

    Every round passes over the rows several times, and each task of a pass reports to
    the driver.  With partitions of a fixed size these reports grow with the table, and
    starting the short tasks takes longer than their work.
    """
    return max(1, math.ceil(math.sqrt(rows / BOOSTED_ROWS)))


def aligned(table: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """The key columns and the model's features in its order; features the
    table lacks count as 0, other columns are dropped."""
    present = set(table.columns)
    return table.select(*keep, *[
        (F.col(f).cast("double") if f in present else F.lit(0.0)).alias(f) for f in features])


def balanced_weights(train: DataFrame) -> DataFrame:
    """Rows weighted n / (2 * class rows) (a two-row broadcast)."""
    w = class_weights(train, LABEL).select(LABEL, F.col("balanced_weight").alias(WEIGHT))
    return train.join(F.broadcast(w), LABEL, "left")


def positive_weights(train: DataFrame) -> DataFrame:
    """Positives weighted by negatives / positives, negatives by 1."""
    w = class_weights(train, LABEL).select(LABEL, "scale_pos_weight")
    return train.join(F.broadcast(w), LABEL, "left").withColumn(
        WEIGHT, F.when(F.col(LABEL) == 1, F.coalesce("scale_pos_weight", F.lit(1.0)))
        .otherwise(F.lit(1.0))).drop("scale_pos_weight")


def estimator(kind: str, features: list[str], n_rows_weight: float | None = None,
              overrides: dict | None = None) -> Pipeline:
    """An unfitted pipeline: assemble the features, then the learner."""
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    o = overrides or {}
    if kind == "random_forest":
        learner = RandomForestClassifier(labelCol=LABEL, weightCol=WEIGHT,
                                         **{**FOREST, **TREE_EXECUTION, **o})
        return Pipeline(stages=[assemble, learner])
    if kind == "boosted_trees":
        learner = GBTClassifier(labelCol=LABEL, weightCol=WEIGHT, **{**BOOSTED, **o})
        return Pipeline(stages=[assemble, learner])
    if kind == "logistic_regression":
        scale = StandardScaler(inputCol="features", outputCol="scaled", withMean=True,
                               withStd=True)
        reg = 1.0 / (LOGISTIC_C * (n_rows_weight or 1.0))
        learner = LogisticRegression(labelCol=LABEL, weightCol=WEIGHT, featuresCol="scaled",
                                     regParam=reg, elasticNetParam=0.0, standardization=False,
                                     maxIter=o.get("maxIter", LOGISTIC_MAX_ITER), tol=1e-9)
        return Pipeline(stages=[assemble, scale, learner])
    raise ValueError(f"unknown model kind {kind!r}")


def weighted(kind: str, train: DataFrame) -> DataFrame:
    return positive_weights(train) if kind == "boosted_trees" else balanced_weights(train)


def fit(kind: str, train: DataFrame, features: list[str],
        overrides: dict | None = None) -> PipelineModel:
    """Fit a candidate on the training rows (key, label and features).

    The prepared rows are persisted for the fit, since the learners pass
    over them many times, and released afterwards.
    """
    from pyspark import StorageLevel

    data = weighted(kind, aligned(train, features, ["account_id", LABEL]))
    data = stable_partitions(data, partitions=boosted_partitions(data.count()) if kind == "boosted_trees" else None)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total_weight = None
        if kind == "logistic_regression":
            total_weight = data.agg(F.sum(WEIGHT)).first()[0]
        return estimator(kind, features, total_weight, overrides).fit(data)
    finally:
        data.unpersist()


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list a fitted pipeline assembles."""
    return list(model.stages[0].getInputCols())


def probabilities(model: PipelineModel, table: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the unrounded churn probability ``p``."""
    data = aligned(table, model_features(model), keep)
    scored = model.transform(data)
    return scored.select(*keep, vector_to_array("probability")[1].alias("p"))


def calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising function of a classifier's churn probability that is closest to the labels.

    Fit it on rows that the classifier has not learned from.  It is learned in all
    partitions; only the steps that these find are joined on the driver.
    """
    return IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol=LABEL,
                              predictionCol="calibrated_probability").fit(scored)


def table_scores(probs: DataFrame, keep: list[str]) -> DataFrame:
    """Rounded probability, prediction at 0.5 and the table risk band."""
    return probs.select(*keep, round_half_even(F.col("p"), 4).alias("churn_probability"),
                        (F.col("p") >= 0.5).cast("int").alias("churn_prediction"),
                        table_band(F.col("p")).alias("risk_level"))


def request_scores(probs: DataFrame, keep: list[str]) -> DataFrame:
    """Rounded probability, prediction at 0.5 and the request risk band."""
    return probs.select(*keep, round_half_even(F.col("p"), 4).alias("churn_probability"),
                        (F.col("p") >= 0.5).cast("int").alias("churn_prediction"),
                        request_band(F.col("p")).alias("risk_level"))


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Tree importances, or absolute coefficients for logistic regression."""
    names = model_features(model)
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = last.featureImportances.toArray()
    else:
        values = [abs(v) for v in last.coefficients.toArray()]
    return [(n, float(v)) for n, v in zip(names, values)]


def params_of(params_json: str | None) -> dict:
    try:
        return json.loads(params_json or "{}")
    except ValueError:
        return {}


def registered_kind(params: dict) -> tuple[str, dict]:
    """Learner and settings recorded with a registered run."""
    model_type = params.get("model_type", "random_forest")
    depth = int(params.get("max_depth", 5))
    rounds = int(params.get("n_estimators", 300))
    seed = int(params.get("seed", 42))
    if model_type == "xgboost":
        return "boosted_trees", {"maxIter": rounds, "maxDepth": depth, "seed": seed}
    if model_type == "logistic_regression":
        return "logistic_regression", {}
    return "random_forest", {"numTrees": rounds, "maxDepth": depth, "seed": seed}
