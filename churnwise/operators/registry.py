"""The model run history as a table: champion lookup, serving model choice,
version history and promotion decisions.

The run history is small (one row per training run), so the orderings here
are bounded top-k sorts, not scans of growing data.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even

TRAINING_EXPERIMENT = "churn_prediction"
#: Registry names tried in order when choosing the model to serve.
SERVING_NAMES = ["churn_predictor", "churn_xgboost"]
#: Name under which a promoted challenger is registered.
PROMOTED_NAME = "churn_predictor"
TRAINING_NAME = "churn_xgboost"


def champion_lookup(runs: DataFrame, experiment: str = TRAINING_EXPERIMENT,
                    recent: int = 20) -> DataFrame:
    """The newest valid, non-retraining run among the latest ``recent`` runs of
    the experiment; a row of zeros (run name ``none``) when there is none."""
    latest = (runs.where(F.col("experiment") == experiment)
              .orderBy(F.desc("start_time"), F.desc("run_id")).limit(recent))
    valid = latest.where(~F.col("run_name").startswith("retrain")
                         & ~F.col("run_name").startswith("no_drift")
                         & F.col("auc").isNotNull() & (F.col("auc") > 0))
    best = valid.agg(F.max_by(F.struct("run_id", "run_name", "auc", "f1", "precision", "recall"),
                              F.struct("start_time", "run_id")).alias("c"))
    c = F.col("c")
    return best.select(
        c.getField("run_id").alias("run_id"),
        F.coalesce(c.getField("run_name"), F.lit("none")).alias("run_name"),
        *[F.coalesce(c.getField(m), F.lit(0.0)).alias(m)
          for m in ("auc", "f1", "precision", "recall")])


def latest_model(runs: DataFrame, names: list[str] = SERVING_NAMES) -> DataFrame:
    """The newest registered version under the first name that has any; one row
    (none when no name has a version)."""
    registered = runs.where(F.col("model_name").isin(*names) & F.col("version").isNotNull())
    priority = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    saved = ["model_path"] if "model_path" in runs.columns else []
    best = registered.agg(F.max_by(
        F.struct("model_name", "version", "run_id", "start_time", "feature_names", "params", *saved),
        F.struct((-priority[F.col("model_name")]).alias("p"), F.col("version"),
                 F.col("start_time"), F.col("run_id"))).alias("m"))
    return best.where(F.col("m").isNotNull()).select("m.*")


def model_history(runs: DataFrame) -> DataFrame:
    """Quality metrics per registered (name, version), latest run winning, with
    the release order over time."""
    registered = runs.where(F.col("model_name").isNotNull() & F.col("version").isNotNull())
    per_version = registered.groupBy("model_name", "version").agg(F.max_by(
        F.struct("run_id", "run_name", "start_time", "auc", "precision", "recall", "f1"),
        F.struct("start_time", "run_id")).alias("r")).select("model_name", "version", "r.*")
    # one row per registered version: the registry is small and bounded
    order = Window.orderBy(F.asc("start_time"), F.asc("run_id"))
    return per_version.withColumn("release_order", F.row_number().over(order).cast("int")) \
        .select("model_name", "version", "release_order", "run_name", "start_time", "auc",
                "precision", "recall", "f1")


def promotion_decision(champion: DataFrame, challenger_auc: float) -> DataFrame:
    """Promote only when the rounded challenger AUC is strictly higher."""
    ch = round_half_even(F.lit(float(challenger_auc)), 4)
    return champion.select(
        F.col("run_id").alias("champion_run_id"), F.col("auc").alias("champion_auc"),
        ch.alias("challenger_auc"),
        round_half_even(ch - F.col("auc"), 4).alias("improvement"),
        (ch > F.col("auc")).alias("promoted"))


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_row(experiment: str, run_name: str, metrics: dict | None, params: dict | None,
            features: list[str] | None, model_name: str | None, version: int | None,
            model_path: str | None) -> dict:
    """A run-history row for one outcome."""
    m = metrics or {}
    return {
        "run_id": new_run_id(), "experiment": experiment, "run_name": run_name,
        "start_time": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        "model_name": model_name, "version": version,
        "auc": m.get("auc"), "precision": m.get("precision"), "recall": m.get("recall"),
        "f1": m.get("f1"), "accuracy": m.get("accuracy"), "threshold": m.get("threshold"),
        "feature_names": list(features) if features is not None else None,
        "params": json.dumps(params or {}, sort_keys=True), "model_path": model_path,
    }
