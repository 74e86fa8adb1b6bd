"""Champion against challenger on the same accounts, which neither has learnt from.

A stored AUC comes from another day's accounts.  Here both models score today's test
accounts, and the standard error says how far their difference can be chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even
from churnwise.operators import metrics, models, registry
from churnwise.plans.features import feature_table
from churnwise.plans.scoring import record_run
from churnwise.plans.training import LABEL, Prepared
from churnwise.session import materialize, store_root
from churnwise.sources.raw import ChurnTables
from churnwise.sources.schemas import FEATURES


def _learner(run_name: str) -> str:
    """The kind of model that a run of this name trained."""
    if run_name.endswith("xgboost"):
        return "xgboost"
    return "logistic_regression" if run_name == "v3_logistic_regression" else "random_forest"


def champion_rematch(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Both models' probabilities for every test account, with their AUCs and the verdict on all rows.

    The champion is fitted anew with its run's settings, the challenger is a forest on
    the champion's features; both learn from the same training accounts.  The outcome is
    recorded with the challenger, which is registered if its AUC is strictly greater.
    """
    store = store or store_root(spark)
    landed = ChurnTables(spark, data_dir).model_runs
    named = registry.champion_lookup(landed).first()["run_id"]
    champion = landed.where(F.col("run_id") == named).first() if named else None
    table = feature_table(spark, data_dir)
    listed = list(champion["feature_names"] or FEATURES) if champion else FEATURES
    features = [f for f in listed if f in table.columns] or FEATURES
    prep = Prepared(table, features)
    challenger = models.fit("random_forest", prep.train, features)
    keep = ["account_id", LABEL]
    scored = models.probabilities(challenger, prep.test, keep).withColumnRenamed("p", "challenger_probability")
    if champion:
        settings = models.params_of(champion["params"]) | {"model_type": _learner(champion["run_name"])}
        kind, overrides = models.registered_kind(settings)
        model = models.fit(kind, prep.train, listed, overrides)
        own = models.probabilities(model, prep.test, ["account_id"]).withColumnRenamed("p", "champion_probability")
        scored = scored.join(own, "account_id")
    else:
        scored = scored.withColumn("champion_probability", F.lit(None).cast("double"))
    scored = materialize(scored)
    found = metrics.paired_auc(scored, "champion_probability", "challenger_probability", LABEL).select(
        round_half_even(F.coalesce("first_auc", F.lit(0.0)), 4).alias("champion_auc"),
        round_half_even(F.coalesce("second_auc", F.lit(0.0)), 4).alias("challenger_auc"), "standard_error").withColumn(
        "improvement", round_half_even(F.col("challenger_auc") - F.col("champion_auc"), 4)).first()
    promoted = found["challenger_auc"] > found["champion_auc"]
    measured = metrics.classification_metrics(scored, 0.5, "challenger_probability", LABEL).first()
    record_run(spark, data_dir, run_name="retrain_challenger" if promoted else "retrain_rejected",
               metrics={m: measured[m] for m in ("auc", "precision", "recall", "f1", "accuracy")} | {"threshold": 0.5},
               params={"model_type": "random_forest", "champion_run_id": named}, features=features,
               registry_name=registry.PROMOTED_NAME if promoted else None, model=challenger, store=store)
    return scored.select(
        "account_id", F.col(LABEL).cast("int").alias(LABEL), "champion_probability", "challenger_probability",
        *[F.lit(found[c]).cast("double").alias(c) for c in ("champion_auc", "challenger_auc", "improvement", "standard_error")],
        F.lit(promoted).alias("promoted"))
