"""Training, cross-validation, challenger and retraining jobs.

The feature table is split once (seeded, stratified); features are chosen
on training rows only; each candidate is a distributed MLlib fit.  Fold AUCs
are exact, computed with the same metric operator as every other score.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even
from churnwise.operators import metrics, models, registry, splits
from churnwise.operators.selection import standardize
from churnwise.plans.drift import baseline_and_current, detect_feature_drift
from churnwise.plans.features import build_churn_features, feature_table, feature_table_path
from churnwise.plans.modeling import selected_features
from churnwise.plans.scoring import record_run, serving_model
from churnwise.session import join_path, materialize, store_root, unique_suffix
from churnwise.sources import runs
from churnwise.sources.raw import ChurnTables
from churnwise.sources.schemas import FEATURES

LABEL = "churn_flag"


class Prepared:
    """The split feature table and the features chosen on its training rows."""

    def __init__(self, table: DataFrame, features: list[str] | None = None):
        split = splits.stratified_split(table.select("account_id", LABEL))
        self.table = materialize(table.join(split.select("account_id", "split"), "account_id"))
        self.train = self.table.where(F.col("split") == "train").drop("split")
        self.test = self.table.where(F.col("split") == "test").drop("split")
        self.features = features if features is not None else selected_features(self.train)


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    return Prepared(feature_table(spark, data_dir))


def _test_scores(model, test: DataFrame) -> DataFrame:
    return models.probabilities(model, test, ["account_id", LABEL]).select(
        "account_id", LABEL, F.col("p").alias("churn_probability"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn forest on training accounts and score the test accounts."""
    prep = prepare(spark, data_dir)
    model = models.fit("random_forest", prep.train, prep.features)
    _save(spark, model, "random_forest")
    return _test_scores(model, prep.test)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-trees classifier on training accounts and score the test
    accounts."""
    prep = prepare(spark, data_dir)
    model = models.fit("boosted_trees", prep.train, prep.features)
    _save(spark, model, "boosted_trees")
    return _test_scores(model, prep.test)


def _save(spark: SparkSession, model, name: str) -> str:
    from churnwise.session import join_path, unique_suffix

    path = join_path(store_root(spark), "models", f"{name}_{unique_suffix()}")
    model.write().overwrite().save(path)
    return path


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression with balanced weights on standardised features:
    one coefficient per kept feature plus the intercept."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    table = feature_table(spark, data_dir)
    # the correlation filter's default input is the whole feature table
    names = selected_features(table)
    scaled = standardize(table, names)
    data = models.balanced_weights(scaled)
    total_weight = data.agg(F.sum(models.WEIGHT)).first()[0]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(
        models.stable_partitions(data))
    lr = LogisticRegression(labelCol=LABEL, weightCol=models.WEIGHT,
                            regParam=1.0 / (models.LOGISTIC_C * total_weight),
                            elasticNetParam=0.0, standardization=False,
                            maxIter=models.LOGISTIC_MAX_ITER, tol=1e-10)
    fitted = lr.fit(vec)
    rows = [(n, float(c)) for n, c in zip(names, fitted.coefficients.toArray())]
    rows.append(("intercept", float(fitted.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _fold_auc(kind: str, folds: DataFrame, features: list[str], fold: int) -> tuple:
    train = folds.where(F.col("fold") != fold)
    held = folds.where(F.col("fold") == fold)
    model = models.fit(kind, train, features)
    scored = models.probabilities(model, held, ["account_id", LABEL])
    auc = metrics.roc_auc(scored, "p", LABEL).first()
    return (kind, fold, int(auc["positives"] + auc["negatives"]),
            float(auc["auc"]) if auc["auc"] is not None else None)


def cross_validate(prep: Prepared, folds_k: int = 5, candidates=models.CANDIDATES,
                   parallelism: int = 8) -> list[tuple]:
    """(model, fold, validation rows, AUC) for every candidate and fold.

    The fits are independent Spark jobs, submitted from a small thread pool so
    that iterative learners, whose time goes to many short jobs, overlap.
    """
    from concurrent.futures import ThreadPoolExecutor

    folds = splits.stratified_folds(prep.train.select("account_id", LABEL), folds=folds_k)
    data = materialize(prep.train.join(folds.select("account_id", "fold"), "account_id"))
    tasks = [(kind, fold) for kind in candidates for fold in range(folds_k)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda t: _fold_auc(t[0], data, prep.features, t[1]), tasks))
    return results


def cross_validate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated AUC of the three candidates on training accounts."""
    rows = cross_validate(prepare(spark, data_dir))
    return spark.createDataFrame(rows, "model string, fold int, validation_rows long, auc double")


def _select(cv: list[tuple]) -> tuple[str, dict]:
    import statistics

    summary = {}
    for kind in models.CANDIDATES:
        aucs = [a for k, _, _, a in cv if k == kind and a is not None]
        mean = round(statistics.fmean(aucs), 4) if aucs else 0.0
        std = round(statistics.pstdev(aucs), 4) if aucs else 0.0
        summary[kind] = (mean, std)
    best = max(models.CANDIDATES,
               key=lambda k: (summary[k][0], -models.CANDIDATES.index(k)))
    return best, summary


def train_churn_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Compare the candidates by cross-validated AUC, refit the best on all
    training rows, tune its threshold on test scores, evaluate, save the model
    and record a ``v3_<model>`` run."""
    store = store or store_root(spark)
    prep = prepare(spark, data_dir)
    cv = cross_validate(prep)
    best, summary = _select(cv)
    model = models.fit(best, prep.train, prep.features)
    scored = models.probabilities(model, prep.test, ["account_id", LABEL])
    curve = metrics.pr_curve(scored, "p", LABEL)
    threshold = float(metrics.best_threshold(curve).first()["threshold"])
    m = metrics.classification_metrics(scored, threshold, "p", LABEL).first()
    record_run(spark, data_dir, run_name=f"v3_{best}",
               metrics={"auc": m["auc"], "precision": m["precision"], "recall": m["recall"],
                        "f1": m["f1"], "accuracy": m["accuracy"], "threshold": threshold},
               params={"model_type": best, "cv_auc_mean": summary[best][0],
                       "data": data_dir},
               features=prep.features, registry_name=registry.TRAINING_NAME, model=model,
               store=store)
    rows = []
    for kind in models.CANDIDATES:
        sel = kind == best
        rows.append((kind, summary[kind][0], summary[kind][1], sel, len(prep.features),
                     threshold if sel else None, m["auc"] if sel else None,
                     m["precision"] if sel else None, m["recall"] if sel else None,
                     m["f1"] if sel else None, m["accuracy"] if sel else None))
    return spark.createDataFrame(rows, (
        "model string, cv_auc_mean double, cv_auc_std double, selected boolean, n_features int, "
        "threshold double, test_auc double, precision double, recall double, f1 double, "
        "accuracy double"))


def selected_model(spark: SparkSession, data_dir: str, store: str | None = None):
    """The model of the newest recorded training run on ``data_dir``; trained
    (and recorded) first when the run history holds none."""
    import json

    from pyspark.ml import PipelineModel

    store = store or store_root(spark)
    history = runs.run_history(spark, store, ChurnTables(spark, data_dir).model_runs)
    recorded = (history.where(F.col("run_name").startswith("v3_") & F.col("model_path").isNotNull())
                .orderBy(F.desc("start_time"), F.desc("run_id")).select("params", "model_path")
                .collect())
    for row in recorded:
        if json.loads(row["params"] or "{}").get("data") == data_dir:
            return PipelineModel.load(row["model_path"])
    train_churn_model(spark, data_dir, store)
    return selected_model(spark, data_dir, store)


def feature_importance_top(spark: SparkSession, data_dir: str, k: int = 20,
                           store: str | None = None) -> DataFrame:
    """The k most important features of the selected churn model (ties by name)."""
    model = selected_model(spark, data_dir, store)
    ranked = sorted(models.importances(model), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def challenger_metrics(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
                       threshold: float = 0.5):
    """Fit a challenger forest on the champion's features still present (all
    68 when the champion has none) and evaluate it on the test split."""
    landed = ChurnTables(spark, data_dir).model_runs
    champ = registry.champion_lookup(landed).first()
    names = None
    if champ["run_id"] is not None:
        row = landed.where(F.col("run_id") == champ["run_id"]).select("feature_names").first()
        names = list(row[0]) if row and row[0] else None
    table = table if table is not None else feature_table(spark, data_dir)
    features = [f for f in (names or FEATURES) if f in table.columns]
    prep = Prepared(table, features)
    model = models.fit("random_forest", prep.train, features)
    scored = models.probabilities(model, prep.test, ["account_id", LABEL])
    m = metrics.classification_metrics(scored, threshold, "p", LABEL).first()
    return model, features, m


def train_challenger(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """A challenger forest on the champion's features, evaluated on held-out accounts."""
    _, features, m = challenger_metrics(spark, data_dir, threshold=threshold)
    return spark.createDataFrame(
        [(len(features), float(threshold), m["auc"], m["precision"], m["recall"], m["f1"],
          m["accuracy"])],
        "n_features int, threshold double, auc double, precision double, recall double, "
        "f1 double, accuracy double")


def retrain_on_drift(spark: SparkSession, data_dir: str, store: str | None = None,
                     baseline=_dt.date(2024, 9, 30), current=_dt.date(2024, 12, 31)) -> DataFrame:
    """Skip on no drift; otherwise rebuild the feature table, train a
    challenger, compare it with the champion and promote or reject it."""
    store = store or store_root(spark)
    verdict = detect_feature_drift(spark, data_dir, baseline, current, store=store) \
        .first()["verdict"]
    schema = ("verdict string, action string, champion_auc double, challenger_auc double, "
              "improvement double")
    if verdict == "no_drift":
        record_run(spark, data_dir, run_name="no_drift_skipped", params={"verdict": verdict},
                   store=store)
        return spark.createDataFrame([(verdict, "skipped", None, None, None)], schema)
    # The drift test has built the tables of both dates from the same inputs.
    _, newest = baseline_and_current(spark, data_dir, baseline, current)
    build_churn_features(spark, data_dir, as_of=current, store=store, table=newest)
    rebuilt = spark.read.parquet(feature_table_path(store))
    champ = registry.champion_lookup(ChurnTables(spark, data_dir).model_runs).first()
    model, features, m = challenger_metrics(spark, data_dir, table=rebuilt)
    champion_auc = float(champ["auc"] or 0.0)
    challenger_auc = float(m["auc"])
    improvement = round(challenger_auc - champion_auc, 4)
    promoted = improvement > 0
    record_run(spark, data_dir, run_name="retrain_challenger" if promoted else "retrain_rejected",
               metrics={"auc": challenger_auc, "precision": m["precision"],
                        "recall": m["recall"], "f1": m["f1"], "accuracy": m["accuracy"],
                        "threshold": 0.5},
               params={"model_type": "random_forest", "verdict": verdict},
               features=features,
               registry_name=registry.PROMOTED_NAME if promoted else None,
               model=model if promoted else None, store=store)
    out = spark.createDataFrame(
        [(verdict, "promoted" if promoted else "rejected", champion_auc, challenger_auc,
          improvement)], schema)
    return out.select("verdict", "action", "champion_auc",
                      round_half_even(F.col("challenger_auc"), 4).alias("challenger_auc"),
                      round_half_even(F.col("improvement"), 4).alias("improvement"))


def serve_promoted_model(spark: SparkSession, data_dir: str, store: str | None = None,
                         baseline=_dt.date(2024, 9, 30), current=_dt.date(2024, 12, 31)) -> DataFrame:
    """Run the retraining loop, then score every account with the newest registered
    model, so that a promoted challenger serves next.

    The run history in ``store`` is continued.  Without one, a new history starts from
    the landed run table, in its own folder.
    """
    own = store or join_path(store_root(spark), "retraining", unique_suffix())
    landed = ChurnTables(spark, data_dir).model_runs
    runs.run_history(spark, own, landed)
    action = retrain_on_drift(spark, data_dir, own, baseline, current).first()["action"]
    history = runs.run_history(spark, own, landed)
    served = registry.latest_model(history).first()
    _, table = baseline_and_current(spark, data_dir, baseline, current)  # built for the drift test
    # models fitted for runs that came without one are shared by all jobs
    model = serving_model(spark, data_dir, store, table, history)
    scores = models.table_scores(models.probabilities(model, table, ["account_id"]), ["account_id"])
    return scores.select("*", F.lit(action).alias("action"), F.lit(served["model_name"]).alias("model_name"),
                         F.lit(served["version"]).cast("int").alias("version"))
