"""Model registry, serving and scoring jobs.

The registry table names the served model (name, version, feature list and
learner settings).  Its artifact is saved in the store under the run id the
first time it is needed — fitted on the training split of the current
feature table with the recorded settings when no artifact exists — and
loaded from there afterwards, so a job loads the model once and every job
scores with the same model.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnwise.functions.expressions import request_band, table_band
from churnwise.operators import models, registry, splits
from churnwise.plans.features import feature_table
from churnwise.session import join_path, store_root
from churnwise.sources import runs
from churnwise.sources.raw import ChurnTables
from churnwise.sources.schemas import FEATURES, TREND_FEATURES

KEY = ["account_id"]


# ---------------------------------------------------------------------------
# registry
# ---------------------------------------------------------------------------

def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current champion's metrics from the latest 20 training runs."""
    return registry.champion_lookup(ChurnTables(spark, data_dir).model_runs)


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model to serve: newest version under the preferred registry name."""
    return registry.latest_model(ChurnTables(spark, data_dir).model_runs).select(
        "model_name", "version", "run_id", "start_time", "feature_names")


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of every registered model version over time."""
    return registry.model_history(ChurnTables(spark, data_dir).model_runs)


def promotion_decision(spark: SparkSession, data_dir: str,
                       challenger_auc: float = 0.6352) -> DataFrame:
    """Whether a challenger AUC beats the champion's (strictly)."""
    return registry.promotion_decision(champion_lookup(spark, data_dir), challenger_auc)


def record_run(spark: SparkSession, data_dir: str, experiment: str = "churn_prediction",
               run_name: str = "no_drift_skipped", metrics: dict | None = None,
               params: dict | None = None, features: list[str] | None = None,
               registry_name: str | None = None, model: PipelineModel | None = None,
               store: str | None = None) -> DataFrame:
    """Append one outcome to the stored run history; register a version when
    a registry name is given, and save the model with its path in the row."""
    store = store or store_root(spark)
    history = runs.run_history(spark, store, ChurnTables(spark, data_dir).model_runs)
    version = runs.claim_version(spark, store, history, registry_name) if registry_name else None
    row = registry.run_row(experiment, run_name, metrics,
                           params if params is not None else
                           ({"verdict": "no_drift"} if run_name == "no_drift_skipped" else {}),
                           features, registry_name, version, None)
    if model is not None:
        path = join_path(store, "models", row["run_id"])
        model.write().overwrite().save(path)
        row["model_path"] = path
    appended = runs.append_run(spark, store, row)
    return appended.select("run_id", "experiment", "run_name", "start_time", "model_name",
                           "version")


# ---------------------------------------------------------------------------
# serving model
# ---------------------------------------------------------------------------

def _fingerprint(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def serving_model(spark: SparkSession, data_dir: str, store: str | None = None,
                  table: DataFrame | None = None, history: DataFrame | None = None) -> PipelineModel:
    """The serving model of ``history`` (by default the landed run table).

    A model saved with its run is loaded; for a run without one, a model is fitted
    with the run's settings and saved in the store on first use."""
    store = store or store_root(spark)
    if history is None:
        history = ChurnTables(spark, data_dir).model_runs
    info = registry.latest_model(history).first()
    if info is None:
        raise LookupError("the run history registers no model version")
    if "model_path" in info and info["model_path"]:
        return PipelineModel.load(info["model_path"])
    from churnwise.session import unique_suffix
    from churnwise.sources import store as stored

    folder = join_path(store, "models", f"{info['run_id']}_{_fingerprint(data_dir)}")
    found = stored.complete_copy(spark, folder, "_complete/_SUCCESS")
    if found is not None:
        return PipelineModel.load(found)
    ft = table if table is not None else feature_table(spark, data_dir)
    features = list(info["feature_names"] or FEATURES)
    kind, overrides = models.registered_kind(models.params_of(info["params"]))
    split = splits.stratified_split(ft.select("account_id", "churn_flag"))
    train = ft.join(split.where(F.col("split") == "train").select("account_id"), "account_id",
                    "left_semi")
    model = models.fit(kind, train, features, overrides)
    # each fit saves its own copy; readers take only copies marked complete
    path = join_path(folder, unique_suffix())
    model.write().save(path)
    stored.mark_complete(spark, path)
    return model


def _account_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = feature_table(spark, data_dir)
    model = serving_model(spark, data_dir, table=ft)
    return models.probabilities(model, ft, KEY)


def score_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account scored: probability, prediction at 0.5 and table risk band."""
    return models.table_scores(_account_probabilities(spark, data_dir), KEY)


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's probability under both risk-band rules."""
    p = _account_probabilities(spark, data_dir)
    return p.select("account_id", F.col("p").alias("churn_probability"),
                    request_band("p").alias("request_band"), table_band("p").alias("table_band"))


def score_accounts(spark: SparkSession, data_dir: str,
                   account_ids: list[str] | None = None) -> DataFrame:
    """Chosen accounts scored with the request rule; unknown ids give no row.
    Without a list, every account of the accounts table is chosen."""
    ft = feature_table(spark, data_dir)
    if account_ids is None:
        chosen = ChurnTables(spark, data_dir).accounts.select("account_id")
    else:
        chosen = spark.createDataFrame([(a,) for a in set(account_ids)], "account_id string")
    picked = ft.join(chosen.distinct(), "account_id", "left_semi")
    model = serving_model(spark, data_dir, table=ft)
    scored = models.request_scores(models.probabilities(model, picked, KEY), KEY)
    return scored.select("account_id", F.col("churn_probability").alias("probability"),
                         F.col("churn_prediction").alias("prediction"),
                         F.col("risk_level").alias("risk"))


# ---------------------------------------------------------------------------
# scoring requests
# ---------------------------------------------------------------------------

FEATURE_STRUCT = StructType([StructField(f, DoubleType()) for f in FEATURES]
                            + [StructField("_corrupt", StringType())])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _record(text):
    return F.struct(F.json_object_keys(text).alias("keys"),
                    F.from_json(text, FEATURE_STRUCT, JSON_OPTIONS).alias("v"))


def _record_ok(rec):
    keys, v = rec.getField("keys"), rec.getField("v")
    checks = [keys.isNotNull(), v.getField("_corrupt").isNull()]
    for f in FEATURES:
        value = v.getField(f)
        good = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        checks.append(~F.array_contains(keys, f) | good)
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def _record_map(rec):
    keys, v = rec.getField("keys"), rec.getField("v")
    full = F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]),
                             F.array(*[v.getField(f) for f in FEATURES]))
    return F.map_filter(full, lambda k, _: F.array_contains(keys, k))


def _is_object(value):
    return F.schema_of_variant(value).startswith("OBJECT")


def parsed_requests(requests: DataFrame, distinct: bool = True) -> DataFrame:
    """Requests with their records parsed and an ``accepted`` flag.

    Copies of a request collapse to one row if ``distinct``.  Validation happens
    inside each row with higher-order functions over the record array.
    """
    one = requests.dropDuplicates(["request_id"]) if distinct else requests
    payload = F.col("payload")
    # Within brackets, strict JSON of one value is an array of one: text after it, or more values, show.
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    alone = (_is_object(F.try_variant_get(whole, "$[0]", "variant"))
             & F.try_variant_get(whole, "$[1]", "variant").isNull())
    customers = F.try_variant_get(whole, "$[0].customers", "array<variant>")
    strict = alone & ((F.col("channel") == "single") | F.forall(customers, _is_object))
    batch = F.from_json(payload, "struct<customers: array<string>>", JSON_OPTIONS)
    is_object = F.json_object_keys(payload).isNotNull()
    texts = (F.when(F.col("channel") == "single", F.when(is_object, F.array(payload)))
             .when(F.col("channel") == "batch",
                   F.when(is_object & F.array_contains(F.json_object_keys(payload), "customers"),
                          batch.getField("customers"))))
    records = F.transform(texts, _record)
    ok = F.coalesce(F.forall(records, _record_ok), F.lit(False)) & texts.isNotNull() & F.coalesce(strict, F.lit(False))
    return one.select("request_id", "received_at", "channel", "payload",
                      records.alias("records"), ok.alias("accepted"))


def request_records(parsed: DataFrame) -> DataFrame:
    """One row per record of an accepted request, with its feature map."""
    return parsed.where("accepted").select(
        "request_id", "channel", "received_at",
        F.posexplode("records").alias("record_index", "rec")).select(
        "request_id", F.col("record_index").cast("int"), "channel", "received_at",
        _record_map(F.col("rec")).alias("features"))


def rejects_path(store: str) -> str:
    return join_path(store, "rejects", "scoring_requests")


def parse_scoring_requests(spark: SparkSession, data_dir: str,
                           store: str | None = None) -> DataFrame:
    """Typed records of accepted scoring requests; rejected requests are
    written with their payload to the rejects table."""
    store = store or store_root(spark)
    parsed = parsed_requests(ChurnTables(spark, data_dir).scoring_requests).cache()
    parsed.where(~F.col("accepted")).select("request_id", "received_at", "channel", "payload") \
        .write.mode("overwrite").parquet(rejects_path(store))
    return request_records(parsed)


def with_defaults(records: DataFrame, keep: list[str]) -> DataFrame:
    """Wide rows with every model feature: the record's value, else 1.0 for the
    trend ratios and 0 for everything else."""
    feats = F.col("features")
    return records.select(*keep, *[
        F.coalesce(feats.getItem(f), F.lit(1.0 if f in TREND_FEATURES else 0.0)).alias(f)
        for f in FEATURES])


def apply_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 68 features of every parsed record, absent ones at their defaults."""
    from churnwise.operators.features import feature_rows

    records = request_records(parsed_requests(ChurnTables(spark, data_dir).scoring_requests))
    wide = with_defaults(records, ["request_id", "record_index"])
    return feature_rows(wide, keep=("request_id", "record_index")).select(
        "request_id", "record_index", "feature", "value")


def score_records(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parsed scoring records scored with the serving model (request rule)."""
    keep = ["request_id", "record_index"]
    records = request_records(parsed_requests(ChurnTables(spark, data_dir).scoring_requests))
    model = serving_model(spark, data_dir, store)
    return models.request_scores(models.probabilities(model, with_defaults(records, keep),
                                                      keep), keep)


def score_batch_summary(spark: SparkSession, data_dir: str,
                        store: str | None = None) -> DataFrame:
    """Per accepted batch request: customers scored and high-risk customers."""
    keep = ["request_id", "record_index"]
    parsed = parsed_requests(ChurnTables(spark, data_dir).scoring_requests)
    batches = parsed.where(F.col("accepted") & (F.col("channel") == "batch"))
    model = serving_model(spark, data_dir, store)
    records = request_records(batches)
    scored = models.request_scores(models.probabilities(model, with_defaults(records, keep),
                                                        keep), keep)
    high = scored.groupBy("request_id").agg(
        F.count_if(F.col("risk_level") == "high").alias("high_risk_count"))
    return batches.select("request_id", F.size("records").cast("int").alias("total_customers")) \
        .join(high, "request_id", "left").select(
        "request_id", "total_customers",
        F.coalesce("high_risk_count", F.lit(0)).cast("int").alias("high_risk_count"))
