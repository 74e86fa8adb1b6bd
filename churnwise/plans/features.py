"""Feature jobs: per-group feature tables, the assembled churn feature table,
its stored snapshot, monthly backtest snapshots and the revenue-at-risk list."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.session import join_path, store_root
from churnwise.sources.raw import ChurnTables


FEATURE_INPUTS = ["accounts", "subscriptions", "feature_usage", "support_tickets"]
FEATURE_CODE = ["operators/features.py", "functions/expressions.py", "sources/raw.py",
                "sources/schemas.py"]


def feature_table(spark: SparkSession, data_dir: str, as_of=None,
                  window: int = feat.DEFAULT_WINDOW, store: str | None = None) -> DataFrame:
    """The wide churn feature table (account_id, churn_flag, 68 features).

    ``as_of`` may be a list of dates (a leading ``as_of_date`` column then keys
    the tables).  The table is built once per inputs, dates and code version
    and stored; jobs reading the same table afterwards read the stored copy.
    """
    from churnwise.sources import store as stored
    from churnwise.sources.raw import table_path

    store = store or store_root(spark)
    dates = as_of if isinstance(as_of, (list, tuple)) else [as_of]
    key = "_".join([
        stored.files_fingerprint(spark, [table_path(data_dir, t) for t in FEATURE_INPUTS]),
        stored.code_fingerprint(FEATURE_CODE),
        "-".join(str(feat.as_of_date(d)) for d in dates), str(window),
        "many" if isinstance(as_of, (list, tuple)) else "one"])

    def build():
        t = ChurnTables(spark, data_dir)
        return feat.filled_feature_table(t.accounts, t.subscriptions, t.usage, t.tickets,
                                         as_of, window)

    filled = stored.stored_or_built(spark, join_path(store, "cache", "features", key), build)
    return feat.with_interactions(filled)


def account_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tenure, plan and category features and the label per account."""
    out = feat.account_features(ChurnTables(spark, data_dir).accounts, as_of)
    cols = feat.ACCOUNT_COLUMNS
    return out.select("account_id", *cols[:2], "churn_flag", *cols[2:])


def subscription_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All-time billing features per account."""
    return feat.subscription_features(ChurnTables(spark, data_dir).subscriptions, as_of)


def subscription_recent_features(spark: SparkSession, data_dir: str, as_of=None,
                                 window: int = feat.DEFAULT_WINDOW) -> DataFrame:
    """Recent billing features and MRR trend per account."""
    return feat.subscription_recent_features(
        ChurnTables(spark, data_dir).subscriptions, as_of, window)


def usage_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All-time engagement features per account."""
    t = ChurnTables(spark, data_dir)
    return feat.usage_features(t.usage, t.subscriptions, as_of)


def usage_recent_features(spark: SparkSession, data_dir: str, as_of=None,
                          window: int = feat.DEFAULT_WINDOW) -> DataFrame:
    """Recent engagement and its trend per account."""
    t = ChurnTables(spark, data_dir)
    return feat.usage_recent_features(t.usage, t.subscriptions, as_of, window)


def support_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All-time support features per account."""
    return feat.support_features(ChurnTables(spark, data_dir).tickets, as_of)


def support_recent_features(spark: SparkSession, data_dir: str, as_of=None,
                            window: int = feat.DEFAULT_WINDOW) -> DataFrame:
    """Recent support features and ticket trend per account."""
    return feat.support_recent_features(ChurnTables(spark, data_dir).tickets, as_of, window)


def interaction_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The four cross-domain risk scores per account."""
    return feat.interaction_features(feature_table(spark, data_dir, as_of))


def usage_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated usage row with the account that owns its subscription."""
    t = ChurnTables(spark, data_dir)
    return feat.usage_account_attribution(t.usage, t.subscriptions)


def latest_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent known plan, billing, seats and MRR per account."""
    return feat.latest_subscription_state(ChurnTables(spark, data_dir).subscriptions)


def feature_table_path(store: str) -> str:
    return join_path(store, "tables", "churn_features")


def snapshot_path(store: str, version: str) -> str:
    return join_path(store, "snapshots", f"churn_features_{version}")


def build_churn_features(spark: SparkSession, data_dir: str, as_of=None,
                         window: int = feat.DEFAULT_WINDOW, version: str = "v2",
                         store: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """Build the feature table, replace the stored copy, write a versioned CSV
    snapshot, and return it as (account_id, churn_flag, ordinal, feature, value).

    A caller that has the feature table of ``as_of`` at hand gives it as ``table``.

    The returned rows are read back from the stored table, so consumers do
    not recompute the build.
    """
    store = store or store_root(spark)
    wide = table if table is not None else feature_table(spark, data_dir, as_of, window, store=store)
    path = feature_table_path(store)
    wide.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.write.mode("overwrite").option("header", True).csv(snapshot_path(store, version))
    return feat.feature_rows(stored)


def month_ends(year: int) -> list[_dt.date]:
    """The last day of each month of a year."""
    out = []
    for month in range(1, 13):
        first_next = _dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(first_next - _dt.timedelta(days=1))
    return out


def monthly_feature_snapshots(spark: SparkSession, data_dir: str, year: int = 2024,
                              window: int = feat.DEFAULT_WINDOW,
                              store: str | None = None) -> DataFrame:
    """Feature tables as of every month end of a year, built in one pass.

    Writes the wide snapshots partitioned by ``as_of_date`` and returns them
    as (as_of_date, account_id, churn_flag, ordinal, feature, value).
    """
    store = store or store_root(spark)
    t = ChurnTables(spark, data_dir)
    wide = feat.assemble_feature_table(t.accounts, t.subscriptions, t.usage, t.tickets,
                                       month_ends(year), window)
    path = join_path(store, "snapshots", f"monthly_features_{year}")
    wide.write.mode("overwrite").partitionBy(feat.AS_OF_COLUMN).parquet(path)
    stored = spark.read.parquet(path)
    return feat.feature_rows(stored, keep=(feat.AS_OF_COLUMN, "account_id", "churn_flag")) \
        .select(feat.AS_OF_COLUMN, "account_id", "churn_flag", "ordinal", "feature", "value")


def top_revenue_at_risk(spark: SparkSession, data_dir: str, k: int = 20,
                        as_of=None) -> DataFrame:
    """The k accounts with the highest revenue-at-risk score (high MRR, falling
    usage), ties by account id.  A top-k: the sort keeps k rows per task."""
    t = ChurnTables(spark, data_dir)
    ft = feature_table(spark, data_dir, as_of)
    top = ft.select("account_id", "avg_mrr", "usage_trend_ratio", "revenue_risk_score") \
        .orderBy(F.desc("revenue_risk_score"), F.asc("account_id")).limit(k)
    names = t.accounts.select("account_id", "account_name")
    # k rows, sent to the account table
    ranked = names.join(F.broadcast(top), "account_id").withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.desc("revenue_risk_score"), F.asc("account_id"))))
    return ranked.select(F.col("rank").cast("int"), "account_id", "account_name", "avg_mrr",
                         "usage_trend_ratio", "revenue_risk_score")



def usage_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated usage summed per (subscription, day, feature): the exact
    pre-aggregate all usage features are computed from."""
    return feat.daily_usage_rollup(ChurnTables(spark, data_dir).usage)


def approx_usage_distinct_counts(spark: SparkSession, data_dir: str,
                                 lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct features used and active days per account.

    HLL sketches (``hll_sketch_agg``, DataSketches) merge map-side, so the
    estimate needs no distinct-value shuffle and no task holds an account's
    full set of values.  Small sets stay in the sketch's exact coupon modes;
    large ones are estimated with about 0.8% relative error at lgK = 14,
    in at most a few kilobytes per account.
    """
    t = ChurnTables(spark, data_dir)
    rolled = feat.attributed_usage_rollup(t.usage, t.subscriptions)
    sketches = rolled.groupBy("account_id").agg(
        F.hll_sketch_agg("feature_name", lg_config_k).alias("_f"),
        F.hll_sketch_agg(F.unix_date("usage_date"), lg_config_k).alias("_d"))
    return sketches.select(
        "account_id", F.hll_sketch_estimate("_f").alias("approx_features"),
        F.hll_sketch_estimate("_d").alias("approx_active_days"))
