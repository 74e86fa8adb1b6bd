"""Drift jobs: compare the feature table at a baseline date with a newer one.

Both tables come from one multi-date build (each source table is read and
deduplicated once), then every feature is tested at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.operators.features import AS_OF_COLUMN, feature_rows
from churnwise.plans.features import feature_table
from churnwise.session import store_root
from churnwise.sources import reports
from churnwise.sources.schemas import CATEGORICAL_FEATURES, FEATURES

BASELINE_DATE = _dt.date(2024, 9, 30)
CURRENT_DATE = _dt.date(2024, 12, 31)


def baseline_and_current(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
                         current=CURRENT_DATE) -> tuple[DataFrame, DataFrame]:
    """The feature tables at two dates, built in one pass."""
    both = feature_table(spark, data_dir, [baseline, current])
    date = F.col(AS_OF_COLUMN)
    base = both.where(date == F.lit(baseline)).drop(AS_OF_COLUMN)
    new = both.where(date == F.lit(current)).drop(AS_OF_COLUMN)
    return base, new


def ks_drift(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
             current=CURRENT_DATE) -> DataFrame:
    """KS test of each numeric feature between the two dates' tables."""
    base, new = baseline_and_current(spark, data_dir, baseline, current)
    numeric = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]
    return drift.ks_drift(base, new, numeric).drop("ordinal")


def chi2_drift(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
               current=CURRENT_DATE) -> DataFrame:
    """Chi-squared test of each categorical feature between the two tables."""
    base, new = baseline_and_current(spark, data_dir, baseline, current)
    return drift.chi2_drift(base, new, CATEGORICAL_FEATURES).drop("ordinal")


def approx_ks_drift(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
                    current=CURRENT_DATE) -> DataFrame:
    """KS statistics from quantile sketches, for tables too large to rank."""
    base, new = baseline_and_current(spark, data_dir, baseline, current)
    numeric = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]
    return drift.approx_ks_drift(base, new, numeric).drop("ordinal")


def drift_details(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
                  current=CURRENT_DATE) -> DataFrame:
    """Every feature tested by its kind between the two tables."""
    base, new = baseline_and_current(spark, data_dir, baseline, current)
    return drift.drift_details(base, new)


def drift_tables(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
                 current=CURRENT_DATE) -> DataFrame:
    """Drift results ranked by ascending p-value, drifted features numbered."""
    return drift.drift_ranking(drift_details(spark, data_dir, baseline, current))


def detect_feature_drift(spark: SparkSession, data_dir: str, baseline=BASELINE_DATE,
                         current=CURRENT_DATE, store: str | None = None) -> DataFrame:
    """Test every feature, give the verdict and save the JSON drift report.

    Reports accumulate in the store; the feature tables are not written.
    """
    store = store or store_root(spark)
    base, new = baseline_and_current(spark, data_dir, baseline, current)
    details = drift.drift_details(base, new).cache()
    summary = drift.drift_summary(details)
    path = reports.write_drift_report(summary, details, store, data_dir)
    return summary_from_report(spark, path)


def summary_from_report(spark: SparkSession, path: str) -> DataFrame:
    """The summary row of a saved report."""
    return spark.read.schema(reports.REPORT_SCHEMA).json(path).select(
        "total_features_tested", "features_with_drift", "drift_ratio", "verdict",
        "drifted_features")


def perturbed_table(table: DataFrame, drift_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """The simulated new table: a seeded sample with the preset shifts."""
    return drift.perturb_columns(table, seed=seed, drift_fraction=drift_fraction) \
        .drop("churn_flag")


def perturb_columns(spark: SparkSession, data_dir: str, drift_fraction: float = 1.0,
                    seed: int = 42) -> DataFrame:
    """A seeded sample of up to 250 accounts with preset what-if shifts, as
    (account_id, ordinal, feature, value)."""
    shifted = perturbed_table(feature_table(spark, data_dir), drift_fraction, seed)
    return feature_rows(shifted, keep=("account_id",)).select(
        "account_id", "ordinal", "feature", "value")


def simulated_drift_check(spark: SparkSession, data_dir: str, store: str | None = None,
                          drift_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Compare the feature table with its perturbed sample, save the report
    and return the verdict."""
    store = store or store_root(spark)
    table = feature_table(spark, data_dir)
    new = perturbed_table(table, drift_fraction, seed)
    details = drift.drift_details(table, new).cache()
    path = reports.write_drift_report(drift.drift_summary(details), details, store, data_dir,
                                      kind="simulated_report")
    return summary_from_report(spark, path)


def drift_report_details(spark: SparkSession, data_dir: str, path: str | None = None,
                         store: str | None = None) -> DataFrame:
    """A saved drift report (the latest on ``data_dir``, or ``path``) as one row
    per feature; empty when none exists.  Simulated checks don't count."""
    from churnwise.sources.runs import path_exists

    store = store or store_root(spark)
    if path is None:
        path = reports.latest_report_path(spark, store, data_dir)
    elif not path_exists(spark, path):
        path = None
    return reports.read_drift_report_details(spark, path)


def weekly_request_drift(spark: SparkSession, data_dir: str, as_of=CURRENT_DATE,
                         store: str | None = None) -> DataFrame:
    """Each week's feature values received for scoring, tested against the feature
    table, with a verdict and a saved report per week."""
    from churnwise.plans.scoring import parsed_requests, request_records
    from churnwise.session import materialize
    from churnwise.sources.raw import ChurnTables

    store = store or store_root(spark)
    records = request_records(parsed_requests(ChurnTables(spark, data_dir).scoring_requests))
    week = F.trunc(F.col("received_at").cast("date"), "week").alias("week")
    # outer: a record without any field still makes its week appear
    values = records.select(week, F.explode_outer("features").alias("feature", "value"))
    tests = materialize(drift.drift_by_group(feature_table(spark, data_dir, as_of), values, "week", FEATURES))
    summary = materialize(drift.drift_summary(tests, ("week",)))
    reports.write_group_reports(summary, tests, "week", store, data_dir, kind="weekly_report")
    return tests.join(F.broadcast(summary.select("week", "verdict")), "week").select(
        "week", "feature", "value_count", "test", "statistic", "p_value", "drift_detected", "verdict")
