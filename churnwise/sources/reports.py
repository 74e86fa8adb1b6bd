"""Drift reports and exported lists: writing and reading files in the store."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, DoubleType, IntegerType, ArrayType, MapType

from churnwise.session import join_path, unique_suffix

REPORT_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("total_features_tested", IntegerType()),
    StructField("features_with_drift", IntegerType()),
    StructField("drift_ratio", DoubleType()),
    StructField("verdict", StringType()),
    StructField("drifted_features", ArrayType(StringType())),
    StructField("feature_details", MapType(StringType(), StructType([
        StructField("statistic", DoubleType()),
        StructField("p_value", DoubleType()),
        # written as a boolean; older reports hold 0/1, so it is read as text
        StructField("drift_detected", StringType()),
        StructField("test", StringType()),
    ]))),
])


def _prefix(kind: str, source: str) -> str:
    return f"{kind}_{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}_"


def report_folder(store: str) -> str:
    return join_path(store, "drift_reports")


def write_drift_report(summary: DataFrame, details: DataFrame, store: str, source: str,
                       kind: str = "drift_report") -> str:
    """Write one JSON report (summary plus a per-feature detail map) into a new
    folder named by kind, source folder of the data and time; earlier reports are
    kept.  Returns its path."""
    path = _new_report_path(store, source, kind)
    _report_rows(summary, details).coalesce(1).write.mode("error").json(path)
    return path


def _new_report_path(store: str, source: str, kind: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return join_path(report_folder(store), f"{_prefix(kind, source)}{stamp}_{unique_suffix()}")


def _report_rows(summary: DataFrame, details: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    tests = details.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        "feature", F.struct("statistic", "p_value", "drift_detected", "test")))).alias("feature_details"))
    both = summary.join(tests, list(keys)) if keys else summary.crossJoin(tests)
    return both.select(
        *keys, F.lit(_dt.datetime.now(_dt.timezone.utc).isoformat()).alias("timestamp"),
        "total_features_tested", "features_with_drift", "drift_ratio", "verdict", "drifted_features",
        "feature_details")


def write_group_reports(summary: DataFrame, details: DataFrame, group: str, store: str, source: str,
                        kind: str) -> str:
    """Write one JSON report per group, each in its own folder ``<group>=<value>``
    below a new one; earlier reports are kept.  Returns the new folder."""
    path = _new_report_path(store, source, kind)
    (_report_rows(summary, details, (group,)).repartition(group)
     .write.mode("error").partitionBy(group).json(path))
    return path


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory())


def latest_report_path(spark: SparkSession, store: str, source: str,
                       kind: str = "drift_report") -> str | None:
    """The newest report of a kind on the data in ``source``, or None when there is none."""
    dirs = [d for d in _list_dirs(spark, report_folder(store))
            if d.rstrip("/").rsplit("/", 1)[-1].startswith(_prefix(kind, source))]
    return dirs[-1] if dirs else None


def read_drift_report_details(spark: SparkSession, path: str | None) -> DataFrame:
    """One row per feature of a saved report, with its verdict and ratio; an
    empty table when there is no report."""
    cols = ("feature string, test string, statistic double, p_value double, "
            "drift_detected boolean, verdict string, drift_ratio double")
    if path is None:
        return spark.createDataFrame([], cols)
    report = spark.read.schema(REPORT_SCHEMA).json(path)
    exploded = report.select("verdict", "drift_ratio",
                             F.explode("feature_details").alias("feature", "d"))
    flag_text = F.lower(F.trim(F.col("d.drift_detected")))
    return exploded.select(
        "feature", F.col("d.test").alias("test"), F.col("d.statistic").alias("statistic"),
        F.col("d.p_value").alias("p_value"),
        F.when(flag_text.isin("true", "1", "1.0"), True)
        .when(flag_text.isin("false", "0", "0.0"), False).alias("drift_detected"),
        "verdict", "drift_ratio")
