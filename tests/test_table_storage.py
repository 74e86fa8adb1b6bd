"""Tables as files or folders, exports with other headers, missing tables and saved reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators.features import with_as_of_dates
from churnwise.plans.drift import drift_report_details
from churnwise.plans.tables import row_count_check
from churnwise.sources import reports
from churnwise.sources.csv import read_csv_table
from churnwise.sources.raw import parse_date_text, parse_decimal_text, read_raw
from churnwise.sources.schemas import RAW_SCHEMAS
from churnwise.sources.store import files_fingerprint
from churnwise.streaming.jobs import usage_stream_ingest


def test_usage_streams_from_a_folder_and_counts_repeats(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "feature_usage").limit(500).toPandas()
    lines = spark.createDataFrame(raw, RAW_SCHEMAS["feature_usage"])
    path, store = f"{scratch_dir}/feature_usage.parquet", f"{scratch_dir}/store"
    lines.repartition(3).write.parquet(path)
    ids = raw["usage_id"].nunique()
    assert usage_stream_ingest(spark, scratch_dir, store=store).count() == ids
    lines.limit(40).write.mode("append").parquet(path)
    assert usage_stream_ingest(spark, scratch_dir, store=store).count() == ids
    folder = f"{store}/streams/{os.listdir(f'{store}/streams')[0]}/stats"
    stats = spark.read.parquet(folder).orderBy("run_at").collect()
    assert [(r["rows_read"], r["rows_dropped"]) for r in stats] == [(500, 500 - ids), (540, 540 - ids)]


def test_a_fingerprint_takes_as_many_calls_for_any_number_of_files(spark, scratch_dir, monkeypatch):
    from churnwise.sources import store
    calls = []

    class Counting:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.fs, name)

    plain = store._fs
    monkeypatch.setattr(store, "_fs", lambda s, p: (lambda path, fs: (path, Counting(fs)))(*plain(s, p)))
    seen = []
    for files in (1, 40):
        spark.range(100).repartition(files).write.mode("overwrite").parquet(f"{scratch_dir}/t")
        calls.clear()
        seen.append((files_fingerprint(spark, [f"{scratch_dir}/t"]), len(calls)))
    assert seen[0][0] != seen[1][0] and seen[0][1] == seen[1][1]
    assert files_fingerprint(spark, [f"{scratch_dir}/t"]) == seen[1][0]


def test_csv_columns_go_by_name(spark, scratch_dir):
    names = [f.name for f in RAW_SCHEMAS["accounts"]]
    names[2], names[3] = names[3], names[2]
    row = {"account_id": "ACC-1", "industry": "DevTools", "country": "SE"}
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write(",".join(names) + "\n" + ",".join(row.get(n, "") for n in names) + "\n")
    got = read_csv_table(spark, f"{scratch_dir}/a.csv", "accounts").first()
    assert (got["industry"], got["country"]) == ("DevTools", "SE")
    with open(f"{scratch_dir}/b.csv", "w") as file:
        file.write("account_id,country\nACC-1,SE\n")
    with pytest.raises(ValueError, match="industry"):
        read_csv_table(spark, f"{scratch_dir}/b.csv", "accounts")


def test_white_space_around_values(spark):
    row = spark.createDataFrame([("\t2024-02-01\n", " 4.0\t")], "d string, n string").select(
        parse_date_text(F.col("d")).cast("string"), parse_decimal_text(F.col("n"))).first()
    assert tuple(row) == ("2024-02-01", 4.0)


def test_missing_tables_count_no_rows(spark, sf0001, scratch_dir):
    read_raw(spark, sf0001, "accounts").write.parquet(f"{scratch_dir}/accounts.parquet")
    rows = {r["table_name"]: (r["actual_rows"], r["ok"]) for r in row_count_check(spark, scratch_dir, {"accounts": 1, "churn_events": 5}).collect()}
    assert rows == {"accounts": (read_raw(spark, sf0001, "accounts").count(), False), "churn_events": (0, False)}


def test_equal_dates_count_once(spark):
    assert with_as_of_dates(spark.range(3), ["2024-12-31", "2024-12-31"]).count() == 3


def test_only_real_reports_on_the_same_data_are_read(spark, scratch_dir):
    summary = spark.createDataFrame([(1, 0, 0.0, "none", [])], "total_features_tested int, features_with_drift int, "
                                    "drift_ratio double, verdict string, drifted_features array<string>")
    details = spark.createDataFrame([("seats", 0.5, 0.25, False, "ks")],
                                    "feature string, statistic double, p_value double, drift_detected boolean, test string")
    assert drift_report_details(spark, "/a", store=scratch_dir).count() == 0
    reports.write_drift_report(summary, details, scratch_dir, "/a", kind="simulated_report")
    reports.write_drift_report(summary, details, scratch_dir, "/b")
    assert drift_report_details(spark, "/a", store=scratch_dir).count() == 0
    reports.write_drift_report(summary, details, scratch_dir, "/a/")
    assert [tuple(r)[:4] for r in drift_report_details(spark, "/a", store=scratch_dir).collect()] == [("seats", "ks", 0.5, 0.25)]
