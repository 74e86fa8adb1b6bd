"""The ingest job replaces stored tables idempotently and reports counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from churnwise.plans.tables import ingest_raw_tables, stored_table_path
from churnwise.sources.raw import read_raw
from churnwise.sources.schemas import LOAD_ORDER


def test_rerun_and_counts(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = {r["table_name"]: r.asDict() for r in ingest_raw_tables(spark, sf0001, store).collect()}
    assert [first[t]["load_order"] for t in LOAD_ORDER] == [1, 2, 3, 4, 5]
    assert all(r["count_ok"] for r in first.values())
    usage = first["feature_usage"]
    raw = read_raw(spark, sf0001, "feature_usage")
    assert usage["rows_read"] == raw.count()
    assert usage["rows_loaded"] == raw.select("usage_id").distinct().count()
    assert all(first[t]["duplicates_removed"] == 0 for t in LOAD_ORDER if t != "feature_usage")
    stored = spark.read.parquet(stored_table_path(store, "feature_usage")).collect()
    second = {r["table_name"]: r.asDict() for r in ingest_raw_tables(spark, sf0001, store).collect()}
    assert second == first
    again = spark.read.parquet(stored_table_path(store, "feature_usage")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, stored))


def test_empty_table(spark, sf0001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    for t in LOAD_ORDER:
        df = read_raw(spark, sf0001, t)
        if t == "churn_events":
            df = df.limit(0)
        pq.write_table(df.toArrow(), os.path.join(data, f"{t}.parquet"))
    report = {r["table_name"]: r for r in ingest_raw_tables(spark, data,
                                                            os.path.join(scratch_dir, "s")).collect()}
    ev = report["churn_events"]
    assert (ev["rows_read"], ev["rows_loaded"], ev["duplicates_removed"], ev["count_ok"]) == (0, 0, 0, True)
