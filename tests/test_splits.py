"""Stratified split and folds: quotas, coverage and independence of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnwise.operators import splits


def table(spark, n=503, every=4):
    rows = [(f"ACC-{i:05d}", 1 if i % every == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "account_id string, churn_flag int")


def test_split_quotas_and_stability(spark):
    t = table(spark)
    a = {r[0]: r[2] for r in splits.stratified_split(t).collect()}
    b = {r[0]: r[2] for r in splits.stratified_split(t.repartition(11)).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == math.ceil(0.2 * 503)
    for label in (0, 1):
        members = [k for k in a if (int(k[4:]) % 4 == 0) == (label == 1)]
        test = sum(1 for k in members if a[k] == "test")
        assert abs(test - 0.2 * len(members)) < 1


def test_folds_balanced(spark):
    t = table(spark, 257, 3)
    f = splits.stratified_folds(t)
    sizes = f.groupBy("churn_flag", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["churn_flag"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert f.select("account_id").distinct().count() == 257
    assert f.where(F.col("fold").isNull()).count() == 0
