"""Score metrics on small worked examples and against brute force."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics

LABELS = [1, 0, 1, 1, 0, 0]
SCORES = [0.9, 0.7, 0.7, 0.4, 0.4, 0.1]


def scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(scores, labels)), "score double, label int")


def test_auc_and_best_threshold_example(spark):
    df = scored(spark, LABELS, SCORES)
    auc = metrics.roc_auc(df).first()
    assert round(auc["auc"], 4) == 0.7778
    assert (auc["positives"], auc["negatives"]) == (3, 3)
    best = metrics.best_threshold(metrics.pr_curve(df)).first()
    assert best["threshold"] == 0.4 and best["f1"] == pytest.approx(0.75)


def test_classification_metrics_example(spark):
    rows = [(1.0, 1)] * 9 + [(1.0, 0)] * 9 + [(0.0, 1)] * 13 + [(0.0, 0)] * 69
    df = spark.createDataFrame(rows, "score double, label int")
    m = metrics.classification_metrics(df, 0.5).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (9, 9, 13, 69)
    assert (m["precision"], m["recall"], m["f1"], m["accuracy"]) == (0.5, 0.4091, 0.45, 0.78)


def brute_auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_and_curve_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(400)]
    scores = [round(rng.random(), 2) for _ in range(400)]
    df = scored(spark, labels, scores).repartition(7)
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(brute_auc(labels, scores))
    approx = metrics.approx_roc_auc(df).first()["auc"]
    assert abs(approx - brute_auc(labels, scores)) < 0.01
    curve = {r["threshold"]: r for r in metrics.pr_curve(df).collect()}
    for t in [0.0, 0.33, 0.5, 0.99]:
        if t in curve:
            tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
            fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
            assert (curve[t]["tp"], curve[t]["fp"]) == (tp, fp)


def test_auc_null_when_one_class(spark):
    df = scored(spark, [1, 1], [0.2, 0.3])
    row = metrics.roc_auc(df).first()
    assert row["auc"] is None and row["negatives"] == 0


def test_paired_auc_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.random() < 0.3, rng.randrange(20) / 20, rng.randrange(50) / 50) for _ in range(300)]
    df = spark.createDataFrame([(int(y), a, b) for y, a, b in rows], "label int, a double, b double")
    got = metrics.paired_auc(df, "a", "b").first()
    wins = lambda p, n: 1.0 if p > n else 0.5 if p == n else 0.0
    pos, neg = [r for r in rows if r[0]], [r for r in rows if not r[0]]
    of_pos = [[sum(wins(p[k], n[k]) for n in neg) / len(neg) for p in pos] for k in (1, 2)]
    of_neg = [[sum(wins(p[k], n[k]) for p in pos) / len(pos) for n in neg] for k in (1, 2)]
    spread = lambda places: statistics.variance(b - a for a, b in zip(*places)) / len(places[0])
    assert got["first_auc"] == pytest.approx(sum(of_pos[0]) / len(pos)) and got["second_auc"] == pytest.approx(sum(of_pos[1]) / len(pos))
    assert got["standard_error"] == pytest.approx((spread(of_pos) + spread(of_neg)) ** 0.5)
    few = df.where("label = 0").union(df.where("label = 1").limit(1))
    assert metrics.paired_auc(few, "a", "b").first()["standard_error"] is None
    missing = metrics.paired_auc(df.withColumn("a", F.lit(None).cast("double")), "a", "b").first()
    assert missing["first_auc"] is None and missing["standard_error"] is None and missing["second_auc"] is not None
