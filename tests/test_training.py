"""Model selection, training, retraining and serving, with few trees to be quick."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from churnwise.operators import features, models, selection
from churnwise.plans import training

LONG_AGO = dt.date(2023, 6, 30)  # far enough from today's table to drift


@pytest.fixture()
def few_trees(monkeypatch):
    monkeypatch.setitem(models.FOREST, "numTrees", 6)
    monkeypatch.setitem(models.BOOSTED, "maxIter", 2)


def test_feature_selection_on_a_worked_table(spark):
    # b copies a; c hardly varies; d is a's opposite but follows the label more closely
    a, label = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [0, 0, 0, 1, 1, 1]
    d = [-1.0, -1.5, -2.0, -5.0, -5.5, -6.0]
    rows = [(str(i), y, x, 2 * x, 0.01 * (i % 2), z) for i, (x, y, z) in enumerate(zip(a, label, d))]
    table = spark.createDataFrame(rows, "account_id string, churn_flag int, a double, b double, c double, d double")
    stats = {r["feature"]: r for r in selection.column_statistics(table).collect()}
    assert stats["a"]["mean"] == 3.5 and stats["a"]["variance"] == pytest.approx(3.5)
    assert stats["d"]["label_correlation"] == pytest.approx(np.corrcoef(d, label)[0, 1])
    assert {r["feature"]: r["kept"] for r in selection.variance_filter(table).collect()} == {
        "a": True, "b": True, "c": False, "d": True}
    matrix = {(r[0], r[1]): r[2] for r in selection.correlation_matrix(table).collect()}
    assert matrix["a", "d"] == pytest.approx(np.corrcoef(a, d)[0, 1]) and matrix["a", "b"] == pytest.approx(1)
    kept = {r["feature"]: r["kept"] for r in selection.correlation_filter(table, ["a", "b", "d"]).collect()}
    assert kept == {"a": False, "b": False, "d": True}
    scaled = [r["a"] for r in selection.standardize(table).orderBy("account_id").collect()]
    assert scaled == pytest.approx((np.array(a) - 3.5) / np.std(a))


def test_retraining_takes_the_newest_table_from_the_drift_test(spark, sf0001, scratch_dir, few_trees, monkeypatch):
    built, build = [], features.filled_feature_table
    monkeypatch.setattr(features, "filled_feature_table", lambda *given: built.append(given[4]) or build(*given))
    dates = dt.date(2023, 6, 29), dt.date(2024, 12, 30)
    assert training.retrain_on_drift(spark, sf0001, scratch_dir, *dates).first()["action"] != "skipped"
    assert built == [list(dates)]


def test_boosted_trees_get_few_partitions():
    assert [models.boosted_partitions(n) for n in (0, 100_000, 400_000, 40_000_000)] == [1, 1, 2, 20]
