"""Explanations and calibration of churn scores against their definitions."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnwise.operators import models


def _known_only(nodes, number, row, known):
    """A tree's output with only some features known, by walking it."""
    node = nodes[number]
    stats = node["impurityStats"]
    if node["leftChild"] < 0:
        return stats[1] / sum(stats)
    feature, border = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    left, right = (_known_only(nodes, node[c], row, known) for c in ("leftChild", "rightChild"))
    if feature in known:
        return left if row[feature] <= border else right
    share = sum(nodes[node["leftChild"]]["impurityStats"]) / sum(stats)
    return share * left + (1 - share) * right


def test_calibration_is_the_closest_rising_function(spark):
    rng = random.Random(8)
    seen = [(rng.randrange(40) / 40, None) for _ in range(400)]
    seen = [(s, int(rng.random() < s ** 2)) for s, _ in seen]  # ties, and noise against the order
    frame = lambda rows: spark.createDataFrame(rows, "score double, churn_flag int").withColumn(
        "probability", array_to_vector(F.array(1 - F.col("score"), "score")))
    model = models.calibration(frame(seen))
    steps = sorted({s for s, _ in seen})
    mean = lambda low, high: (lambda found: sum(found) / len(found))([y for s, y in seen if low <= s <= high])
    exact = {s: max(min(mean(low, high) for high in steps if high >= s) for low in steps if low <= s) for s in steps}
    got = {r["score"]: r["calibrated_probability"] for r in model.transform(frame([(s, 0) for s in [*steps, -1.0, 2.0]])).collect()}
    assert all(got[s] == pytest.approx(y) for s, y in exact.items())
    assert got[-1.0] == pytest.approx(exact[steps[0]]) and got[2.0] == pytest.approx(exact[steps[-1]])
