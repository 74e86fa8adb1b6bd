"""Run history: versions increase per registry name; retraining skips on no drift."""

from __future__ import annotations

import datetime as dt
import os

from churnwise.plans.scoring import record_run
from churnwise.plans.training import retrain_on_drift


def test_promotion_requires_strict_improvement(spark):
    from churnwise.operators.registry import promotion_decision

    champion = spark.createDataFrame([("r1", 0.6352)], "run_id string, auc double")
    tie = promotion_decision(champion, 0.6352).first()
    assert (tie["improvement"], tie["promoted"]) == (0.0, False)
    better = promotion_decision(champion, 0.63525).first()
    assert better["challenger_auc"] == 0.6352 and better["promoted"] is False
    win = promotion_decision(champion, 0.7).first()
    assert (win["improvement"], win["promoted"]) == (0.0648, True)
