"""The drift simulation samples accounts by seed and applies the preset shifts."""

from __future__ import annotations

import pytest

from churnwise.operators.drift import PERTURB_ADD_CAPPED, PERTURB_SCALE, perturb_columns
from churnwise.plans.features import feature_table


def test_shifts_and_sample(spark, sf001):
    table = feature_table(spark, sf001)
    before = {r["account_id"]: r for r in table.collect()}
    shifted = perturb_columns(table)
    rows = shifted.collect()
    assert len(rows) == min(250, len(before))
    assert len({r["account_id"] for r in rows}) == len(rows)
    assert {r["account_id"] for r in perturb_columns(table.repartition(5)).collect()} == \
        {r["account_id"] for r in rows}
    for r in rows:
        b = before[r["account_id"]]
        for c, f in PERTURB_SCALE.items():
            assert r[c] == pytest.approx(b[c] * f)
        for c, add in PERTURB_ADD_CAPPED.items():
            assert r[c] == pytest.approx(min(b[c] + add, 1.0))
        assert r["tenure_days"] == b["tenure_days"]
