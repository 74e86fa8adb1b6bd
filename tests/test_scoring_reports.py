"""Scores are stable; reports agree with brute-force computations from the scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.expressions import request_band, table_band
from churnwise.operators import models
from churnwise.plans import reports, scoring
from churnwise.plans.features import feature_table
from churnwise.sources.raw import ChurnTables


def test_band_boundaries(spark):
    df = spark.createDataFrame([(0.3999,), (0.4,), (0.7,), (0.7001,)], "p double")
    rows = df.select(request_band("p").alias("r"), table_band("p").alias("t")).collect()
    assert [r["r"] for r in rows] == ["low", "medium", "high", "high"]
    assert [r["t"] for r in rows] == ["low", "low", "medium", "high"]


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return {r["account_id"]: r for r in scoring.risk_band(spark, sf0001).collect()}


def test_scores_stable_and_partition_free(spark, sf0001, scored):
    ft = feature_table(spark, sf0001)
    model = scoring.serving_model(spark, sf0001, table=ft)
    again = models.probabilities(model, ft.repartition(7), ["account_id"]).collect()
    assert {r["account_id"]: r["p"] for r in again} == pytest.approx(
        {k: v["churn_probability"] for k, v in scored.items()})
    assert all(0.0 <= v["churn_probability"] <= 1.0 for v in scored.values())


def test_portfolio_and_distribution(spark, sf0001, scored):
    acc = ChurnTables(spark, sf0001).accounts.collect()
    kpi = reports.portfolio_kpis(spark, sf0001).first()
    bands = [scored[a["account_id"]]["table_band"] for a in acc if a["account_id"] in scored]
    assert kpi["total_customers"] == len(acc)
    assert kpi["high_risk"] == bands.count("high") and kpi["medium_risk"] == bands.count("medium")
    flags = [a["churn_flag"] for a in acc if a["churn_flag"] is not None]
    assert kpi["actual_churn_pct"] == pytest.approx(round(100 * sum(flags) / len(flags), 1))
    dist = {r["risk_level"]: r["customers"] for r in reports.risk_distribution(spark, sf0001).collect()}
    assert dist == {b: bands.count(b) for b in ("low", "medium", "high")}
    hist = reports.probability_histogram(spark, sf0001).collect()
    assert len(hist) == 20 and sum(r["customers"] for r in hist) == len(scored)


def test_explorer_order_and_counts(spark, sf0001):
    rows = reports.risk_explorer(spark, sf0001, risk_levels=["high", "medium"]).collect()
    rows.sort(key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["churn_probability"], r["account_id"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["shown_count"] == len(rows) for r in rows)


def test_scenario_fallback_matches_brute_force(spark, sf0001):
    ft = feature_table(spark, sf0001).select("account_id", "total_usage_minutes", "ticket_count")
    acc = ChurnTables(spark, sf0001).accounts.select("account_id", "plan_tier", "industry")
    probs = scoring.risk_band(spark, sf0001).select("account_id", "churn_probability")
    base = ft.join(acc, "account_id", "left").join(probs, "account_id").collect()
    n = 3
    for plan, industry, ub, tb in [("Pro", "FinTech", 0, 0), ("Enterprise", "EdTech", 2, 2),
                                   ("Nothing", "None", 1, 1)]:
        u_lo, u_hi = reports.USAGE_BANDS[ub]
        t_lo, t_hi = reports.TICKET_BANDS[tb]
        in_u = [r for r in base if u_lo <= r["total_usage_minutes"] < u_hi]
        in_ut = [r for r in in_u if t_lo <= r["ticket_count"] <= t_hi]
        pool = in_ut if len(in_ut) >= n else in_u if len(in_u) >= n else base
        pi = [r for r in pool if r["plan_tier"] == plan and r["industry"] == industry]
        p = [r for r in pool if r["plan_tier"] == plan]
        chosen, tier = (pi, "plan_industry") if len(pi) >= n else (p, "plan") if len(p) >= n \
            else (pool, "pool")
        top = sorted(chosen, key=lambda r: (-round(r["churn_probability"], 4), r["account_id"]))[:n]
        got = reports.scenario_match(spark, sf0001, plan, industry, ub, tb, n).orderBy("rank").collect()
        assert [r["account_id"] for r in got] == [r["account_id"] for r in top]
        assert all(r["tier"] == tier for r in got)
        summary = reports.scenario_summary(spark, sf0001, plan=plan, industry=industry,
                                           usage_band=ub, ticket_band=tb, n=n).first()
        assert summary["matches"] == len(top)
        if top:
            mean = sum(round(r["churn_probability"], 4) for r in top) / len(top)
            assert summary["mean_probability"] == pytest.approx(round(mean, 4))
        else:
            assert summary["mean_probability"] is None and summary["level"] is None
        assert not math.isnan(summary["matches"])
