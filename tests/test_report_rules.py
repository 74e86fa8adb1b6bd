"""Profile, industry and request reports, recomputed in plain Python from scores and rows."""

from __future__ import annotations

from collections import Counter

import pytest

from churnwise.operators import drift
from churnwise.plans import reports, scoring
from churnwise.plans.features import feature_table
from churnwise.sources.raw import ChurnTables


@pytest.fixture(scope="module")
def scores(spark, sf0001):
    return {r["account_id"]: r for r in scoring.risk_band(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return {r["account_id"]: r.asDict() for r in feature_table(spark, sf0001).collect()}


def test_industries_have_every_band(spark, sf0001, scores):
    accounts = [a for a in ChurnTables(spark, sf0001).accounts.collect() if a["industry"] is not None]
    expected = {(a["industry"], band): 0 for a in accounts for band in ("low", "medium", "high")}
    expected |= Counter((a["industry"], scores[a["account_id"]]["table_band"]) for a in accounts)
    got = {(r["industry"], r["risk_level"]): r["customers"] for r in reports.risk_by_industry(spark, sf0001).collect()}
    assert got == expected


def test_profiles_and_chosen_accounts(spark, sf0001, scores, features):
    for r in reports.customer_profile(spark, sf0001).collect():
        own, p = features[r["account_id"]], scores[r["account_id"]]["churn_probability"]
        assert [r[c] for c in reports.KEY_FEATURES] == [own[c] for c in reports.KEY_FEATURES]
        assert (r["prediction"], r["risk"]) == (int(p >= 0.5), "low" if p < 0.4 else "medium" if p < 0.7 else "high")
    one = sorted(scores)[0]
    assert [r["account_id"] for r in scoring.score_accounts(spark, sf0001, [one, one, "nobody"]).collect()] == [one]


def test_nonzero_features_of_an_account(spark, sf0001, features):
    account = sorted(features)[3]
    values = [(n, float(v)) for n, v in features[account].items() if n not in ("account_id", "churn_flag") and v]
    rows = reports.nonzero_features(spark, sf0001, account).orderBy("rank").collect()
    assert [(r["feature"], r["value"]) for r in rows] == sorted(values, key=lambda v: -v[1])


def test_comparison_table_shows_the_matches(spark, sf0001, features):
    matches = reports.scenario_match(spark, sf0001).orderBy("rank").collect()
    shown = reports.scenario_comparison(spark, sf0001).collect()
    assert len(shown[0]) == 12 and [r["Industry"] for r in shown] == [m["industry"] for m in matches]
    assert [r["Satisfaction"] for r in shown] == [f"{features[m['account_id']]['avg_satisfaction']:.1f}" for m in matches]


def test_batches_count_their_high_risk_customers(spark, sf0001):
    scored = scoring.score_records(spark, sf0001).collect()
    high = Counter(r["request_id"] for r in scored if r["risk_level"] == "high")
    size = Counter(r["request_id"] for r in scored)
    rows = scoring.score_batch_summary(spark, sf0001).collect()
    assert rows and all((r["total_customers"], r["high_risk_count"]) == (size[r["request_id"]], high[r["request_id"]])
                        for r in rows)


def test_ranks_of_drifted_features(spark):
    details = spark.createDataFrame(
        [("a", 1, "t", 0.1, 0.5, False), ("b", 2, "t", 0.9, 0.01, True), ("c", 3, "t", 0.9, 0.01, True)],
        "feature string, ordinal int, test string, statistic double, p_value double, drift_detected boolean")
    ranks = {r["feature"]: (r["p_rank"], r["drifted_rank"]) for r in drift.drift_ranking(details).collect()}
    assert ranks == {"a": (3, None), "b": (1, 1), "c": (2, 2)}
