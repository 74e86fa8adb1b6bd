"""Scoring-request parsing rules on made-up requests."""

from __future__ import annotations

from churnwise.plans.scoring import parsed_requests, request_records

# Payloads below are invented for the test.
REQUESTS = [
    (1, "single", '{"tenure_days": 180, "avg_mrr": 800, "note": "x"}'),
    (1, "single", '{"tenure_days": 180, "avg_mrr": 800, "note": "x"}'),
    (2, "batch", '{"customers": [{"tenure_days": 30}, {}, {"ticket_count": 10}]}'),
    (3, "single", '{"tenure_days": "180"}'),
    (4, "single", '[{"tenure_days": 1}]'),
    (5, "single", '{"tenure_days": 18'),
    (6, "single", None),
    (7, "batch", '{"customers": [{"avg_mrr": 1}, 5]}'),
    (8, "batch", '{"customers": {"avg_mrr": 1}}'),
    (9, "single", '{"avg_mrr": null}'),
    (10, "single", '{}'),
    (11, "single", '{"avg_mrr": 1} and more'),
    (12, "single", '{"avg_mrr": 1}{"avg_mrr": 2}'),
    (13, "single", "{'avg_mrr': 1}"),
    (14, "batch", '{"customers": ["{}"]}'),
    (15, "single", '{"avg_mrr": 1}, {"avg_mrr": 2}'),
    (16, "batch", '{"customers": []}'),
]


def test_accepts_and_rejects(spark):
    df = spark.createDataFrame(
        [(r, None, c, p) for r, c, p in REQUESTS],
        "request_id long, received_at timestamp_ntz, channel string, payload string")
    parsed = parsed_requests(df)
    accepted = {r["request_id"] for r in parsed.where("accepted").collect()}
    assert accepted == {1, 2, 10, 16}
    recs = {(r["request_id"], r["record_index"]): r["features"]
            for r in request_records(parsed).collect()}
    assert recs[(1, 0)] == {"tenure_days": 180.0, "avg_mrr": 800.0}
    assert recs[(2, 1)] == {} and recs[(2, 2)] == {"ticket_count": 10.0}
    assert recs[(10, 0)] == {}
    assert len(recs) == 5
