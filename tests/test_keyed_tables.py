"""Keyed tables keep one row for each key, whatever comes again."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from churnwise.sources.raw import read_raw
from churnwise.streaming import jobs


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id string, place int, value string")


def test_requests_delivered_again_under_another_model_keep_their_scores(spark, sf0001, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    requests = read_raw(spark, sf0001, "scoring_requests").limit(40)
    pq.write_table(requests.toArrow(), os.path.join(landing, "1.parquet"))
    run = lambda: jobs.stream_score_requests(spark, sf0001, store=os.path.join(scratch_dir, "store"), source=landing)
    first = sorted(map(tuple, run().collect()))
    scores = jobs.models.request_scores
    monkeypatch.setattr(jobs.models, "request_scores",
                        lambda *a: scores(*a).withColumn("churn_probability", F.lit(0.123)))
    pq.write_table(requests.toArrow(), os.path.join(landing, "2.parquet"))
    assert sorted(map(tuple, run().collect())) == first
    assert len({r[:2] for r in first}) == len(first) > 0
