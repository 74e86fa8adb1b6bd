"""The usage stream keeps the first line per id however lines arrive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnwise.sources.raw import clean_feature_usage, read_raw
from churnwise.streaming.jobs import usage_stream_ingest


def test_usage_stream_matches_batch_across_arrivals(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "feature_usage")
    landing = os.path.join(scratch_dir, "landing")
    store = os.path.join(scratch_dir, "store")
    late_half = raw.where(F.col("source_line") % 2 == 0)
    early_half = raw.where(F.col("source_line") % 2 == 1)
    os.makedirs(landing)
    pq.write_table(late_half.toArrow(), os.path.join(landing, "feature_usage_1.parquet"))
    first = usage_stream_ingest(spark, sf0001, store=store, source=landing).count()
    pq.write_table(early_half.toArrow(), os.path.join(landing, "feature_usage_2.parquet"))
    streamed = usage_stream_ingest(spark, sf0001, store=store, source=landing)
    expected = clean_feature_usage(raw)
    assert 0 < first <= streamed.count()
    assert streamed.exceptAll(expected).count() == 0
    assert expected.exceptAll(streamed).count() == 0
    again = usage_stream_ingest(spark, sf0001, store=store, source=landing)
    assert again.count() == expected.count()
