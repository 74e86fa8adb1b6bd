"""Streamed request scores equal batch scores, and a restart adds nothing."""

from __future__ import annotations

import os

from churnwise.plans.scoring import score_records
from churnwise.streaming.jobs import stream_score_requests


def test_stream_equals_batch(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    streamed = stream_score_requests(spark, sf0001, store=store)
    batch = score_records(spark, sf0001, store=store)
    s = streamed.drop("received_at")
    assert s.count() > 0
    assert s.exceptAll(batch).count() == 0 and batch.exceptAll(s).count() == 0
    again = stream_score_requests(spark, sf0001, store=store)
    assert again.count() == streamed.count()
