"""Shuffles of larger tables get more partitions, so that their sorts stay in memory."""

from __future__ import annotations

from churnwise import session
from churnwise.sources.raw import read_raw


def test_partitions_follow_the_size_of_a_table(spark, sf0001, monkeypatch, capsys):
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1000)
    before = session.shuffle_partitions(spark)
    try:
        usage = read_raw(spark, sf0001, "feature_usage")
        spread = session.shuffle_partitions(spark)
        assert spread > before
        usage.repartition("usage_id").explain()
        assert f", {spread})" in capsys.readouterr().out
        read_raw(spark, sf0001, "accounts")  # a smaller table takes none away
        assert session.shuffle_partitions(spark) == spread
    finally:
        for name in (session._FIRST_PARTITIONS, session._JOINED_BYTES):
            spark.conf.unset(name)
