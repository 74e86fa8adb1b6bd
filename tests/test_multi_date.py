"""A multi-date build equals separate builds at each date."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from churnwise.operators.features import AS_OF_COLUMN, assemble_feature_table, usage_aggregates
from churnwise.sources.raw import ChurnTables

USAGE = """SELECT * FROM VALUES
    ('s1', DATE '2024-12-30', 'a', 1, 60, 0, true), ('s1', DATE '2024-12-30', 'a', 2, 30, 1, false)
    AS t(subscription_id, usage_date, feature_name, usage_count, usage_duration_secs, error_count, is_beta_feature)"""

DATES = ["2024-03-31", "2024-10-01", "2024-12-31"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_multi_date_equals_single(spark, data_root, folder):
    t = ChurnTables(spark, f"{data_root}/{folder}")
    multi = assemble_feature_table(t.accounts, t.subscriptions, t.usage, t.tickets, DATES)
    for d in DATES:
        one = assemble_feature_table(t.accounts, t.subscriptions, t.usage, t.tickets, d)
        part = multi.where(F.col(AS_OF_COLUMN) == d).drop(AS_OF_COLUMN)
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_usage_of_many_dates_is_summed_in_one_pass(spark):
    usage = spark.sql("""SELECT * FROM VALUES
        ('s1', DATE '2024-12-30', 'a', 1, 60, 0, true), ('s1', DATE '2024-12-30', 'b', 2, 30, 1, false),
        ('s1', DATE '2024-08-01', 'a', 3, NULL, 0, NULL), ('s2', DATE '2023-01-01', 'c', NULL, 90, NULL, true),
        ('s2', NULL, 'd', 4, 10, 2, false), ('s3', NULL, NULL, NULL, NULL, NULL, NULL)
        AS t(subscription_id, usage_date, feature_name, usage_count, usage_duration_secs, error_count, is_beta_feature)""")
    subscriptions = spark.sql("SELECT * FROM VALUES ('s1', 'x'), ('s2', 'x'), ('s3', 'y') AS t(subscription_id, account_id)")
    many = usage_aggregates(usage, subscriptions, AS_OF_COLUMN, dates=DATES)
    # Nothing is written on the way: the plan leads back to the given rows.
    assert "ExistingRDD" not in many._jdf.queryExecution().toString()
    for d in DATES:
        one = usage_aggregates(usage, subscriptions, d).collect()
        part = many.where(F.col(AS_OF_COLUMN) == d).drop(AS_OF_COLUMN).collect()
        assert sorted(map(str, one)) == sorted(map(str, part))


@pytest.mark.parametrize("dates", [None, DATES])
def test_usage_is_not_shuffled_by_day_before_its_sums(spark, dates):
    subscriptions = spark.createDataFrame([("s1", "x"), ("s2", "y")], "subscription_id string, account_id string")
    sums = usage_aggregates(spark.sql(USAGE), subscriptions, AS_OF_COLUMN if dates else DATES[-1], dates=dates)
    row = sums.orderBy(F.desc("recent_usage_events")).first()
    assert (row["total_usage_events"], row["avg_usage_count"], row["beta_feature_ratio"]) == (2, 1.5, 0.5)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id" in plan and not re.search(r"hashpartitioning\([^)]*usage_date", plan)
