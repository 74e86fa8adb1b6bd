"""Windows added up from daily summaries against exact tests of all their values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.plans.rolling_drift import ReceivedValues
from churnwise.plans.scoring import parsed_requests, request_records
from churnwise.sources.raw import read_raw
from churnwise.sources.schemas import CATEGORICAL_FEATURES, FEATURES


def test_merged_summaries_near_the_exact_tests(spark):
    rng = random.Random(8)
    base = spark.createDataFrame([(rng.gauss(0, 1), float(rng.randint(0, 2)), float(rng.randint(0, 3)), 1.0) for _ in range(20000)],
                                 "x double, kind double, ties double, gone double")
    rows = [(team, part, f, v) for team, shift in (("a", 0.0), ("b", 0.4)) for part in range(6) for _ in range(900)
            for f, v in (("x", rng.gauss(shift, 1)), ("kind", float(rng.randint(0, 3))), ("ties", float(rng.randint(0, 2))), ("gone", None))]
    rows += [("b", 0, "x", float("nan")), ("c", 0, "x", 0.5), ("d", 0, None, None)]
    values = spark.createDataFrame(rows, "team string, part int, feature string, value double")
    features, kinds = ["x", "kind", "ties", "gone"], ["kind"]
    parts = drift.merge_summaries(drift.summarize_values(values, ["team", "part"], kinds), ["team"])
    got = {(r["team"], r["feature"]): r for r in drift.drift_of_summaries(base, parts, "team", features, kinds).collect()}
    exact = drift.drift_by_group(base, values.drop("part"), "team", features, kinds).collect()
    assert len(got) == len(exact) == 16
    for row in exact:
        near = got[row["team"], row["feature"]]
        assert (near["test"], near["value_count"], near["ordinal"]) == (row["test"], row["value_count"], row["ordinal"])
        if row["feature"] == "kind":
            assert near == row
        assert row["feature"] == "kind" or abs(near["statistic"] - row["statistic"]) <= 0.01, (near, row)


def test_deliveries_in_any_order_and_twice(spark, data_root, scratch_dir):
    requests = read_raw(spark, f"{data_root}/odd", "scoring_requests")
    part = lambda i: requests.where(F.pmod("request_id", F.lit(2)) == i)
    stored = ReceivedValues(spark, scratch_dir)
    assert stored.take_in(part(1)) == part(1).select("request_id").distinct().count()
    stored.take_in(requests)
    assert stored.take_in(part(0)) == 0

    week = F.trunc(F.col("received_at").cast("date"), "week")
    values = request_records(parsed_requests(requests)).select(week.alias("week"), F.explode_outer("features").alias("feature", "value"))
    last = values.agg(F.max("week")).first()[0]
    held = values.withColumn("week", F.explode(F.array("week", F.date_add("week", 7)))).where(F.col("week") <= F.lit(last))
    held = held.withColumn("category", F.when(F.col("feature").isin(*CATEGORICAL_FEATURES), F.col("value")))
    expected = {tuple(r) for r in held.groupBy("week", "feature", "category").agg(F.count("value")).collect()}
    got = stored.windows(weeks=2).select("week", "feature", "category", "rows").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r["feature"] for r in got} - {None} <= set(FEATURES)


def test_nothing_received(spark, scratch_dir, data_root):
    stored = ReceivedValues(spark, scratch_dir)
    assert stored.take_in(read_raw(spark, f"{data_root}/odd", "scoring_requests").limit(0)) == 0
    assert stored.windows(weeks=4).count() == 0
