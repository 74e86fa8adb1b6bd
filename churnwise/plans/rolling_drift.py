"""Drift of received feature values over rolling windows of weeks.

Received requests are summarised by day and feature as they land: quantile sketches
of numeric features, counts of categorical ones.  A window adds up the summaries of
its days, so no request is read again, however many windows hold its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.operators import drift
from churnwise.plans.drift import CURRENT_DATE
from churnwise.plans.features import feature_table
from churnwise.plans.scoring import parsed_requests, request_records
from churnwise.session import join_path, materialize, store_root, unique_suffix
from churnwise.sources.keyed import KeyedTable
from churnwise.sources.raw import ChurnTables
from churnwise.sources.schemas import FEATURES


class ReceivedValues:
    """Stored summaries, under ``folder``, of the feature values received each day.

    A request counts once, whatever delivery it comes with.  ``take_in`` can be repeated
    with the same delivery if it stops midway.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def table(name, columns, *keys, **how):
            return KeyedTable(spark, join_path(folder, name), StructType.fromDDL(columns), keys, **how)

        self.requests = table("requests", "request_id long", "request_id")
        self.days = table("days", "day date, delivery string, feature string, category double, rows long, sketch binary",
                          "day", "delivery", "feature", "category", bucket_by=("day",))

    def take_in(self, landed: DataFrame) -> int:
        """Add newly landed scoring requests; returns how many of them were new."""
        once = landed.dropDuplicates(["request_id"])
        news = materialize(once.join(self.requests.near(once), "request_id", "left_anti"))
        size = news.agg(F.count("*").alias("n"), F.sum(F.xxhash64("request_id").cast("decimal(38,0)")).alias("ids")).first()
        if size["n"]:
            delivery = str(size["ids"])
            records = request_records(parsed_requests(news, distinct=False))
            # outer: a record without any field still makes its day appear
            values = records.select(F.col("received_at").cast("date").alias("day"),
                                    F.explode_outer("features").alias("feature", "value"))
            self.days.merge(drift.summarize_values(values, ["day"]).withColumn("delivery", F.lit(delivery)), 0, delivery)
            self.requests.merge(news, 0, delivery)
        return size["n"]

    def windows(self, weeks: int) -> DataFrame:
        """Summaries of ``weeks`` weeks up to each ``week`` (its Monday), until the last one with records."""
        week = F.trunc("day", "week")
        by_week = materialize(drift.merge_summaries(self.days.read().withColumn("week", week), ["week"]))
        last = by_week.agg(F.max("week")).first()[0]
        later = F.sequence("week", F.date_add("week", 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))
        return drift.merge_summaries(by_week.withColumn("week", F.explode(later)).where(F.col("week") <= F.lit(last)), ["week"])


def rolling_request_drift(spark: SparkSession, data_dir: str, weeks: int = 4, as_of=CURRENT_DATE,
                          folder: str | None = None) -> DataFrame:
    """Each week's last four weeks of received feature values, tested against the feature table.

    ``folder`` keeps the summaries for later runs, which then take in new requests only;
    without it they are made for this run.
    """
    received = ReceivedValues(spark, folder or join_path(store_root(spark), "received_values", unique_suffix()))
    received.take_in(ChurnTables(spark, data_dir).scoring_requests)
    tests = materialize(drift.drift_of_summaries(
        feature_table(spark, data_dir, as_of), materialize(received.windows(weeks)), "week", FEATURES))
    verdicts = drift.drift_summary(tests, ("week",)).select("week", "verdict")
    return tests.join(F.broadcast(verdicts), "week").select(
        "week", "feature", "value_count", "test", "statistic", "p_value", "drift_detected", "verdict")
