"""Backtest of the churn forest on later months, without hindsight."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics, models
from churnwise.operators.features import AS_OF_COLUMN, feature_table_as_known, with_as_of_dates
from churnwise.session import join_path, materialize, store_root, unique_suffix
from churnwise.sources.raw import ChurnTables
from churnwise.sources.schemas import FEATURES

LEARN_DATES = (_dt.date(2024, 8, 31), _dt.date(2024, 9, 30))
TEST_DATES = (_dt.date(2024, 10, 31), _dt.date(2024, 11, 30), _dt.date(2024, 12, 31))
KEYS = [AS_OF_COLUMN, "account_id"]


def customers_with_outcome(subscriptions: DataFrame, events: DataFrame, dates,
                           horizon: int = 30) -> DataFrame:
    """Accounts with a running subscription on each date, and whether they churn
    within ``horizon`` days after it (``churn_flag`` 0 or 1)."""
    date = F.col(AS_OF_COLUMN)
    running = (F.col("start_date") <= date) & (F.col("end_date").isNull() | (F.col("end_date") > date))
    customers = with_as_of_dates(subscriptions, dates).where(running).select(*KEYS).distinct()
    churned = (F.col("churn_date") > date) & (F.col("churn_date") <= F.date_add(date, horizon))
    leaving = (with_as_of_dates(events.where(~F.coalesce("is_reactivation", F.lit(False))), dates)
               .where(churned).select(*KEYS).distinct().withColumn(models.LABEL, F.lit(1)))
    return customers.join(leaving, KEYS, "left").fillna(0, [models.LABEL])


def future_churn_backtest(spark: SparkSession, data_dir: str, learn=LEARN_DATES, test=TEST_DATES,
                          horizon: int = 30, settings: dict | None = None,
                          store: str | None = None) -> DataFrame:
    """Learn from the customers of earlier dates who churns within ``horizon`` days,
    and measure it on later dates.

    The fitted model (with its feature list) and the scored test customers are saved
    in a new folder under ``backtests`` in the store.
    """
    store = store or store_root(spark)
    folder = join_path(store, "backtests", unique_suffix())
    t = ChurnTables(spark, data_dir)
    dates = [*learn, *test]
    table = feature_table_as_known(t.accounts, t.subscriptions, t.usage, t.tickets, dates)
    rows = materialize(table.drop(models.LABEL).join(
        customers_with_outcome(t.subscriptions, t.churn_events, dates, horizon), KEYS))
    # an account may be in the training rows once per date; the key tells them apart
    train = rows.where(F.col(AS_OF_COLUMN).isin(*learn)).withColumn(
        "account_id", F.concat_ws(" ", "account_id", AS_OF_COLUMN))
    model = models.fit("random_forest", train, FEATURES, settings)
    model.write().save(join_path(folder, "model"))

    path = join_path(folder, "scores")
    later = rows.where(F.col(AS_OF_COLUMN).isin(*test))
    models.probabilities(model, later, [*KEYS, models.LABEL]).write.parquet(path)
    scored = spark.read.parquet(path)

    def measured(date: _dt.date) -> DataFrame:
        return metrics.roc_auc(scored.where(F.col(AS_OF_COLUMN) == F.lit(date)), "p", models.LABEL).select(
            F.lit(date).alias(AS_OF_COLUMN), (F.col("positives") + F.col("negatives")).alias("customers"),
            F.col("positives").alias("churners"), "auc")

    return reduce(DataFrame.unionByName, [measured(d) for d in test])
