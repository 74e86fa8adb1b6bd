"""Readers for the raw churn tables, with declared schemas and lenient parsing.

Each ``clean_*`` reader returns the table as landed, with only the documented
repairs applied:

* subscriptions: ``end_date`` text parsed to a date, anything else null;
* support tickets: ``closed_at`` text parsed to a timestamp and
  ``satisfaction_score`` text parsed to a number, anything else null;
* feature usage: the first row per ``usage_id`` in file order is kept.

Nothing else is altered: case, padding, off-domain values and nulls survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import spread_shuffles
from churnwise.sources.schemas import RAW_SCHEMAS
from churnwise.sources.store import stored_bytes

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


#: What surrounds values in exported text.
WHITE_SPACE = " \t\n\x0b\f\r"


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema; shuffles get partitions for its size."""
    spread_shuffles(spark, stored_bytes(spark, table_path(data_dir, table)))
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))


def parse_date_text(c) -> F.Column:
    """A ``YYYY-MM-DD`` text naming a real day as a date; anything else null."""
    t = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def parse_timestamp_text(c) -> F.Column:
    """A ``YYYY-MM-DD HH:MM:SS[.f]`` text naming a real instant; anything else null."""
    t = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_decimal_text(c) -> F.Column:
    """A plain decimal number such as ``4`` or ``4.0``; anything else null."""
    t = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts as landed; the declared schema is the only change."""
    return accounts


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with ``end_date`` parsed leniently (junk text becomes null)."""
    return subscriptions.withColumn("end_date", parse_date_text(F.col("end_date")))


def clean_support_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with ``closed_at`` and ``satisfaction_score`` parsed leniently."""
    return tickets.withColumns({
        "closed_at": parse_timestamp_text(F.col("closed_at")),
        "satisfaction_score": parse_decimal_text(F.col("satisfaction_score")),
    })


def clean_churn_events(events: DataFrame) -> DataFrame:
    """Churn events as landed; free-text feedback is untouched."""
    return events


def keep_first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the first row per ``key`` by ``order`` (ties impossible when the
    order columns identify a row).

    One hash shuffle on the key, then a sort within each partition; a key's
    group holds only its repeats, so no task sees more than a handful of rows
    per key even when other columns are heavily skewed.  The explicit
    repartition keeps the planner from pre-sorting every scan split to drop
    the few repeats before the shuffle, which costs a full local sort.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.repartition(key).withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1).drop("_first_rank"))


def clean_feature_usage(usage: DataFrame) -> DataFrame:
    """The first usage line per ``usage_id`` in file order (source file, line).

    Re-delivered lines are identical copies and collapse to one; later lines
    reusing an id with other values are dropped.
    """
    return keep_first_per_key(usage, "usage_id", ["source_file", "source_line"])


CLEANERS = {
    "accounts": clean_accounts,
    "subscriptions": clean_subscriptions,
    "feature_usage": clean_feature_usage,
    "support_tickets": clean_support_tickets,
    "churn_events": clean_churn_events,
}


def read_clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and apply its cleaner."""
    return CLEANERS[table](read_raw(spark, data_dir, table))


class ChurnTables:
    """The cleaned churn tables of one data folder, read lazily once each."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table)

    def clean(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_clean(self.spark, self.data_dir, table)
        return self._cache[table]

    @property
    def accounts(self) -> DataFrame:
        return self.clean("accounts")

    @property
    def subscriptions(self) -> DataFrame:
        return self.clean("subscriptions")

    @property
    def usage(self) -> DataFrame:
        return self.clean("feature_usage")

    @property
    def tickets(self) -> DataFrame:
        return self.clean("support_tickets")

    @property
    def churn_events(self) -> DataFrame:
        return self.clean("churn_events")

    @property
    def model_runs(self) -> DataFrame:
        return self.raw("model_runs")

    @property
    def scoring_requests(self) -> DataFrame:
        return self.raw("scoring_requests")
