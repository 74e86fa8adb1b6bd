"""Table-level jobs: typed reads of the raw tables, quality checks and ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import quality
from churnwise.session import join_path, store_root
from churnwise.sources import releases
from churnwise.sources.csv import read_clean_csv
from churnwise.sources.raw import CLEANERS, ChurnTables, read_raw, table_path
from churnwise.sources.runs import path_exists
from churnwise.sources.schemas import LOAD_ORDER, PRIMARY_KEYS, RAW_SCHEMAS


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accounts read with the declared schema, values as landed."""
    return ChurnTables(spark, data_dir).accounts


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with the end date parsed leniently (junk text is null)."""
    return ChurnTables(spark, data_dir).subscriptions


def clean_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines deduplicated to the first row per usage_id in file order."""
    return ChurnTables(spark, data_dir).usage


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with close time and satisfaction parsed leniently."""
    return ChurnTables(spark, data_dir).tickets


def clean_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events as landed, free-text feedback intact."""
    return ChurnTables(spark, data_dir).churn_events


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in LOAD_ORDER}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys of the five raw tables."""
    return quality.key_violations(_raw_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent."""
    return quality.orphan_rows(_raw_tables(spark, data_dir))


def column_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and rule violations per column of the raw tables."""
    return quality.column_quality_checks(_raw_tables(spark, data_dir))


def _count_row(name: str, df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias)).select(
        F.lit(name).alias("table_name"), alias)


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table, or no rows where the folder lacks it."""
    if path_exists(spark, table_path(data_dir, name)):
        return read_raw(spark, data_dir, name)
    return spark.createDataFrame([], RAW_SCHEMAS[name])


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default expected rows per table: raw rows, distinct usage ids for usage."""
    parts = []
    for name in LOAD_ORDER:
        raw = read_or_empty(spark, data_dir, name)
        if name == "feature_usage":
            parts.append(raw.agg(F.count_distinct(PRIMARY_KEYS[name]).cast("long")
                                 .alias("expected_rows"))
                         .select(F.lit(name).alias("table_name"), "expected_rows"))
        else:
            parts.append(_count_row(name, raw, "expected_rows"))
    return reduce(DataFrame.unionByName, parts)


def row_count_check(spark: SparkSession, data_dir: str,
                    expected: dict[str, int] | None = None,
                    stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each cleaned table's rows against its expected count.

    ``stored`` maps table names to the tables to count (by default the
    cleaned tables of ``data_dir``); a table absent from it counts 0 rows.
    """
    if expected is None:
        exp = expected_counts(spark, data_dir)
    else:
        exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()],
                                    "table_name string, expected_rows long")
    tables = stored if stored is not None else {
        name: ChurnTables(spark, data_dir).clean(name) for name in LOAD_ORDER
        if path_exists(spark, table_path(data_dir, name))}
    counted = [_count_row(name, df, "actual_rows") for name, df in tables.items()]
    actual = reduce(DataFrame.unionByName, counted) if counted else spark.createDataFrame(
        [], "table_name string, actual_rows long")
    return (exp.join(actual, "table_name", "left")
            .select("table_name", "expected_rows",
                    F.coalesce("actual_rows", F.lit(0).cast("long")).alias("actual_rows"))
            .withColumn("ok", F.col("expected_rows") == F.col("actual_rows")))


def stored_table_path(store: str, table: str) -> str:
    """The folder that readers of a stored table get now."""
    return releases.current_path(SparkSession.active(), store, table)


def _loaded_counts(name: str, raw: DataFrame) -> tuple[int, int]:
    """Rows of a raw table, and rows that its cleaner keeps."""
    kept = F.count_distinct(PRIMARY_KEYS[name]) if name == "feature_usage" else F.count(F.lit(1))
    return tuple(raw.agg(F.count(F.lit(1)), kept).first())


def ingest_raw_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean the five raw tables and replace the stored copies, all at once.

    Readers get the earlier tables until all five are written, parents first, and
    hold the expected rows: the rows read, less repeated usage ids.  The report has
    these counts for each table.
    """
    store = store or store_root(spark)
    raws = _raw_tables(spark, data_dir)
    counts = {name: _loaded_counts(name, raw) for name, raw in raws.items()}
    releases.replace_tables(spark, store, {name: CLEANERS[name](raw) for name, raw in raws.items()},
                            {name: loaded for name, (_, loaded) in counts.items()})
    return spark.createDataFrame(
        [(name, order, read, loaded, read - loaded, True) for order, (name, (read, loaded)) in enumerate(counts.items(), start=1)],
        "table_name string, load_order int, rows_read long, rows_loaded long, duplicates_removed long, count_ok boolean")


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The stored tables as readers get them now; without rows where there are none."""
    found = {}
    for name in LOAD_ORDER:
        schema = CLEANERS[name](spark.createDataFrame([], RAW_SCHEMAS[name])).schema
        path = releases.current_path(spark, store, name)
        found[name] = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found


def reload_tables(spark: SparkSession, newer: dict[str, DataFrame], store: str | None = None) -> DataFrame:
    """Replace the stored tables by a newer delivery at once, and report what changed.

    ``newer`` holds cleaned tables.  Rows are compared by primary key; a row is
    changed when any other column differs, with nulls equal to each other.
    """
    store = store or store_root(spark)
    before = stored_tables(spark, store)
    after = releases.replace_tables(spark, store, {name: newer[name] for name in LOAD_ORDER if name in newer})
    return reduce(DataFrame.unionByName, [quality.table_changes(before[name], table, PRIMARY_KEYS[name]).select(
        F.lit(name).alias("table_name"), "*") for name, table in after.items()])


def account_segment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and churn rate for every (plan tier, industry) pair as landed."""
    from churnwise.functions.expressions import round_half_even

    acc = ChurnTables(spark, data_dir).accounts
    return acc.groupBy("plan_tier", "industry").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("churn_flag")).alias("churned_count"),
    ).withColumn("churn_rate", round_half_even(
        F.col("churned_count") / F.col("account_count"), 4))


def ingest_csv_exports(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the five raw tables from headered CSV files in ``folder/<table>``, clean
    them, replace the stored tables, and report the contents of every stored column.

    All headers are checked first, and the stored tables change together once all rows
    are parsed and written.  A faulty export therefore leaves them as they were.
    """
    store = store or store_root(spark)
    exports = {name: read_clean_csv(spark, join_path(folder, name), name) for name in LOAD_ORDER}
    stored = releases.replace_tables(spark, store, exports)
    return reduce(DataFrame.unionByName, [quality.column_profile(table, name) for name, table in stored.items()])
