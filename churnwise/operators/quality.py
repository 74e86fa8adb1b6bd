"""Data-quality checks over the raw churn tables.

The raw tables arrive without any enforced constraint, so keys, links, value
domains and counts are checked here as table operators that return the
offending values rather than failing a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import (
    FOREIGN_KEYS, INDUSTRIES, PLAN_CODES, PRIMARY_KEYS, REFERRAL_SOURCES,
)

# Allowed values of the categorical columns, compared exactly.
DOMAINS = {
    ("accounts", "industry"): INDUSTRIES,
    ("accounts", "referral_source"): REFERRAL_SOURCES,
    ("accounts", "plan_tier"): list(PLAN_CODES),
    ("subscriptions", "plan_tier"): list(PLAN_CODES),
    ("subscriptions", "billing_frequency"): ["monthly", "annual"],
    ("support_tickets", "priority"): ["low", "medium", "high", "urgent"],
    ("churn_events", "reason_code"): ["pricing", "budget", "features", "support",
                                      "competitor", "unknown"],
}
# Columns that must not be negative.
NON_NEGATIVE = {
    ("accounts", "seats"), ("subscriptions", "seats"), ("subscriptions", "mrr_amount"),
    ("subscriptions", "arr_amount"), ("feature_usage", "usage_count"),
    ("feature_usage", "usage_duration_secs"), ("feature_usage", "error_count"),
    ("support_tickets", "resolution_time_hours"),
    ("support_tickets", "first_response_time_minutes"), ("churn_events", "refund_amount_usd"),
}
# Longest allowed text of length-limited columns.
MAX_LENGTH = {("accounts", "account_name"): 100}


def key_violations_of(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus the null key, of one table.

    The first aggregate shuffles only the key column; full rows are revisited
    only for the violating keys, which a semi join selects.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    cols = [F.col(c) for c in df.columns]
    offending = df.join(bad.select(key), df[key].eqNullSafe(bad[key]), "left_semi")
    distinct = offending.groupBy(key).agg(
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"))
    return bad.join(distinct, bad[key].eqNullSafe(distinct[key]), "inner").select(
        F.lit(table_name).alias("table_name"), bad[key].cast("string").alias("key_value"),
        F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or null primary keys across the raw tables."""
    parts = [key_violations_of(name, tables[name], PRIMARY_KEYS[name])
             for name in PRIMARY_KEYS if name in tables]
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, counted per value.

    Children are counted per foreign-key value before the anti join, so a hot
    value arrives as one row and the join input is bounded by distinct values.
    """
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        per_value = (tables[child].where(F.col(fk).isNotNull()).groupBy(fk)
                     .agg(F.count(F.lit(1)).alias("row_count")))
        parents = tables[parent].select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
        parts.append(per_value.join(parents, fk, "left_anti").select(
            F.lit(child).alias("child_table"), F.col(fk).alias("fk_value"),
            F.col("row_count").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def _violation(table: str, column: str):
    c = F.col(column)
    if (table, column) in DOMAINS:
        return c.isNotNull() & ~c.isin(*DOMAINS[(table, column)])
    if (table, column) in NON_NEGATIVE:
        return c < 0
    if (table, column) in MAX_LENGTH:
        return F.char_length(c) > MAX_LENGTH[(table, column)]
    return None


def column_checks_of(table: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and rule violations of every column, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, column in enumerate(df.columns):
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"_n{i}"))
        rule = _violation(table, column)
        aggs.append((F.count_if(rule) if rule is not None else F.lit(0).cast("long"))
                    .alias(f"_v{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `_n{i}`, `_v{i}`" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"'{table}' AS table_name", "_rows AS rows_checked",
        f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, violations)").select(
        "table_name", "column_name", F.col("rows_checked").cast("long"),
        F.col("nulls").cast("long"), F.col("violations").cast("long"))


def column_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and rule-violation counts for every column of the raw tables."""
    parts = [column_checks_of(name, tables[name]) for name in PRIMARY_KEYS if name in tables]
    return reduce(DataFrame.unionByName, parts)


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and distinct values of every column.

    Each column is counted on its own: a scan reads that column alone, and equal
    values are summed before they are shuffled.
    """
    def profile(column: str) -> DataFrame:
        values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        return values.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "rows_loaded",
            "null_count", "distinct_count")

    return reduce(DataFrame.unionByName, [profile(c) for c in table.columns])


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: rows before and after, and keys that were added, removed or have other values now."""
    def whole(table: DataFrame, name: str) -> DataFrame:
        return table.select(key, F.struct(*[c for c in after.columns if c != key]).alias(name))

    both = whole(before, "old").join(whole(after, "new"), key, "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"), F.count_if(~old).alias("added"),
        F.count_if(~new).alias("removed"), F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
