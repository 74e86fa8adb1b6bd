"""Column statistics, feature selection, class weights and standardisation.

Statistics over all rows are single global aggregates (partial aggregation
on every task, one small merge), built from Spark's numerically stable
moment aggregates.  Correlation is derived from ``covar_pop`` and
``var_pop`` with ``try_divide``, so a constant column gives null instead of
failing.  The selection rules then run on per-feature summaries whose size
is bounded by the number of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import FEATURE_ORDINAL


def _corr(x: Column, y: Column) -> Column:
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def feature_names(table: DataFrame, features: list[str] | None = None) -> list[str]:
    skip = {"account_id", "churn_flag", "as_of_date", "split", "fold"}
    return features or [c for c in table.columns if c not in skip]


def column_statistics(table: DataFrame, features: list[str] | None = None,
                      label: str = "churn_flag") -> DataFrame:
    """Mean, sample variance and correlation with the label of every feature.

    The table is unpivoted to (feature, value, label) and aggregated per
    feature: a handful of aggregates per group instead of hundreds in one
    generated function, with partial aggregation on every task.
    """
    names = feature_names(table, features)
    stack = ", ".join(f"'{n}', {i + 1}, CAST(`{n}` AS DOUBLE)" for i, n in enumerate(names))
    long = table.selectExpr(f"CAST(`{label}` AS DOUBLE) AS _y",
                            f"stack({len(names)}, {stack}) AS (feature, ordinal, _x)")
    x, y = F.col("_x"), F.col("_y")
    return long.groupBy("feature", "ordinal").agg(
        F.avg(x).alias("mean"), F.var_samp(x).alias("variance"),
        _corr(x, y).alias("label_correlation")).select(
        "feature", F.col("ordinal").cast("int"), "mean", "variance", "label_correlation")


def correlation_matrix(table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of features (diagonal included).

    Columns are centred and scaled first (per-feature moments applied as
    constants), so the Gramian that MLlib's ``Correlation`` accumulates with a
    tree aggregate does not lose precision to large means.  The result has
    features x features entries whatever the number of rows; a constant
    column gives null correlations.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    names = feature_names(table, features)
    spark = table.sparkSession
    moments = feature_moments(table, names)
    scaled = standardize(table, names, keep=(), moments=moments)
    constant = {n for n in names if not moments[n][1]}
    vec = VectorAssembler(inputCols=names, outputCol="_v").transform(scaled).select("_v")
    matrix = Correlation.corr(vec, "_v").first()[0].toArray()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            value = None
            if a not in constant and b not in constant:
                value = 1.0 if i == j else float(matrix[i][j])
                if value != value:
                    value = None
            rows.append((a, b, value))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def variance_filter(table: DataFrame, features: list[str] | None = None,
                    threshold: float = 0.01) -> DataFrame:
    """Sample variance per feature; ``kept`` is false when it is below the
    threshold (a variance equal to the threshold is kept)."""
    stats = column_statistics(table, features)
    return stats.select(
        "feature", "variance",
        F.coalesce(~(F.col("variance") < F.lit(threshold)), F.lit(True)).alias("kept"),
        "ordinal")


def correlation_filter(table: DataFrame, kept: list[str], label: str = "churn_flag",
                       threshold: float = 0.90) -> DataFrame:
    """Drop one feature of every highly correlated pair among ``kept``.

    For an earlier feature e and a later feature l with |r| > threshold, e is
    dropped when |corr(l, label)| >= |corr(e, label)|, else l is dropped.
    Every pair is judged on the full kept set.
    """
    pairs = correlation_matrix(table, kept)
    target = column_statistics(table, kept, label).select(
        "feature", F.abs("label_correlation").alias("t"))
    position = {n: i for i, n in enumerate(kept)}
    pos_map = F.create_map(*[x for n in kept for x in (F.lit(n), F.lit(position[n]))])
    te, tl = target.alias("te"), target.alias("tl")
    strong = (pairs.where((pos_map[F.col("feature_a")] < pos_map[F.col("feature_b")])
                          & (F.abs("correlation") > F.lit(threshold)))
              .join(te, F.col("feature_a") == F.col("te.feature"))
              .join(tl, F.col("feature_b") == F.col("tl.feature")))
    dropped = strong.select(F.when(F.col("tl.t") >= F.col("te.t"), F.col("feature_a"))
                            .otherwise(F.col("feature_b")).alias("feature")).distinct()
    names = table.sparkSession.createDataFrame(
        [(n, FEATURE_ORDINAL.get(n, position[n] + 1)) for n in kept], "feature string, ordinal int")
    return (names.join(dropped.withColumn("dropped", F.lit(True)), "feature", "left")
            .select("feature", F.col("dropped").isNull().alias("kept"), "ordinal"))


def class_weights(table: DataFrame, label: str = "churn_flag") -> DataFrame:
    """Rows per label, balanced weights n / (2 * rows), and negatives / positives."""
    counts = table.groupBy(F.col(label).cast("int").alias(label)).agg(
        F.count(F.lit(1)).alias("row_count"))
    totals = counts.agg(F.sum("row_count").alias("_n"),
                        F.sum(F.when(F.col(label) == 0, F.col("row_count"))).alias("_neg"),
                        F.sum(F.when(F.col(label) == 1, F.col("row_count"))).alias("_pos"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, F.col("row_count").cast("long"),
        (F.col("_n") / (2.0 * F.col("row_count"))).alias("balanced_weight"),
        F.try_divide(F.coalesce(F.col("_neg"), F.lit(0)).cast("double"),
                     F.col("_pos").cast("double")).alias("scale_pos_weight"))


def with_balanced_weight(table: DataFrame, label: str = "churn_flag",
                         weight: str = "weight") -> DataFrame:
    """The table with each row's balanced class weight (a broadcast of two rows)."""
    w = class_weights(table, label).select(label, F.col("balanced_weight").alias(weight))
    return table.join(F.broadcast(w), label, "left")


def feature_moments(table: DataFrame, names: list[str]) -> dict[str, tuple]:
    """Mean and population deviation of each feature, from a per-feature
    aggregate over the unpivoted table; one small row per feature is read back."""
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    long = table.selectExpr(f"stack({len(names)}, {stack}) AS (feature, _x)")
    rows = long.groupBy("feature").agg(F.avg("_x").alias("m"),
                                       F.stddev_pop("_x").alias("s")).collect()
    return {r["feature"]: (r["m"], r["s"]) for r in rows}


def standardize(table: DataFrame, features: list[str] | None = None,
                keep: tuple[str, ...] = ("account_id", "churn_flag"),
                moments: dict[str, tuple] | None = None) -> DataFrame:
    """Z-score every feature with its mean and population deviation (0 when the
    deviation is 0 or undefined).  The per-feature moments are computed once
    and applied as constants, so the scaling is a plain projection."""
    names = feature_names(table, features)
    moments = moments or feature_moments(table, names)

    def z(n):
        mean, sd = moments.get(n, (None, None))
        if mean is None or not sd:
            return F.lit(0.0)
        return (F.col(n).cast("double") - F.lit(float(mean))) / F.lit(float(sd))

    return table.select(*keep, *[z(n).alias(n) for n in names])
