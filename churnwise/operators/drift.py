"""Distribution drift between a baseline and a newer feature table.

Both tables are unpivoted to (feature, value) and counted per distinct value
and side in one aggregate, so every feature is tested at once and ties are
summed before any distribution function is evaluated.  KS gaps come from
running sums over the distinct values (range-partitioned, see
``running.running_totals``); chi-squared tables come from the same counts.
Only one summary row per feature reaches the Python p-value helpers.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from churnwise.functions import stats
from churnwise.functions.expressions import round_half_even
from churnwise.operators.running import running_totals
from churnwise.session import materialize
from churnwise.sources.schemas import CATEGORICAL_FEATURES

KS_TEST = "kolmogorov_smirnov"
CHI2_TEST = "chi_squared"


def _apply(fn, *cols: pd.Series) -> pd.Series:
    out = []
    for values in zip(*cols):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(1.0)
        else:
            out.append(fn(*values))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _ks_pvalue(d: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: stats.ks_pvalue(float(a), int(b), int(c)), d, m, n)


@pandas_udf(DoubleType())
def _ks_asymptotic(d: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: stats.ks_asymptotic_pvalue(float(a), int(b), int(c)), d, m, n)


@pandas_udf(DoubleType())
def _chi2_pvalue(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(lambda a, b: stats.chi2_sf(float(a), int(b)), x, dof)


def tested_features(baseline: DataFrame, new: DataFrame,
                    exclude=("account_id", "churn_flag", "as_of_date")) -> list[str]:
    """Baseline columns also present in the new table, in baseline order."""
    return [c for c in baseline.columns if c not in exclude and c in new.columns]


def _long(table: DataFrame, features: list[str], side: int) -> DataFrame:
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    return table.selectExpr(f"stack({len(features)}, {stack}) AS (feature, value)") \
        .where(F.col("value").isNotNull() & ~F.isnan("value")) \
        .withColumn("side", F.lit(side))


def value_counts(baseline: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, a, b): rows per distinct value in the baseline (a) and
    the new table (b), nulls dropped; a partial aggregate on every task."""
    both = _long(baseline, features, 0).unionByName(_long(new, features, 1))
    return both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))


def _feature_list(spark, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)],
                                 "feature string, ordinal int")



def ks_drift(baseline: DataFrame, new: DataFrame, features: list[str],
             significance: float = 0.05) -> DataFrame:
    """Two-sample two-sided KS test of every feature; one row per feature."""
    spark = baseline.sparkSession
    if not features:
        return spark.createDataFrame(
            [], "feature string, statistic double, p_value double, drift_detected boolean")
    counts = value_counts(baseline, new, features)
    # the running totals are stored, so the counts are computed once
    cum = running_totals(counts, ["feature"], ["value"], ["a", "b"])
    totals = cum.groupBy("feature").agg(F.sum("a").alias("m"), F.sum("b").alias("n"))
    gaps = cum.join(F.broadcast(totals), "feature").select(
        "feature", F.abs(F.try_divide(F.col("a_cum"), F.col("m"))
                         - F.try_divide(F.col("b_cum"), F.col("n"))).alias("gap"))
    d = gaps.groupBy("feature").agg(F.max("gap").alias("d"))
    summary = (_feature_list(spark, features).join(totals, "feature", "left")
               .join(d, "feature", "left")
               .select("feature", "ordinal",
                       F.coalesce("m", F.lit(0)).alias("m"), F.coalesce("n", F.lit(0)).alias("n"),
                       F.col("d")))
    empty = (F.col("m") == 0) | (F.col("n") == 0)
    # one summary row per feature: spread them so exact p-values run in parallel
    summary = summary.repartition(min(len(features), 200), "feature").select(
        "feature", "ordinal",
        F.when(empty, F.lit(0.0)).otherwise(F.col("d")).alias("stat"),
        F.when(empty, F.lit(1.0)).otherwise(_ks_pvalue("d", "m", "n")).alias("p"))
    out = summary.select("feature", "ordinal",
                         round_half_even(F.col("stat"), 4).alias("statistic"),
                         round_half_even(F.col("p"), 4).alias("p_value"),
                         (F.col("p") < significance).alias("drift_detected"))
    return out


def chi2_drift(baseline: DataFrame, new: DataFrame, features: list[str],
               significance: float = 0.05) -> DataFrame:
    """Chi-squared test of each feature's 2 x k value-count table (Yates'
    correction when k = 2); one row per feature."""
    spark = baseline.sparkSession
    if not features:
        return spark.createDataFrame(
            [], "feature string, statistic double, p_value double, drift_detected boolean")
    counts = value_counts(baseline, new, features)
    tests = chi2_tests(counts, ["feature"])
    summary = _feature_list(spark, features).join(tests, "feature", "left")
    return summary.select("feature", "ordinal", *_test_columns(
        F.coalesce("stat", F.lit(0.0)), F.coalesce("p", F.lit(1.0)), significance))


def chi2_tests(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Chi-squared statistic ``stat`` and p-value ``p`` per ``keys``, from the rows
    ``a`` and ``b`` of both sides for each value; 0 and 1 where a side is empty or
    only one value occurs."""
    margins = counts.groupBy(*keys).agg(
        F.sum("a").alias("ra"), F.sum("b").alias("rb"), F.count(F.lit(1)).alias("k"))
    both = (F.col("ra") > 0) & (F.col("rb") > 0)
    seen = F.col("a") + F.col("b")
    total = F.col("ra") + F.col("rb")
    yates = F.when(F.col("k") == 2, F.lit(0.5)).otherwise(F.lit(0.0))

    def term(observed, row_total):
        expected = F.col(row_total) * seen / total
        return F.pow(F.greatest(F.abs(F.col(observed) - expected) - yates, F.lit(0.0)), 2) / expected

    per = counts.join(F.broadcast(margins), keys).where(both).groupBy(*keys).agg(
        F.sum(term("a", "ra") + term("b", "rb")).alias("x"))
    valid = both & (F.col("k") >= 2)
    return margins.join(per, keys, "left").select(
        *keys, F.when(valid, F.col("x")).otherwise(F.lit(0.0)).alias("stat"),
        F.when(valid, _chi2_pvalue(F.col("x"), F.col("k") - 1)).otherwise(F.lit(1.0)).alias("p"))


def _test_columns(stat, p, significance: float) -> list:
    return [round_half_even(stat, 4).alias("statistic"), round_half_even(p, 4).alias("p_value"),
            (p < significance).alias("drift_detected")]


def drift_by_group(baseline: DataFrame, values: DataFrame, group: str, features: list[str],
                   categorical=CATEGORICAL_FEATURES, significance: float = 0.05) -> DataFrame:
    """Each group's values of each feature tested against the baseline table.

    ``values`` has the columns ``group``, feature and value; nulls count nowhere.
    Every group gets one row for each of ``features``, with ``value_count``; without
    values it states no drift.

    Between two neighbouring values of a group its distribution stands still, so the
    greatest gap to the baseline lies at, or just below, a value of the group.  The
    baseline is therefore ranked once, at all groups' values, and not for each group.
    """
    spark = baseline.sparkSession
    chosen = F.col("feature").isin(*categorical)
    base = _long(baseline, features, 0).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("a"))
    new = materialize(values.where(F.col("value").isNotNull() & ~F.isnan("value"))
                      .groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("b")))

    numeric = new.where(~chosen)
    points = (base.where(~chosen).unionByName(numeric.select("feature", "value", F.lit(0).cast("long").alias("a")))
              .groupBy("feature", "value").agg(F.sum("a").alias("a")))
    ranked = running_totals(points, ["feature"], ["value"], ["a"])
    own = running_totals(numeric, [group, "feature"], ["value"], ["b"])
    sizes = ranked.groupBy("feature").agg(F.sum("a").alias("m"))
    own_sizes = own.groupBy(group, "feature").agg(F.sum("b").alias("n"))

    def gap(a, b):
        return F.abs(F.try_divide(a, F.col("m")) - F.try_divide(b, F.col("n")))

    d = (own.join(ranked, ["feature", "value"]).join(F.broadcast(sizes), "feature")
         .join(own_sizes, [group, "feature"]).groupBy(group, "feature", "m", "n").agg(F.max(F.greatest(
             gap(F.col("a_cum"), F.col("b_cum")),
             gap(F.col("a_cum") - F.col("a"), F.col("b_cum") - F.col("b")))).alias("stat")))
    ks = d.repartition(200, group, "feature").select(
        group, "feature", F.coalesce("stat", F.lit(0.0)).alias("stat"),
        F.when(F.col("m") > 0, _ks_pvalue("stat", "m", "n")).otherwise(F.lit(1.0)).alias("p"))

    groups = values.select(group).distinct()
    # Categories are few, and each group is compared on all that the baseline has.
    cells = (base.where(chosen).crossJoin(F.broadcast(groups)).withColumn("b", F.lit(0).cast("long"))
             .unionByName(new.where(chosen).withColumn("a", F.lit(0).cast("long")))
             .groupBy(group, "feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    tests = ks.unionByName(chi2_tests(cells, [group, "feature"]))
    counted = new.groupBy(group, "feature").agg(F.sum("b").alias("value_count"))
    return _test_of_each(groups, group, features, tests, counted, chosen, significance)


def _test_of_each(groups: DataFrame, group: str, features: list[str], tests: DataFrame, counted: DataFrame,
                  chosen, significance: float) -> DataFrame:
    """A row for each group and feature; no drift where there is no test."""
    return (groups.crossJoin(F.broadcast(_feature_list(groups.sparkSession, features)))
            .join(tests, [group, "feature"], "left").join(counted, [group, "feature"], "left")
            .select(group, "feature", "ordinal", F.coalesce("value_count", F.lit(0)).alias("value_count"),
                    F.when(chosen, CHI2_TEST).otherwise(KS_TEST).alias("test"), *_test_columns(
                        F.coalesce("stat", F.lit(0.0)), F.coalesce("p", F.lit(1.0)), significance)))


def drift_details(baseline: DataFrame, new: DataFrame, categorical=CATEGORICAL_FEATURES,
                  significance: float = 0.05) -> DataFrame:
    """Every shared feature tested by its kind: chi-squared for categorical
    features, KS for the rest; ``ordinal`` is the position among tested columns."""
    spark = baseline.sparkSession
    features = tested_features(baseline, new)
    cat = [f for f in features if f in set(categorical)]
    num = [f for f in features if f not in set(categorical)]
    parts = [ks_drift(baseline, new, num, significance).withColumn("test", F.lit(KS_TEST)),
             chi2_drift(baseline, new, cat, significance).withColumn("test", F.lit(CHI2_TEST))]
    tested = reduce(DataFrame.unionByName, parts).drop("ordinal")
    order = _feature_list(spark, features)
    return order.join(tested, "feature", "inner").select(
        "feature", "ordinal", "test", "statistic", "p_value", "drift_detected")


def verdict(ratio):
    """What a share of drifted features means."""
    return (F.when(ratio >= 0.3, "significant_drift").when(ratio >= 0.1, "moderate_drift")
            .otherwise("no_drift"))


def drift_summary(details: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row (per ``keys``): features tested and drifted, drift ratio, verdict
    and the drifted names in column order."""
    n = F.count(F.lit(1))
    drifted = F.count_if("drift_detected")
    ratio = F.coalesce(F.try_divide(drifted.cast("double"), n.cast("double")), F.lit(0.0))
    agg = details.groupBy(*keys).agg(
        n.cast("int").alias("total_features_tested"),
        drifted.cast("int").alias("features_with_drift"),
        ratio.alias("_ratio"),
        F.transform(F.array_sort(F.collect_list(F.when(
            F.col("drift_detected"), F.struct("ordinal", "feature")))),
            lambda x: x.getField("feature")).alias("drifted_features"))
    return agg.select(*keys, "total_features_tested", "features_with_drift",
                      round_half_even(F.col("_ratio"), 4).alias("drift_ratio"),
                      verdict(F.col("_ratio")).alias("verdict"), "drifted_features")


def drift_ranking(details: DataFrame) -> DataFrame:
    """Drift results ranked by ascending p-value (ties by ordinal), with a
    separate rank among drifted features.  The input has one row per
    feature, so the ordering windows are bounded by the feature count."""
    from pyspark.sql import Window

    order = Window.orderBy(F.col("p_value").asc(), F.col("ordinal").asc())
    ranked = details.withColumn("p_rank", F.row_number().over(order).cast("int"))
    drifted_order = Window.partitionBy("drift_detected").orderBy(
        F.col("p_value").asc(), F.col("ordinal").asc())
    ranked = ranked.withColumn(
        "drifted_rank", F.when(F.col("drift_detected"),
                               F.row_number().over(drifted_order)).cast("int"))
    return ranked.select("feature", "p_rank", "drifted_rank", "test", "statistic", "p_value",
                         "drift_detected")


def _sketch_gaps(sides: DataFrame, keys: list[str], points: int = 1000) -> DataFrame:
    """The greatest gap ``d`` between the distributions of sides 0 and 1, from a ``sketch`` of each, per ``keys``.

    Each side is stood for by ``points`` evenly ranked values, which places a rank within 1/points.
    """
    from pyspark.sql import Window

    ranks = F.array(*[F.lit(i / points) for i in range(1, points + 1)])
    values = sides.select(*keys, "side", F.explode(
        F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value"))
    # at most 2 * points rows of each key
    so_far = Window.partitionBy(*keys).orderBy("value")
    gap = F.abs(F.sum(F.when(F.col("side") == 0, 1).otherwise(-1)).over(so_far)) / points
    return values.select(*keys, gap.alias("gap")).groupBy(*keys).agg(F.max("gap").alias("d"))


def approx_ks_drift(baseline: DataFrame, new: DataFrame, features: list[str],
                    points: int = 1000, k: int = 4000, significance: float = 0.05) -> DataFrame:
    """KS statistics from one quantile sketch per feature and side.

    The sketches (KLL, built in) merge on every task, so nothing is ranked and no
    value is shuffled.  A sketch of ``k`` = 4000 is off by about 0.001, and ``points``
    add another 1/points.  P-values use the asymptotic Kolmogorov distribution.
    """
    spark = baseline.sparkSession
    both = _long(baseline, features, 0).unionByName(_long(new, features, 1))
    sides = materialize(both.groupBy("feature", "side").agg(
        F.kll_sketch_agg_double("value", k).alias("sketch"), F.count(F.lit(1)).alias("rows")))
    first = F.col("side") == 0
    sizes = sides.groupBy("feature").agg(F.sum(F.when(first, F.col("rows"))).alias("m"),
                                         F.sum(F.when(~first, F.col("rows"))).alias("n"))
    d = _sketch_gaps(sides, ["feature"], points).join(sizes.where("m IS NOT NULL AND n IS NOT NULL"), "feature")
    # a feature without values on one side shows no drift
    return _feature_list(spark, features).join(d, "feature", "left").withColumn(
        "p", F.when(F.col("m").isNull(), 1.0).otherwise(_ks_asymptotic("d", "m", "n"))).select(
        "feature", "ordinal", *_test_columns(F.coalesce("d", F.lit(0.0)), F.col("p"), significance))


def summarize_values(values: DataFrame, keys: list[str], categorical=CATEGORICAL_FEATURES, k: int = 2000) -> DataFrame:
    """What drift tests need of (``keys``, feature, value) rows, in a form that can be added up.

    A numeric feature gives one row with a quantile ``sketch``, a categorical one a row
    with the count of each ``category``.  ``rows`` counts values; null and NaN are none.
    """
    chosen = F.col("feature").isin(*categorical)
    known = F.when(~F.isnan("value"), F.col("value"))
    counted = values.select(*keys, "feature", known.alias("value"), F.when(chosen, known).alias("category"))
    numeric = F.when(~chosen, F.col("value"))
    return counted.groupBy(*keys, "feature", "category").agg(
        F.count("value").alias("rows"), F.kll_sketch_agg_double(numeric, k).alias("sketch"), F.count(numeric).alias("_n")
    ).withColumn("sketch", F.when(F.col("_n") > 0, F.col("sketch"))).drop("_n")


def merge_summaries(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries of values with the same ``keys`` as one; the values themselves aren't needed."""
    return parts.groupBy(*keys, "feature", "category").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch"), F.count("sketch").alias("_n")
    ).withColumn("sketch", F.when(F.col("_n") > 0, F.col("sketch"))).drop("_n")


def drift_of_summaries(baseline: DataFrame, parts: DataFrame, group: str, features: list[str],
                       categorical=CATEGORICAL_FEATURES, significance: float = 0.05) -> DataFrame:
    """As ``drift_by_group``, from one merged summary for each ``group``, feature and category.

    Chi-squared tests are exact.  KS statistics are within 0.01 of the exact ones, and
    their p-values use the asymptotic Kolmogorov distribution.
    """
    chosen = F.col("feature").isin(*categorical)
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    base = materialize(summarize_values(
        baseline.selectExpr(f"stack({len(features)}, {stack}) AS (feature, value)"), [], categorical))
    groups = parts.select(group).distinct()

    new = parts.where(F.col("sketch").isNotNull())
    # one sketch for each numeric feature
    old = base.where(F.col("sketch").isNotNull()).select("feature", F.col("rows").alias("m"), F.col("sketch").alias("old"))
    pairs = new.withColumnRenamed("rows", "n").join(F.broadcast(old), "feature")
    sides = pairs.select(group, "feature", F.posexplode(F.array("old", "sketch")).alias("side", "sketch"))
    ks = (_sketch_gaps(sides, [group, "feature"]).join(pairs.select(group, "feature", "m", "n"), [group, "feature"])
          .select(group, "feature", F.col("d").alias("stat"), _ks_asymptotic("d", "m", "n").alias("p")))

    none = F.lit(0).cast("long")
    cells = (base.where("category IS NOT NULL").crossJoin(F.broadcast(groups))
             .select(group, "feature", "category", F.col("rows").alias("a"), none.alias("b"))
             .unionByName(parts.where("category IS NOT NULL")
                          .select(group, "feature", "category", none.alias("a"), F.col("rows").alias("b")))
             .groupBy(group, "feature", "category").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    tests = ks.unionByName(chi2_tests(cells, [group, "feature"]))
    counted = parts.groupBy(group, "feature").agg(F.sum("rows").alias("value_count"))
    return _test_of_each(groups, group, features, tests, counted, chosen, significance)


# Preset what-if shifts of the drift simulation: multiply, or add then cap at 1.
PERTURB_SCALE = {
    "avg_mrr": 0.15, "max_mrr": 0.15,
    "ticket_count": 10, "recent_ticket_count": 10,
    "total_usage_minutes": 0.05, "recent_usage_minutes": 0.05,
    "usage_trend_ratio": 0.1,
    "avg_satisfaction": 0.3, "recent_avg_satisfaction": 0.3,
    "mrr_change_ratio": 0.2,
}
PERTURB_ADD_CAPPED = {"escalation_rate": 0.7, "frustration_score": 0.6}


def perturb_columns(table: DataFrame, sample_size: int = 250, seed: int = 42,
                    drift_fraction: float = 1.0, key: str = "account_id") -> DataFrame:
    """A seeded sample of at most ``sample_size`` rows with the preset shifts
    applied to the chosen share of them; columns absent from the table are
    skipped.  The sample is a top-k by seeded hash of the key, so it does not
    depend on partitioning."""
    h = F.xxhash64(F.col(key).cast("string"), F.lit(f"sample{seed}"))
    sample = table.withColumn("_h", h).orderBy("_h", key).limit(sample_size)
    from pyspark.sql import Window

    pick = F.xxhash64(F.col(key).cast("string"), F.lit(f"change{seed}"))
    changed_n = math.ceil(drift_fraction * sample_size) if drift_fraction < 1 else None
    if changed_n is not None:
        # the sample holds at most sample_size rows, so these windows are bounded
        sample = sample.withColumn("_pick", F.row_number().over(Window.orderBy(pick, key))) \
            .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy()))
        changed = F.col("_pick") <= F.ceil(F.lit(drift_fraction) * F.col("_size"))
    else:
        changed = F.lit(True)
    updates = {}
    for c, factor in PERTURB_SCALE.items():
        if c in table.columns:
            updates[c] = F.when(changed, F.col(c) * F.lit(factor)).otherwise(F.col(c))
    for c, add in PERTURB_ADD_CAPPED.items():
        if c in table.columns:
            shifted = F.when(F.col(c).isNull(), None).otherwise(
                F.least(F.col(c) + F.lit(add), F.lit(1.0)))
            updates[c] = F.when(changed, shifted).otherwise(F.col(c))
    out = sample.withColumns(updates) if updates else sample
    return out.drop("_h", "_pick", "_size")
