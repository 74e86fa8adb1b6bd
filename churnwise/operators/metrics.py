"""Classification metrics of a score column against a 0/1 label.

Metrics take a table of (score, label) rather than a model, so any score —
a model's probability or a hand-built risk score — can be evaluated.  Rows
are first counted per distinct score (a map-side partial aggregate); curves
and the exact AUC then need only running sums over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even
from churnwise.operators.running import running_totals


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score value (null scores dropped)."""
    return (scored.where(F.col(score).isNotNull())
            .groupBy(F.col(score).cast("double").alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F1 at every distinct score used as threshold
    (predicted positive when score >= threshold)."""
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, [], ["threshold"], ["pos", "neg"], descending=True)
    total = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("all_pos"))
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp.cast("double"), F.col("all_pos").cast("double")),
                        F.lit(0.0))
    out = cum.crossJoin(F.broadcast(total)).select(
        "threshold", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        precision.alias("precision"), recall.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the greatest F1; the lowest threshold wins ties."""
    best = F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold")))
    return curve.agg(best.alias("b")).select("b.threshold", "b.f1")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC (tied scores count one half), with class counts.

    AUC is the sum over distinct scores of positives x (negatives scored
    lower + half the negatives scored equal), over positives x negatives.
    """
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, [], ["threshold"], ["neg"], inclusive=False)
    agg = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_cum") + F.col("neg") * 0.5)).alias("_wins"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return agg.select(
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives"))
        .alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
                   bins: int = 10000) -> DataFrame:
    """ROC AUC from scores binned into ``bins`` equal-width bins over their range.

    Pairs within one bin count one half, so the error is at most half the
    share of (positive, negative) pairs falling in a common bin.  Only the
    bin counts (at most ``bins`` rows) are ordered, in one small window.
    """
    from pyspark.sql import Window

    s = scored.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("s"), (F.col(label) == 1).alias("y"))
    rng = s.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    width = F.greatest(F.col("hi") - F.col("lo"), F.lit(1e-300))
    binned = s.crossJoin(F.broadcast(rng)).select(
        F.least(F.floor((F.col("s") - F.col("lo")) / width * bins), F.lit(bins - 1))
        .cast("int").alias("bin"), "y")
    counts = binned.groupBy("bin").agg(F.count_if("y").alias("pos"),
                                       F.count_if(~F.col("y")).alias("neg"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = cum.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("w"),
                  F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return agg.select(
        F.try_divide(F.col("w"), F.col("positives").cast("double") * F.col("negatives"))
        .alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def classification_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                           label: str = "label") -> DataFrame:
    """Confusion counts and rounded precision, recall, F1, accuracy and AUC at a
    threshold (positive when score >= threshold); 0 on a zero divisor."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label) == 1
    counts = scored.agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    auc = roc_auc(scored, score, label).select("auc")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return counts.crossJoin(auc).select(
        F.lit(float(threshold)).alias("threshold"),
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        round_half_even(p, 4).alias("precision"), round_half_even(r, 4).alias("recall"),
        round_half_even(f1, 4).alias("f1"),
        round_half_even(ratio(tp + tn, tp + fp + fn + tn), 4).alias("accuracy"),
        round_half_even(F.coalesce(F.col("auc"), F.lit(0.0)), 4).alias("auc"))


def _placed(scored: DataFrame, score: str, label: str, place: str) -> DataFrame:
    """Add each row's place among the other class: the share that its score is on the right side of.

    Ties count one half.  The mean place of either class is the AUC.
    """
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, [], ["threshold"], ["pos", "neg"], inclusive=False)
    total = counts.agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    places = cum.crossJoin(F.broadcast(total)).select(
        F.col("threshold").alias("_at"),
        F.try_divide(F.col("neg_cum") + F.col("neg") / 2, F.col("_n")).alias("_of_pos"),
        F.try_divide(F.col("_p") - F.col("pos_cum") - F.col("pos") / 2, F.col("_p")).alias("_of_neg"))
    return scored.join(places, F.col(score).cast("double") == F.col("_at"), "left").withColumn(
        place, F.when(F.col(label) == 1, F.col("_of_pos")).otherwise(F.col("_of_neg"))).drop("_at", "_of_pos", "_of_neg")


def paired_auc(scored: DataFrame, first: str, second: str, label: str = "label") -> DataFrame:
    """AUCs of two scores of the same rows, and the standard error of their difference.

    DeLong's estimate: the rows' places under both scores, and the variance of the
    difference within each class.  It is null when a class has fewer than two rows or
    a score is missing.
    """
    placed = _placed(_placed(scored, first, label, "_first"), second, label, "_second")
    pos, change = F.col(label) == 1, F.col("_second") - F.col("_first")
    parts = [F.try_divide(F.var_samp(F.when(own, change)), F.count(F.when(own, change))) for own in (pos, ~pos)]
    enough = [F.count(F.when(own, change)) > 1 for own in (pos, ~pos)]
    return placed.agg(F.avg(F.when(pos, F.col("_first"))).alias("first_auc"), F.avg(F.when(pos, F.col("_second"))).alias("second_auc"),
                      F.when(enough[0] & enough[1], F.sqrt(parts[0] + parts[1])).alias("standard_error"))
