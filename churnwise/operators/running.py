"""Running totals over ordered groups without putting a group in one task.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one
task, which fails when a group holds a large share of a big table (a label
over all accounts, a feature over all of its values).  Here the rows are
range-partitioned on (group, order) instead, so every task holds a
contiguous slice of roughly equal size; running sums are taken within each
slice and shifted by the totals of the slices before it.  Those per-slice
totals form a table bounded by the number of slices (plus group boundaries),
which is what gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize, shuffle_partitions

_SLICE = "_slice"


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   sum_cols: list[str], descending: bool = False,
                   inclusive: bool = True, slices: int | None = None) -> DataFrame:
    """Add ``<c>_cum`` for every ``c`` in ``sum_cols``: the sum of ``c`` over
    rows of the same group that come before (and, when ``inclusive``, at) the
    row in ``order_cols`` order.

    The order columns together with the group columns must identify a row
    (aggregate ties first), so that the result does not depend on how rows
    are partitioned.
    """
    spark = df.sparkSession
    n = slices or shuffle_partitions(spark)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
    tagged = materialize(ranged.withColumn(_SLICE, F.spark_partition_id()))

    totals = tagged.groupBy(_SLICE, *group_cols).agg(
        *[F.sum(c).alias(f"{c}_slice") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SLICE, *group_cols,
        *[F.coalesce(F.sum(f"{c}_slice").over(before), F.lit(0)).alias(f"{c}_offset")
          for c in sum_cols])

    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(_SLICE, *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}_local")
               for c in sum_cols])
    joined = local.join(F.broadcast(offsets), [_SLICE, *group_cols], "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"{c}_offset") + F.col(f"{c}_local")).alias(f"{c}_cum") for c in sum_cols])
    return out
