"""Ranks of all rows by a distributed radix sort.

Keys are whole numbers, read as a row of digits.  Passes go from the last digit to the
first, and each is a stable counting sort: rows are counted by digit and by block of
their present order, sums over the counts say where each digit of each block begins,
and a row's new place is that start plus its rank among the rows of its block and
digit.  No task holds more than one block, also if all keys are equal, and places are
exact at any size, without samples or range borders.  Each pass is stored, so that a
lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.store import stored

BITS = 12
#: A block has up to two to the power of this many rows.
BLOCK_BITS = 18


def _digits(rows: DataFrame, keys: list[tuple[str, bool]]) -> list[Column]:
    """Digits of the composite key, the last first, without those in which all rows agree."""
    ends = rows.agg(*[f(F.col(key)).alias(f"{name}_{i}") for i, (key, _) in enumerate(keys)
                      for name, f in (("low", F.min), ("high", F.max))]).first()
    found = []
    for i, (key, descending) in reversed(list(enumerate(keys))):
        if ends[f"low_{i}"] is None:
            continue
        # With the sign turned, the order of the bits is the order of the numbers.
        bits = F.col(key).bitwiseXOR(F.lit(-2**63))
        bits = F.bitwise_not(bits) if descending else bits
        width = ((ends[f"low_{i}"] ^ ends[f"high_{i}"]) & (2**64 - 1)).bit_length()
        found += [F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(2**BITS - 1)) for at in range(0, width, BITS)]
    return found


def ranked(rows: DataFrame, keys: list[tuple[str, bool]], rank: str = "rank") -> DataFrame:
    """Add each row's rank from 1 by long columns without nulls; a key is ``(column, descending)``.

    Rows with equal keys get different ranks in the order in which they were read.
    """
    rows = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "unsorted")
    for digit in _digits(rows, keys) or [F.lit(0).cast("long")]:
        dealt = rows.withColumns({"_digit": digit, "_block": F.shiftright("_place", BLOCK_BITS)})
        counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
        earlier_blocks = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        # One row for each digit, 4096 at most.
        smaller_digits = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
        digits = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select(
            "_digit", F.coalesce(F.sum("n").over(smaller_digits), F.lit(0)).alias("_first"))
        starts = counts.withColumn("_before", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0))).join(
            F.broadcast(digits), "_digit").select("_digit", "_block", (F.col("_first") + F.col("_before")).alias("_start"))
        own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
        rows = stored(dealt.withColumn("_own", own).join(starts, ["_digit", "_block"])
                      .withColumn("_place", F.col("_start") + F.col("_own") - 1).select(*rows.columns), "sorted-by-digit")
    return rows.withColumn(rank, F.col("_place") + 1).drop("_place")
