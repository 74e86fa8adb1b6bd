"""Seeded, stratified train/test splits and cross-validation folds.

Rows are ordered within each label by a seeded hash of the key, so the
assignment depends only on the key, the label and the seed — never on
partitioning or row order.  Ranks come from the range-partitioned running
count (no single task sees a whole label), and per-label quotas from one
small aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.running import running_totals


def hash_rank(df: DataFrame, key: str, label: str, seed: int, salt: str = "") -> DataFrame:
    """``df`` with ``_rank``: 1-based position within its label by seeded hash."""
    h = F.xxhash64(F.col(key).cast("string"), F.lit(f"{salt}{seed}"))
    keyed = df.select("*", h.alias("_h"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, [label], ["_h", key], ["_one"])
    return ranked.withColumn("_rank", F.col("_one_cum")).drop("_h", "_one", "_one_cum")


def _test_quotas(counts: list[tuple[int, int]], test_share: float) -> dict[int, int]:
    """Per-label test counts summing to ceil(share * n), each within 1 of
    share * label count: floors first, then the largest remainders."""
    n = sum(c for _, c in counts)
    target = math.ceil(round(test_share * n, 9))
    quotas = {lab: math.floor(round(test_share * c, 9)) for lab, c in counts}
    rest = target - sum(quotas.values())
    order = sorted(counts, key=lambda lc: (-(test_share * lc[1] - quotas[lc[0]]), lc[0]))
    for lab, _ in order[:max(rest, 0)]:
        quotas[lab] += 1
    return quotas


def stratified_split(table: DataFrame, key: str = "account_id", label: str = "churn_flag",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row with ``split`` = train or test; test holds ceil(share * n) rows
    and keeps each label's share.  Label counts (one row per label) are the
    only values read back to plan the quotas."""
    counts = [(int(r[0]), int(r[1])) for r in
              table.groupBy(label).count().collect()]
    quotas = _test_quotas(counts, test_share)
    quota = F.create_map(*[x for lab, q in quotas.items() for x in (F.lit(lab), F.lit(q))])
    ranked = hash_rank(table, key, label, seed, salt="split")
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= quota[F.col(label)], "test").otherwise("train")
    ).drop("_rank")


def stratified_folds(table: DataFrame, key: str = "account_id", label: str = "churn_flag",
                     folds: int = 5, seed: int = 42) -> DataFrame:
    """Every row with ``fold`` in 0..folds-1; within a label fold sizes differ by
    at most one."""
    ranked = hash_rank(table, key, label, seed, salt="fold")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank")
