"""Intermediate tables in the cluster's shared folder.

Jobs that read a costly result more than once write it first.  The table cuts
the lineage: when an executor is lost, later steps read files and don't start
from the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import join_path, store_root, unique_suffix

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Where the session has Spark's own limit, texts go to Python in batches of this many bytes.
TEXT_BATCH = 8 << 20
_SPARKS_OWN = (str(64 << 20), f"{64 << 20}b", "64MB", "64m")


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory that batches of texts take in executors; a limit that the user has set stays."""
    if spark.conf.get(_BATCH_BYTES) in _SPARKS_OWN:
        spark.conf.set(_BATCH_BYTES, TEXT_BATCH)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Batches of ``size`` bytes for what runs within; a limit that the user has set stays."""
    before = spark.conf.get(_BATCH_BYTES)
    if before in (*_SPARKS_OWN, str(TEXT_BATCH)):
        spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back."""
    spark = df.sparkSession
    path = join_path(store_root(spark), "corpus", f"{name}-{unique_suffix()}")
    # Shuffle files of a written table are of no more use; without this they stay until the JVM collects garbage.
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
