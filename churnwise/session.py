"""Spark session and storage-location helpers.

Every job in this package runs on a caller-provided ``SparkSession``.  The
helpers here build a sensible local session for tests and scripts and resolve
the shared folder where jobs persist tables, models and reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session setting naming the folder where stored tables, models and reports live.
STORE_CONF = "spark.churnwise.store"

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_JOINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Bytes of a stored table for each shuffle partition; sorted in memory, rows take some twenty times as much.
TABLE_BYTES_PER_PARTITION = 8 << 20


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "churnwise", checkpoint_dir: str | None = None,
                  store: str | None = None) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock.

    ``checkpoint_dir`` and ``store`` are applied only when given; on a cluster
    both come from the cluster's own configuration.
    """
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if store:
        builder = builder.config(STORE_CONF, store)
    session = (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    ensure_checkpoint_dir(session)
    return session


def store_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    Uses ``spark.churnwise.store`` when set, else a ``churnwise`` folder under
    the cluster's ``spark.checkpoint.dir``, else one under the SQL warehouse
    folder, which a cluster configures as shared storage for its tables.
    """
    conf = spark.conf
    explicit = conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/churnwise"
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/churnwise"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when the conf names one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            sc.setCheckpointDir(ckpt)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that shuffles start with."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(_FIRST_PARTITIONS, None) or 0))


def spread_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles of a table start with enough partitions for a task to sort its rows in memory.

    With a fixed number, sorts of larger tables spill.  The number only goes up, and Spark
    joins partitions that turn out small; a partition size that the user has set stays.
    """
    needed = -(-table_bytes // TABLE_BYTES_PER_PARTITION)
    if needed > shuffle_partitions(spark):
        spark.conf.set(_FIRST_PARTITIONS, needed)
    if spark.conf.get(_JOINED_BYTES) in (str(64 << 20), f"{64 << 20}b", "64MB", "64m"):
        spark.conf.set(_JOINED_BYTES, 2 * TABLE_BYTES_PER_PARTITION)


def unique_suffix() -> str:
    """A short unique token for naming folders a job creates for itself."""
    return uuid.uuid4().hex[:12]


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping any URI scheme of the first piece."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])



def materialize(df):
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured (``spark.checkpoint.dir``) the rows are
    written there and lineage is cut, so a lost executor does not force the
    upstream scans and shuffles to rerun.  Without one the rows are persisted
    in memory and on local disk.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
