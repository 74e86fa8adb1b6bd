"""Stored, reusable results keyed by what they were computed from.

A derived table (such as the feature table as of a date) is written once
under a key made of its parameters, a fingerprint of its input tables (path,
size, number of files and time of change) and a fingerprint of the code that
computes it.  Later jobs with the same key read the stored copy; any change
to the inputs or the code gives a new key, so a stale copy is never read.
Each writer writes its own folder and readers take any complete one, so
concurrent builds never clobber each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import join_path, unique_suffix

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the files at ``path``; 0 if there are none."""
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the tables at ``paths``: time of change, bytes and number of files.

    It takes the same few calls for a table of any number of files.  Tables are
    changed by writing or removing files, which shows in one of the three.
    """
    h = hashlib.sha1()
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            h.update(b"<missing>")
            continue
        whole = fs.getContentSummary(p)
        changed = fs.getFileStatus(p).getModificationTime()
        h.update(f"|{changed}|{whole.getLength()}|{whole.getFileCount()}".encode())
    return h.hexdigest()[:16]


def code_fingerprint(modules: list[str]) -> str:
    """A digest of the package source files that compute a result."""
    h = hashlib.sha1()
    for rel in modules:
        with open(os.path.join(_PACKAGE, rel), "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()[:16]


def complete_copy(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """A fully written copy under ``folder`` (one holding ``marker``), if any."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            return st.getPath().toString()
    return None


def mark_complete(spark: SparkSession, path: str, marker: str = "_complete") -> None:
    """Write a completion marker inside ``path`` after everything else."""
    spark.range(1).write.mode("overwrite").parquet(join_path(path, marker))


def stored_or_built(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Read the stored copy under ``folder``, or build, store and read it."""
    found = complete_copy(spark, folder)
    if found is None:
        found = join_path(folder, unique_suffix())
        writer = build().write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(found)
    return spark.read.parquet(found)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
