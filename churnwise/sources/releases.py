"""Stored tables that are replaced together.

A release is a folder with one subfolder for each table.  Readers take the tables
that the latest manifest names, so they never meet old and new ones together, and a
load that stops midway leaves the earlier release as it was.  A load is written under
``incoming`` and moves to ``releases`` when it is whole.  Folders of earlier releases
stay for readers that are still at work; remove them when none are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import join_path, unique_suffix
from churnwise.sources import publish
from churnwise.sources.store import remove_own_folder


def current_path(spark: SparkSession, store: str, table: str) -> str:
    """The folder of a stored table in the current release."""
    return publish.latest(spark, join_path(store, "releases", "manifests"))[1].get(table, join_path(store, "tables", table))


def replace_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame],
                   expected: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Store ``tables`` in their order and make all of them current at once.

    Before that, each stored table's rows are counted against ``expected``, where
    given.  Other stored tables stay current.  Returns the new tables as stored.
    """
    load = unique_suffix()
    own, folder = join_path(store, "incoming", load), join_path(store, "releases", load)
    try:
        for name, table in tables.items():
            table.write.parquet(join_path(own, name))
        for name, rows in (expected or {}).items():
            found = spark.read.schema(tables[name].schema).parquet(join_path(own, name)).count()
            if found != rows:
                raise RuntimeError(f"the new {name} has {found} rows instead of {rows}")
        publish.move_folder(spark, own, folder)
    except BaseException:
        remove_own_folder(spark, own)
        raise
    manifests = join_path(store, "releases", "manifests")
    while True:  # again if another load was published in between
        number, current = publish.latest(spark, manifests)
        if publish.publish(spark, manifests, number, current | {name: join_path(folder, name) for name in tables}):
            return {name: spark.read.schema(table.schema).parquet(join_path(folder, name)) for name, table in tables.items()}
