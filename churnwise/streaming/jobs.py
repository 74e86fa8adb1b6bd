"""Streaming jobs: score scoring requests and ingest usage lines as they land.

Both read their table folder as a file stream with a declared schema and merge
each batch into a stored table with one row for each key: a job stopped and
started again resumes where it left off, neither losing nor repeating rows.  Tests drive them with ``availableNow`` triggers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import models
from churnwise.plans.scoring import parsed_requests, request_records, serving_model, with_defaults
from churnwise.session import join_path, store_root
from churnwise.sources.keyed import KeyedTable
from churnwise.sources.raw import table_path
from churnwise.sources.schemas import RAW_SCHEMAS


def _stream_folder(store: str, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return join_path(store, "streams", f"{name}_{tag}")


def _file_stream(spark: SparkSession, path: str, table: str, pattern: str | None) -> DataFrame:
    """A file stream over a table's file or folder; ``pattern`` limits it to some file names."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if path.endswith(".parquet"):  # a stream takes a single file only by a pattern, here one of one name
        path = path.removesuffix("parquet") + "{parquet}"
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(path)


def _run(query_writer):
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def _merge_stream(stream: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Merge what has arrived on a stream into a keyed table, batch by batch."""
    def merge(batch: DataFrame, number: int) -> None:
        # The checkpoint's own file names the stream; a new checkpoint counts its batches anew.
        table.merge(batch, number, table.spark.read.text(join_path(checkpoint, "metadata")).first()[0])

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def stream_score_requests(spark: SparkSession, data_dir: str, store: str | None = None,
                          source: str | None = None, pattern: str | None = None) -> DataFrame:
    """Score requests as they arrive; return everything scored so far.

    The stored table has one row for each record of a request.  A request that is
    delivered again changes nothing, also if another model serves by then: its first
    scores stay.  Malformed requests go to a rejects sink, and the serving model is
    loaded once before the stream starts.  Late or out-of-order requests are scored
    like any other: no watermark discards them.
    """
    store = store or store_root(spark)
    source = source or table_path(data_dir, "scoring_requests")
    folder = _stream_folder(store, "scored_requests", f"{source}|{pattern}")
    model = serving_model(spark, data_dir, store)
    stream = _file_stream(spark, source, "scoring_requests", pattern)
    parsed = parsed_requests(stream, distinct=False)

    keep = ["request_id", "record_index", "received_at"]
    records = request_records(parsed)
    scored = models.request_scores(
        models.probabilities(model, with_defaults(records, keep), keep), keep)
    table = KeyedTable(spark, join_path(folder, "scored"), scored.schema, ("request_id", "record_index"))
    _merge_stream(scored, table, join_path(folder, "checkpoint_scored"))
    rejects = parsed.where(~F.col("accepted")).select("request_id", "received_at", "channel",
                                                      "payload")
    _run(rejects.writeStream.format("parquet").outputMode("append").option("path", join_path(folder, "rejects"))
         .option("checkpointLocation", join_path(folder, "checkpoint_rejects")))
    return table.read().select("request_id", "record_index", "received_at", "churn_probability", "churn_prediction",
                               "risk_level")


def usage_stream_ingest(spark: SparkSession, data_dir: str, store: str | None = None,
                        source: str | None = None, pattern: str | None = None) -> DataFrame:
    """Ingest usage lines as they land; the stored usage keeps the first line
    per usage_id in file order, however lines are split into arrivals.

    Each batch is merged into the buckets of its ids, so earlier lines are read only
    where a new one may replace them.  A small stats table records, after each run, the
    lines read so far, the rows that stay, and the repeats dropped between the two.
    """
    store = store or store_root(spark)
    source = source or table_path(data_dir, "feature_usage")
    folder = _stream_folder(store, "usage", f"{source}|{pattern}")
    table = KeyedTable(spark, join_path(folder, "rows"), RAW_SCHEMAS["feature_usage"], ("usage_id",), ("source_file", "source_line"))
    _merge_stream(_file_stream(spark, source, "feature_usage", pattern), table, join_path(folder, "checkpoint_rows"))
    read, kept = table.counts()
    spark.createDataFrame([(read, kept, read - kept)], "rows_read long, rows_stored long, rows_dropped long").select(
        F.current_timestamp().alias("run_at"), "*").write.mode("append").parquet(join_path(folder, "stats"))
    return table.read()
