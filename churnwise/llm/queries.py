"""Corpus jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm import (clustering, decontamination, edited_counts, language_model, near_duplicates, packing, quality_rules,
                           repeated_passages, resampling, simhash, url_filter)
from churnwise.llm.store import stored, use_small_batches

#: Hosts and paths, with all subdomains, that are settled by hand; the longest rule wins.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows = quality_rules.with_ledger(docs).select("doc_id", "ledger.*")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed"), "length_and_repeats/1")).alias("base_failed"),
        quality_rules.passes(F.col("failed")).alias("kept"),
        F.col("failed").alias("failed_rules"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages, and whether it is contaminated."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_hits(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document; one document of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier document."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chances of each document by a model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the character models."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, keep=("page_id",))


def count_masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document before and after personal data are masked."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return edited_counts.with_edited_counts(docs, edited_counts.masking_edits(F.col("text"))).select("doc_id", "counts.*")


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance for the benchmark's distribution, and its rank if it is drawn."""
    return resampling.draw_ranks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia and a checksum of the centroid."""
    found = clustering.cluster(_table(spark, data_dir, "embeddings"))
    rows = stored(found.rows, "clusters")
    centroids = spark.createDataFrame([(c, ",".join(map(str, x))) for c, x in enumerate(found.centroids)], "cluster int, centre string")
    # One row for each cluster.
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(centroids, "cluster")
    whole = sums.select("*", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"))
    return rows.join(F.broadcast(whole), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of those within three bits."""
    return simhash.fingerprint_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
