"""Draw documents that resemble a target, by importance weights.

All runs of one to three words of a text fall into hashed buckets.  A bucket's gain is
how much more often the target has it than the corpus, on a logarithmic scale, and a
document's weight is the sum of gains over its runs, looked up in one array.  A random
number from the document's id is added to the weight; the documents with the highest
sums are a sample drawn without replacement, each with a chance in proportion to its
importance.  They are found with a radix sort over score and id.

Null texts have no words.  Documents with under ``LEAST_WORDS`` words, or without an
id, count towards the corpus but are not drawn.  Repeated rows take a rank each.  An
empty target is allowed: then common runs weigh least.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.radix_sort import ranked
from churnwise.llm.store import stored

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
SCALE = 1000


def _byte_step() -> np.ndarray:
    """What a zero byte after a text does to each byte of its CRC-32, which is linear."""
    x = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        x = (x >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (x & np.uint32(1)))
    return x


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_STEPS = [_byte_step()]  # for 1, 2, 4, ... bytes
while len(_STEPS) < 32:
    _STEPS.append(_apply(_STEPS[-1], _STEPS[-1]))


def moved(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The share of a text's CRC-32 in that of the text followed by ``size`` more bytes."""
    crc = crc.copy()
    for bit in range(int(size.max()).bit_length() if len(size) else 0):
        rows = np.flatnonzero(size >> bit & 1)
        crc[rows] = _apply(_STEPS[bit], crc[rows])
    return crc


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text; and for runs of one, two and three words the first word's text and the bucket."""
    words = W.scan(texts, W.ALPHANUMERIC)
    text = words.text_of_word()
    _, first, inverse = np.unique(words.code, return_index=True, return_inverse=True)
    distinct = [words.string(i).lower() for i in first]
    alone = np.array([zlib.crc32(w) for w in distinct], dtype=np.uint32)[inverse]
    space = zlib.crc32(b" ")
    after_space = np.array([zlib.crc32(w, space) for w in distinct], dtype=np.uint32)[inverse]
    size = words.end - words.start + 1
    runs, crc = [(text, alone % BUCKETS)], alone
    for n in range(1, LONGEST_RUN):
        crc = moved(crc[:-1], size[n:]) ^ after_space[n:]
        inside = text[:-n] == text[n:]
        runs.append((text[:-n][inside], crc[inside] % BUCKETS))
    return words.counts(), runs


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in W.slices(batch):
            for _, bucket in run_buckets(part.column(0))[1]:
                total += np.bincount(bucket, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    rows = texts.select(text).mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for r in rows.collect():  # one row for each bucket
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, in thousandths."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weighed(texts: Column, gains: np.ndarray) -> Column:
    def each(column: pa.Array) -> pa.Array:
        n_words, n_runs, weight = [], [], []
        for part in W.slices(pa.record_batch([column], ["text"])):
            counts, runs = run_buckets(part.column(0))
            n_words.append(counts)
            n_runs.append(sum(np.bincount(text, minlength=len(counts)) for text, _ in runs))
            total = np.zeros(len(counts), dtype=np.int64)
            for text, bucket in runs:
                sums = np.concatenate([[0], np.cumsum(gains[bucket])])
                total += np.diff(sums[np.searchsorted(text, np.arange(len(counts) + 1))])
            weight.append(total)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_runs, weight)],
                                          ["n_words", "n_features", "weight"])

    return F.arrow_udf(each, "n_words long, n_features long, weight long")(texts)


def draw_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row; the rank is null where it is not drawn.

    ``percent`` of the documents that are long enough are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                     16, 10).cast("long") + 0.5) / 2**32
    luck = F.floor(-SCALE * F.log(-F.log(chance)))
    rows = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), _weighed(F.col(text), gains).alias("w"))
                  .select("doc_id", "w.*").withColumn("score", F.col("weight") + luck), "weights")
    able = F.coalesce((F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull(), F.lit(False))
    drawn = rows.where(able).count() * percent // 100
    order = ranked(rows.where(able), [("score", True), ("doc_id", False)])
    return order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        rows.where(~able).withColumn("rank", F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn documents with their own columns; rows that share an id are drawn together."""
    drawn = draw_ranks(docs, target, percent, seed, doc_id, text).where("rank IS NOT NULL")
    ids = drawn.select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(ids, doc_id, "left_semi").select(*docs.columns)
