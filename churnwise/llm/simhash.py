"""Groups of near-duplicate texts by SimHash fingerprints and covering masks.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all
three-word shingles of a text.  Two texts are linked when their fingerprints differ
in at most three bits; a group is everything reachable over links.

1.  Texts with one fingerprint are one class from here on, however many they are.
2.  Every bit gets a vector of four bits, and every vector but zero gives a mask: the
    bits whose vectors have an odd product with it.  Any three bits leave a vector whose
    products with theirs are all even, so each pair of linked fingerprints agrees on all
    bits of one of the 15 masks.  A mask's buckets hold the fingerprints that agree on it.
3.  Fingerprints in a bucket of up to 256 are compared, and a spanning forest of their
    links goes on, not the pairs.  A larger bucket is dealt out anew by 15 masks over the
    bits that it leaves free.  After three such steps at most eight bits are free, so no
    bucket outgrows a task and no link is lost.

Texts of one or two words are one shingle, the whole sequence.  Texts without words,
and nulls, have fingerprint zero, which is linked like any other.  Rows without an id
belong to a group but don't name it: a group of such rows alone has no component id.
Repeated rows belong to the same group, and empty tables give empty results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.components import components
from churnwise.llm.store import stored

SHINGLE = 3
SEED = 42
RADIUS = 3
BUCKET = 256
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts that overlap by all but one word of a shingle."""
    at, words = 0, []
    while at < len(text):
        space = _SPACE.search(text, at + PIECE)
        to = space.start() if space else len(text)
        words = words[1 - SHINGLE:] + text[at:to].split()
        at = to
        if len(words) >= SHINGLE or at == len(text):
            yield words


def fingerprint(text: bytes) -> int:
    """The fingerprint of one text, as a signed number."""
    ones, n = np.zeros(64, dtype=np.int64), 0
    for words in _pieces(text.lower()):
        if not words:
            continue
        joined = b" ".join(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size + 1) - 1
        spans = zip((end - size).tolist(), end[min(SHINGLE, len(words)) - 1:].tolist())
        codes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        for low in range(0, len(codes), 1 << 14):
            bits = np.unpackbits(codes[low:low + (1 << 14)].view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
        n += len(codes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(texts: Column) -> Column:
    """The fingerprint of each text of a column, as a signed number."""
    def each(column: pa.Array) -> pa.Array:
        found = [fingerprint(data[a:b]) for part in W.slices(pa.record_batch([column], ["text"]))
                 for whole, bounds in [W.text_bytes(part.column(0))] for data in [whole.tobytes()]
                 for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.array(found, pa.int64())

    return F.arrow_udf(each, "long")(texts)


def covering_masks(free: int = 2**64 - 1, radius: int = RADIUS) -> list[int]:
    """Masks over the ``free`` bits, of which each ``radius`` bits are missing from one altogether."""
    vectors = range(1, 2 ** (radius + 1))
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bit for k, bit in enumerate(bits) if (vectors[k % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def spanning_links(bits: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints of one bucket, enough to connect all that are; buckets stand together."""
    pairs, step = [], 1
    near = np.arange(len(bits))
    while len(near := near[near + step < len(bits)]) and len(near := near[bucket[near] == bucket[near + step]]):
        close = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= RADIUS]
        pairs.append((close, close + step))
        step += 1
    a, b = (np.concatenate([p[i] for p in pairs] or [near[:0]]) for i in (0, 1))
    root = np.arange(len(bits))
    while True:  # every link hangs both ends on the smaller root
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            linked = np.flatnonzero(root != np.arange(len(bits)))
            return linked, root[linked]
        root = after


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        bits = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        bucket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        a, b = spanning_links(bits, bucket)
        yield pa.RecordBatch.from_arrays([pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64))], ["a", "b"])


def fingerprint_links(classes: DataFrame) -> DataFrame:
    """``a, b``: links that connect all fingerprints within the radius; ``classes`` has each ``print`` once."""
    spark = classes.sparkSession
    rows = classes.select("print", F.lit(0).cast("long").alias("seen"))
    seen, links = [0], []
    while seen:
        # At most 15 masks for each of those before, whatever the number of texts.
        masks = sorted({(s, s | _signed(m)) for s in seen for m in covering_masks(~s & (2**64 - 1))})
        table = F.broadcast(spark.createDataFrame(masks, "seen long, mask long"))
        dealt = rows.join(table, "seen").select("print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
        sizes = dealt.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(dealt.join(sizes, ["mask", "key"]), "fingerprint-buckets")
        small = shared.where(F.col("n") <= BUCKET).groupBy("mask", "key").agg(F.collect_list("print").alias("prints"))
        links.append(small.select("prints").mapInArrow(_bucket_links, "a long, b long"))
        rows = shared.where(F.col("n") > BUCKET).select("print", F.col("mask").alias("seen")).distinct()
        seen = [r["seen"] for r in rows.select("seen").distinct().collect()]
    union = links[0]
    for more in links[1:]:
        union = union.union(more)
    return union


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, print, component_id`` for every row; the component is the smallest id of the group."""
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text)).alias("print")), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "fingerprint-classes")
    groups = stored(components(fingerprint_links(classes)).join(classes, F.col("node") == F.col("print"))
                    .select("print", "component", "first"), "fingerprint-groups")
    first = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    known = groups.join(first, "component").select("print", "component_id").union(
        classes.where("copies > 1").join(groups, "print", "left_anti").select("print", "first"))
    # Texts that stand alone are not in the table and name their own group.
    return rows.join(known.withColumn("grouped", F.lit(True)), "print", "left").select(
        "doc_id", "print", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
