"""Groups of near-duplicate texts by bottom-k sketches and exact Jaccard similarity.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is everything reachable over links.

1.  One pass over the texts gives each a fingerprint of its whole set and a
    sketch, the 32 smallest codes of the set.  Texts with equal sets are one
    class from here on, however many they are.
2.  Inverted lists of the retained codes give the candidates.  A list of up to
    16 classes gives its pairs, of which those stay whose union sketch can belong
    to linked texts.  Longer lists give no pairs: a class for which they alone
    could make up a link goes, with the others of such lists, into a cluster.
3.  Clusters of candidates get their full sets once more.  Sets of a cluster are
    compared exactly, by blocks, and each block returns a spanning forest of its
    links, not the pairs.

Linked texts share at least 10 of 32 retained codes but for a chance under one
in a million, so candidates hold practically every link; which pairs are linked
is decided on the full sets alone.

Texts of one to four words are one shingle, the whole sequence.  Texts without
words, and nulls, have an empty set and are linked with nothing.  Repeated rows
belong to the same group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.components import components
from churnwise.llm.store import batches_of, stored

SHINGLE = 5
PERCENT = 75  # similarity from which texts are linked
SKETCH = 32
SHARED = 10  # retained codes that linked texts share at least
SHORT_LIST = 16
#: A cluster of more shingles or texts is compared by blocks.
BLOCK_SHINGLES, BLOCK_TEXTS = 400_000, 512
#: Bytes of texts that go to Python at once, and that are scanned at once.  Each core of an executor
#: needs many times as much for them, beside a heap that large tables fill.
BATCH, SLICE = 2 << 20, 1 << 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    words = W.scan(texts)
    at = W.whole_windows(words, SHINGLE)
    code = W.windows(words.code, SHINGLE)[at]
    bounds = np.searchsorted(at, words.first)
    sets = []
    for i, n in enumerate(words.counts()):
        if 0 < n < SHINGLE:
            sets.append(W.windows(words.code[words.first[i]:words.first[i + 1]], n) + np.uint64(n))
        else:
            sets.append(np.unique(code[bounds[i]:bounds[i + 1]]))
    return sets


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, limit=SLICE):
            sets = shingle_sets(part.column(1))
            print_a = np.array([W.mix(s).sum(dtype=np.uint64) for s in sets]).astype(np.uint64).view(np.int64)
            print_b = np.array([np.bitwise_xor.reduce(s * s) if len(s) else 0 for s in sets]).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(print_a), pa.array(print_b),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            reached = np.zeros(len(linked), dtype=bool)
            reached[i] = True
            edge = [i]
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
                reached[edge] = True
            label[reached] = i
    return label


def link_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are linked with which, exactly."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    columns = int(column.max()) + 1 if len(column) else 0
    step = min(max(256, (1 << 22) // n), columns)
    for low in range(0, columns, step or 1):
        a, b = np.searchsorted(column, (low, low + step))
        dense = np.zeros((n, step), dtype=np.float32)
        dense[owner[a:b], column[a:b] - low] = 1
        common += dense @ dense.T
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= PERCENT * union) & (union > 0)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block of texts, which arrive together; one link for each text at most."""
    ids: list[int] = []
    sets: list[np.ndarray] = []
    block = None

    def links() -> pa.RecordBatch:
        root = _labels(link_matrix(sets)) if len(sets) > 1 else np.arange(len(sets))
        own = np.array(ids, dtype=np.int64)
        keep = root != np.arange(len(own))
        return pa.RecordBatch.from_arrays([pa.array(own[keep]), pa.array(own[root[keep]])], ["a", "b"])

    for batch in batches:
        for part in W.slices(batch, limit=SLICE):
            found = shingle_sets(part.column(part.schema.get_field_index("text")))
            keys = zip(*(part.column(c).to_pylist() for c in ("cluster", "block_a", "block_b")))
            for key, doc, codes in zip(keys, part.column(part.schema.get_field_index("doc_id")).to_pylist(), found):
                if key != block:
                    if len(ids) > 1:
                        yield links()
                    ids, sets, block = [], [], key
                ids.append(doc)
                sets.append(codes)
    if len(ids) > 1:
        yield links()


def _candidates(classes: DataFrame) -> DataFrame:
    """Edges between classes, of which every pair of linked ones is connected."""
    lists = classes.select("doc_id", F.explode("sketch").alias("code"))
    sizes = lists.groupBy("code").agg(F.count("*").alias("n"), F.min("doc_id").alias("head")).where("n > 1")
    shared = stored(lists.join(sizes, "code"), "shared-codes")

    short = shared.where(F.col("n") <= SHORT_LIST)
    left = short.select("code", F.col("doc_id").alias("a"))
    right = short.select("code", F.col("doc_id").alias("b"))
    pairs = left.join(right, "code").where("a < b").select("a", "b").distinct()
    sketch = classes.select("doc_id", "n_shingles", "sketch")
    for side in ("a", "b"):
        pairs = pairs.join(sketch.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = pairs.where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    # A union of up to 32 codes is the whole union: then the similarity is exact.
    likely = pairs.where(F.when(F.size(union) < SKETCH, 100 * common >= PERCENT * F.size(union))
                         .otherwise(common >= SHARED)).select("a", "b")

    # Links over long lists only: enough of a sketch must be in such lists.
    long = shared.where(F.col("n") > SHORT_LIST)
    often = long.groupBy("doc_id").agg(F.count("*").alias("often")).join(sketch.drop("sketch"), "doc_id").where(
        F.col("often") >= F.when(100 * F.col("n_shingles") <= PERCENT * SKETCH, F.col("n_shingles") * PERCENT / 100)
        .otherwise(SHARED))
    hung = long.join(often.select("doc_id"), "doc_id").select(F.col("doc_id").alias("a"), "code")
    heads = hung.groupBy("code").agg(F.min("a").alias("b"))
    return likely.union(hung.join(heads, "code").where("a <> b").select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Ids are whole numbers; the component is the smallest id of the group.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with batches_of(docs.sparkSession, BATCH):
        rows = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>"),
                      "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    classes = stored(rows.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")), "classes")
    clusters = components(_candidates(classes))

    # Large clusters are dealt into blocks; every two blocks of a cluster meet in one task.
    blocks = (clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component")
              .agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks")))
    placed = (clusters.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .where("blocks = 1 OR own <> other")
              .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"),
                      F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b")))
    keys = ["cluster", "block_a", "block_b"]
    links = (texts.join(placed, "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
             .mapInArrow(_forest, "a long, b long"))
    with batches_of(docs.sparkSession, BATCH):
        groups = components(links)

    known = (classes.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select(*same, "copies", "doc_id", F.coalesce("component", "doc_id").alias("component"))
             .where("copies > 1 OR component <> doc_id").select(*same, "component"))
    return rows.join(known, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group, with its own columns.

    Ids may be missing or repeated: rows are told apart by a number of their own,
    and of each group the row with the smallest id stays, null ids last.  Texts
    without words are in no group and all stay.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    # Stored, as the numbers would change if the rows were read in another order.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    groups = near_duplicate_groups(numbered, row, text).select(F.col("doc_id").alias(row), "component_id")
    ids = numbered.select(row, F.col(doc_id).alias("id"))
    kept = groups.join(ids, row).groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", row)).alias("first")).select(F.col(f"first.{row}").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
