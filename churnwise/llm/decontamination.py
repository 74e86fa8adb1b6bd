"""Find and remove benchmark passages in training documents.

A benchmark item is cut into windows of 13 words; an item of fewer words is one
window.  The windows' codes go to every executor as sorted arrays, and each
document is scanned once: codes are looked up, hits are verified on the words
themselves, and all words inside a hit are marked.

Benchmarks are sent in blocks of bounded size.  A benchmark of any size works:
documents pass once for each block, and what was found so far goes along.

Null texts have no words: such items match nothing and such documents have no
hits.  An item without words is ignored.  Repeated items count once, repeated
documents each on their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.store import stored

WINDOW = 13
#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARS = 8_000_000
FOUND = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class WindowSet:
    """Windows of one length: sorted codes, their words, and the items that hold them."""

    size: int
    codes: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    seen: np.ndarray  # by the low 20 bits of a code, whether any window has them

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` that are in the set, and where in the set."""
        maybe = np.flatnonzero(self.seen[(codes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
        same = self.codes[at] == codes[maybe]
        return maybe[same], at[same]


def window_sets(items: list[tuple[str, str]], window: int = WINDOW) -> list[WindowSet]:
    """The windows of benchmark items, given as (id, text), by length."""
    by_size: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = _WORD.findall((text or "").encode().lower())
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            by_size[size][b" ".join(found[i:i + size])].add(item)
    sets = []
    for size, windows in sorted(by_size.items()):
        texts = list(windows)
        scanned = W.scan(pa.array([t.decode() for t in texts]), W.ALPHANUMERIC)
        codes = W.windows(scanned.code, size)[scanned.first[:-1]]
        order = np.argsort(codes)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[(codes & np.uint64(0xFFFFF)).astype(np.int64)] = True
        sets.append(WindowSet(size, codes[order], [texts[i] for i in order],
                              [sorted(windows[texts[i]]) for i in order], seen))
    return sets


def find_hits(texts: pa.Array, sets: list[WindowSet], before: list[dict | None]) -> list[dict]:
    """Marked words and matching items of each text, with those found ``before``."""
    words = W.scan(texts, W.ALPHANUMERIC)
    marks = np.zeros(len(words.code) + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for found in sets:
        at = W.whole_windows(words, found.size)
        hits, which = found.find(W.windows(words.code, found.size)[at])
        text = np.searchsorted(words.first, at[hits], side="right") - 1
        for i, k, t in zip(at[hits].tolist(), which.tolist(), text.tolist()):
            if b" ".join(words.string(j) for j in range(i, i + found.size)).lower() == found.words[k]:
                marks[i] += 1
                marks[i + found.size] -= 1
                items[t].update(found.items[k])
    for t, old in enumerate(before):
        if old and old["items"]:
            np.add.at(marks, words.first[t] + np.array(old["starts"], np.int64), 1)
            np.add.at(marks, words.first[t] + np.array(old["ends"], np.int64), -1)
            items[t].update(old["items"])
    hit = np.cumsum(marks[:-1]) > 0
    rows = []
    for t, n in enumerate(words.counts().tolist()):
        row = {"n_words": n, "n_hit": 0, "starts": [], "ends": [], "items": []}
        if t in items:
            own = hit[words.first[t]:words.first[t + 1]].astype(np.int8)
            edges = np.diff(own, prepend=0, append=0)
            row |= {"n_hit": int(own.sum()), "starts": np.flatnonzero(edges == 1).tolist(),
                    "ends": np.flatnonzero(edges == -1).tolist(), "items": sorted(items[t])}
        rows.append(row)
    return rows


def _found(texts: Column, before: Column, shared: Broadcast) -> Column:
    """Struct of marked words and items, after those found ``before``."""
    def each(column: pa.Array, old: pa.Array) -> pa.Array:
        rows: list[dict] = []
        for part in W.slices(pa.record_batch([column, old], ["text", "old"])):
            rows += find_hits(part.column(0), shared.value, part.column(1).to_pylist())
        return pa.array(rows, _FOUND_TYPE)

    return F.arrow_udf(each, FOUND)(texts, before)


def with_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", hits: str = "hits",
              item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
              block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add a struct column with each document's marked words and matching items.

    ``starts`` and ``ends`` bound the runs of marked words, counted from 0.
    """
    bench = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = bench.agg(F.sum(F.length("text") + 40)).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    of_block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    sc = docs.sparkSession.sparkContext
    out = docs.withColumn(hits, F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for block in range(blocks):
        rows = bench.where((of_block == block) & F.col("text").isNotNull() & F.col("item").isNotNull()).collect()
        shared = sc.broadcast(window_sets([(r["item"], r["text"]) for r in rows], window))
        out = out.withColumn(hits, _found(F.col(text), F.col(hits), shared))
        if block + 1 < blocks:
            out = stored(out, "decontamination")
    return out


_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", pa.list_(pa.int64())),
                         ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def is_contaminated(hits: str = "hits") -> Column:
    """A document is contaminated when a twentieth of its words or more are marked."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    column = "hits"
    while column in docs.columns:
        column += "_"
    return with_hits(docs, benchmark, text, column).where(~is_contaminated(column)).select(*docs.columns)


def cut_hits(texts: Column, hits: Column) -> Column:
    """The texts without their marked words and what stands between these."""
    def each(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, hit in zip(column.to_pylist(), found.to_pylist()):
            if text and hit and hit["items"]:
                words = W.scan(pa.array([text]), W.ALPHANUMERIC)
                at, kept = 0, []
                for a, b in zip(hit["starts"], hit["ends"]):
                    kept.append(words.data[at:words.start[a]].tobytes())
                    at = words.end[b - 1]
                text = b"".join([*kept, words.data[at:].tobytes()]).decode()
            out.append(text)
        return pa.array(out, pa.string())

    return F.arrow_udf(each, "string")(texts, hits)
