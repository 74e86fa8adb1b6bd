"""Find and cut passages that repeat an earlier document, also with small changes.

1.  Seeds: of every four runs of four words in a row, the run with the smallest
    code is kept.  Seeds in one document only go, so a changed word leaves no trace
    between the seeds around it.
2.  Links: each seed is tied to the next one in its document, and to all those in
    the next 40 words.  Single seeds are common phrases; a link is nearly as rare as
    a sentence.  It is matched with its first document, that with the smallest id,
    so the matches grow with the text and not with the number of pairs.  Where a
    passage is made of phrases from several earlier documents, the links across
    their borders still lead to the first document with the whole.
3.  Chains: matches of a document and a source on one diagonal form segments.
    A Fenwick tree over positions in the source finds the best chain of segments
    that advance in both texts, less a cost for the words between them.
4.  Alignment: the words of both texts are compared along each chain, between
    its segments and beyond its ends.  A passage counts from 50 words and four
    fifths of equal words.  A chain with fewer equal words is split where it has the
    most unequal ones, and each part judged on its own.

Null and empty texts, and texts under 50 words, have no passages.  Rows that
share an id don't repeat each other; rows without an id come last.  Of equal documents,
all but that with the smallest id are one repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.store import stored

SEED, EVERY = 4, 4
NEAR_LINK = 32  # words between the seeds of a link at most
#: Words between the first and last seed of a long link at most; 50 equal words are sure to hold one.
LONG_LINK = 40
LEAST_WORDS = 50
LEAST_EQUAL = 0.8
GAP_COST = 0.3
JOIN_GAP = 32  # matches on one diagonal, so near each other, are one segment
MARGIN = 64  # source words fetched around a chain, also the grid of fetched spans


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = pick(x[:len(x) - step], x[step:])
        done += step
    return x


def seeds(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and codes of the seeds of some texts."""
    at = W.whole_windows(words, SEED + EVERY - 1)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = W.windows(words.code, SEED)
    least = np.zeros(len(code), dtype=np.uint64)
    least[at] = _sliding(code, EVERY, np.minimum)[at]
    padded = np.concatenate([np.zeros(EVERY - 1, np.uint64), least])
    chosen = np.flatnonzero(_sliding(padded, EVERY, np.maximum) == code)
    # Text that goes round, as "la la la", has one seed again and again.  One of every
    # four words stays, and its place in the run becomes part of the code, so that runs
    # in two texts match step by step.
    code = code[chosen]
    text = np.searchsorted(words.first, chosen, side="right")
    again = np.zeros(len(chosen), dtype=bool)
    again[1:] = (code[1:] == code[:-1]) & (text[1:] == text[:-1])
    start = chosen[np.maximum.accumulate(np.where(again, 0, np.arange(len(chosen))))]
    step = (chosen - start) // EVERY
    keep = ~again
    keep[1:] |= step[1:] != step[:-1]
    return chosen[keep], code[keep] ^ (step[keep].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch):
            words = W.scan(part.column(1))
            at, code = seeds(words)
            text = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), part.column(0).take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["code", "doc_id", "at"])


def links(doc: np.ndarray, at: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the links between seeds, sorted by document and place, and the numbers of their first and last seeds."""
    n = len(doc)
    every = np.arange(n)
    a = np.flatnonzero((doc[1:] == doc[:-1]) & (at[1:] - at[:-1] <= NEAR_LINK))
    found = [(W.mix(code[a] * np.uint64(3) + code[a + 1]), a, a + 1)]
    # Places of all documents on one line, too far apart for a link.
    new = np.append(True, doc[1:] != doc[:-1])[:n]
    first = np.maximum.accumulate(np.where(new, every, 0))
    shift = np.cumsum(np.where(new, np.append(0, at[:-1])[:n] + LONG_LINK + 1, 0))
    line = at + shift
    last = np.searchsorted(line, line + LONG_LINK, side="right") - 1
    a = np.flatnonzero((last > every + 1) & (first[last] == first))
    found.append((W.runs(code, a, last[a] + 1), a, last[a]))
    return tuple(np.concatenate(v) for v in zip(*found))


def _link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "doc_id"):
        doc, at, code = (table[c].to_numpy() for c in ("doc_id", "at", "code"))
        new = np.ones(len(doc), dtype=bool)  # rows that share an id may share seeds
        new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1]) | (code[1:] != code[:-1])
        doc, at, code = doc[new], at[new], code[new].view(np.uint64)
        link, a, b = links(doc, at.astype(np.int64), code)
        yield pa.RecordBatch.from_arrays([pa.array(link.view(np.int64)), pa.array(doc[a]), pa.array(at[a]), pa.array(at[b])],
                                         ["link", "doc_id", "at", "to"])


def chain(x0: list[int], x1: list[int], y0: list[int], y1: list[int]) -> list[list[int]]:
    """Split segments ``x0:x1, y0:y1`` into chains that advance in x and y, the best first.

    A chain is worth its words less a cost for each word skipped on either side.
    """
    n = len(x0)
    if n == 1:
        return [[0]]
    ranks = {y: r for r, y in enumerate(sorted(set(y1)), 1)}
    tops = sorted(ranks)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ranks) + 1)
    score, before = [0.0] * n, [-1] * n
    waiting = sorted(range(n), key=lambda i: x1[i])
    ready = 0
    for i in sorted(range(n), key=lambda i: (x0[i], x1[i])):
        while ready < n and x1[waiting[ready]] <= x0[i]:
            j = waiting[ready]
            value, r = (score[j] + GAP_COST * (x1[j] + y1[j]), j), ranks[y1[j]]
            while r < len(tree):
                tree[r] = max(tree[r], value)
                r += r & -r
            ready += 1
        r, best = int(np.searchsorted(tops, y0[i], side="right")), (-np.inf, -1)
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * (x0[i] + y0[i])
        score[i] = x1[i] - x0[i] + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
    chains, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        own = []
        while i >= 0 and not used[i]:
            used[i] = True
            own.append(i)
            i = before[i]
        if own:
            chains.append(own[::-1])
    return chains


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows, cut so that no value of ``key`` is in two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or rest and rest[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "doc_id"):
        # Both seeds of a link are matches, and most seeds are in several links.
        doc, source, x, y = (np.concatenate([table[a].to_numpy(), table[b].to_numpy()]).astype(np.int64) for a, b in (
            ("doc_id", "doc_id"), ("source_id", "source_id"), ("at", "to"), ("source_at", "source_to")))
        order = np.lexsort((x, x - y, source, doc))
        doc, source, x, y = doc[order], source[order], x[order], y[order]
        once = np.ones(len(doc), dtype=bool)
        once[1:] = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        doc, source, x, y = doc[once], source[once], x[once], y[once]
        other = np.ones(len(doc), dtype=bool)
        other[1:] = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])
        new = other.copy()
        new[1:] |= ((x - y)[1:] != (x - y)[:-1]) | (x[1:] - x[:-1] > JOIN_GAP)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1
        x0, y0, x1, y1 = x[first], y[first], x[last] + SEED, y[last] + SEED
        groups = np.flatnonzero(other[first])
        rows = []
        for a, b in zip(groups.tolist(), np.append(groups[1:], len(first)).tolist()):
            xs, xe, ys, ye = (v[a:b].tolist() for v in (x0, x1, y0, y1))
            for own in chain(xs, xe, ys, ye):
                if xe[own[-1]] - xs[own[0]] > SEED:  # a seed alone is a common phrase
                    low = max(0, ys[own[0]] - MARGIN) // MARGIN * MARGIN
                    rows.append((int(doc[first[a]]), int(source[first[a]]), low, (ye[own[-1]] // MARGIN + 2) * MARGIN,
                                 [v for i in own for v in (xs[i], ys[i], xe[i] - xs[i])]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 4 + [pa.list_(pa.int64())])],
            ["doc_id", "source_id", "low", "high", "segments"])


def _source_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch):
            words = W.scan(part.column(1))
            code = words.code.astype(np.uint32)
            spans = part.column(2)
            text = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
            low, high = spans.flatten().flatten()
            for at in range(0, len(text), 10_000):
                i, a, b = (np.asarray(v[at:at + 10_000]) for v in (text, low, high))
                first, last = words.first[i] + a, np.minimum(words.first[i] + b, words.first[i + 1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(i)), pa.array(a), pa.array(b),
                     pa.array([code[x:y].tobytes() for x, y in zip(first.tolist(), last.tolist())], pa.binary())],
                    ["source_id", "low", "high", "words"])


def _ahead(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """For each start of ``a``, the lengths of its longest common subsequences with all starts of ``b``."""
    row = np.zeros(len(b) + 1, dtype=np.int32)
    yield row
    for value in a:
        after = np.zeros_like(row)
        after[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == value)))
        row = after
        yield row


def common(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places in both texts of the words of a longest common subsequence."""
    if len(a) > 1 and len(a) * len(b) > 1 << 21:  # halves, so that memory stays small
        half = len(a) // 2
        for left in _ahead(a[:half], b):
            pass
        for right in _ahead(a[half:][::-1], b[::-1]):
            pass
        cut = int(np.argmax(left + right[::-1]))
        return common(a[:half], b[:cut]) + [(x + half, y + cut) for x, y in common(a[half:], b[cut:])]
    rows = [row.tolist() for row in _ahead(a, b)]
    x, y, pairs = len(a), len(b), []
    while rows[x][y]:
        if rows[x - 1][y] == rows[x][y]:
            x -= 1
        elif rows[x][y - 1] == rows[x][y]:
            y -= 1
        else:
            x, y = x - 1, y - 1
            pairs.append((x, y))
    return pairs[::-1]


def _extend(equal: np.ndarray) -> int:
    """How far a passage goes on."""
    score = np.cumsum(np.where(equal, 1, -3))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(score, 0)) - score > 24)
    score = score[:lost[0]] if len(lost) else score
    return int(np.argmax(score)) + 1 if len(score) and score.max() > 0 else 0


def passages(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Bounds in both texts, and the number of equal words, of the passages among equal words at ``x`` and ``y``.

    The whole is one passage if enough of its words are equal.  Otherwise the part
    with the most equal words, less a cost for each unequal one, is judged, and what
    lies before and after it.  The cost goes up until every part left has enough.
    """
    gaps = np.maximum(np.diff(x, prepend=x[:1]), np.diff(y, prepend=y[:1])) - 1
    gaps[:1] = 0
    found, waiting = [], [(0, len(x), 1)]
    while waiting:
        a, b, cost = waiting.pop()
        if b - a < LEAST_EQUAL * LEAST_WORDS:
            continue
        sizes = x[b - 1] + 1 - x[a], y[b - 1] + 1 - y[a]
        if min(sizes) >= LEAST_WORDS and b - a >= LEAST_EQUAL * max(sizes):
            found.append((int(x[a]), int(x[b - 1]) + 1, int(y[a]), int(y[b - 1]) + 1, b - a))
        elif cost <= 4:  # at four, a part has more than four equal words for each unequal one
            total = np.cumsum(1 - cost * gaps[a:b])
            before = total - 1  # of a part that begins with this word
            least = np.minimum.accumulate(before)
            end = int(np.argmax(total - least))
            start = int(np.argmin(before[:end + 1]))
            waiting += [(a, a + start, cost), (a + start, a + end + 1, cost + 1), (a + end + 1, b, cost)]
    return sorted(found)


def align(text: np.ndarray, source: np.ndarray, segments: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Bounds in both texts and the number of equal words of each passage along a chain."""
    x, y, _ = segments[0]
    reach = min(x, y)
    back = _extend((text[x - reach:x] == source[y - reach:y])[::-1])
    end_x, end_y = segments[-1][:2] + segments[-1][2]
    reach = min(len(text) - end_x, len(source) - end_y)
    on = _extend(text[end_x:end_x + reach] == source[end_y:end_y + reach])
    segments = np.concatenate([[(x - back, y - back, back)], segments, [(end_x, end_y, on)]])
    places = []
    end_x, end_y = segments[0][:2]
    for x, y, size in segments:
        if x > end_x and y > end_y:
            places.append(np.array(common(text[end_x:x], source[end_y:y]), dtype=np.int64).reshape(-1, 2) + [end_x, end_y])
        places.append(np.flatnonzero(text[x:x + size] == source[y:y + size])[:, None] + [x, y])
        end_x, end_y = x + size, y + size
    return passages(*np.concatenate(places).T)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "n_equal"]
    for batch in batches:
        for part in W.slices(batch):
            words = W.scan(part.column(1))
            code = words.code.astype(np.uint32)
            rows = []
            for i, (doc, found) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                own = code[words.first[i]:words.first[i + 1]]
                for c in found:
                    segments = np.array(c["segments"], dtype=np.int64).reshape(-1, 3) - [0, c["low"], 0]
                    for x, xe, y, ye, equal in align(own, np.frombuffer(c["words"], np.uint32), segments):
                        rows.append((doc, x, xe, c["source_id"], y + c["low"], ye + c["low"], equal))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(7)], names)


def _told_apart(docs: DataFrame, doc_id: str) -> bool:
    """Whether every row has an id of its own."""
    return docs.groupBy(doc_id).agg(F.count("*").alias("n")).where(F.col(doc_id).isNull() | (F.col("n") > 1)).isEmpty()


def _numbered(docs: DataFrame, doc_id: str, number: str) -> DataFrame:
    """Rows numbered in the order of their ids, those without one last."""
    # Stored, as the numbers would change if the rows were read in another order.
    return stored(docs.orderBy(F.col(doc_id).asc_nulls_last()).withColumn(number, F.monotonically_increasing_id()), "numbered-texts")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage of a document that an earlier document has.

    ``start:end`` are its words in the document, counted from 0, and
    ``source_start:source_end`` those in the source.  Ids are whole numbers.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    if _told_apart(texts, "doc_id"):
        return _passages(texts)
    rows = _numbered(texts, "doc_id", "row")
    found = _passages(rows.select(F.col("row").alias("doc_id"), "text"))
    for column in ("doc_id", "source_id"):
        ids = rows.select(F.col("row").alias(column), F.col("doc_id").alias("id"))
        found = found.join(ids, column).drop(column).withColumnRenamed("id", column)
    return found.where(~F.coalesce(F.col("doc_id") == F.col("source_id"), F.lit(False))).select(
        "doc_id", "start", "end", "source_id", "source_start", "source_end", "n_equal")


def _passages(texts: DataFrame) -> DataFrame:
    """The passages of ``texts``, whose ids tell all rows apart."""
    found = texts.mapInArrow(_seed_rows, "code long, doc_id long, at int")
    repeated = stored(found.groupBy("code").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                      .where("low < high").select("code"), "repeated-seeds")
    tied = stored(found.join(repeated, "code").repartition("doc_id").sortWithinPartitions("doc_id", "at", "code").mapInArrow(
        _link_rows, "link long, doc_id long, at int, to int"), "links")
    first = stored(tied.groupBy("link").agg(F.min(F.struct("doc_id", "at", "to")).alias("first"), F.max("doc_id").alias("last"))
                   .where("first.doc_id < last").select("link", F.col("first.doc_id").alias("source_id"),
                                                        F.col("first.at").alias("source_at"), F.col("first.to").alias("source_to")), "first-links")
    matches = tied.join(first, "link").where("doc_id <> source_id").drop("link")
    chains = stored(matches.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _chains, "doc_id long, source_id long, low long, high long, segments array<long>"), "chains")

    # A source is scanned once for all of its spans, of which its length allows only so many.
    spans = chains.groupBy("source_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    sources = (texts.join(spans, texts["doc_id"] == spans["source_id"]).select("doc_id", "text", "spans")
               .mapInArrow(_source_words, "source_id long, low long, high long, words binary"))
    of_doc = chains.join(sources, ["source_id", "low", "high"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("source_id", "low", "segments", "words")).alias("chains"))
    return texts.join(of_doc, "doc_id").mapInArrow(
        _aligned, "doc_id long, start long, end long, source_id long, source_start long, source_end long, n_equal long")


def cut_words(texts: Column, spans: Column) -> Column:
    """The texts without the words in ``spans`` (array of struct start, end) and what stands between them."""
    def each(column: pa.Array, found: pa.Array) -> pa.Array:
        out = column.to_pylist()
        for i, own in enumerate(found.to_pylist()):
            if own and out[i]:
                words = W.scan(column.slice(i, 1))
                keep = np.ones(len(words.data), dtype=bool)
                for span in own:
                    keep[words.start[span["start"]]:words.end[span["end"] - 1]] = False
                out[i] = words.data[keep].tobytes().decode()
        return pa.array(out, pa.string())

    return F.arrow_udf(each, "string")(texts, spans)


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without passages that an earlier document has; what is left empty by that goes.

    Each row is cut by itself, also where ids are missing or shared.
    """
    spans, key, row, columns = "spans", "spans_of", "row", docs.columns
    while {spans, key, row} & set(columns):
        spans, key, row = spans + "_", key + "_", row + "_"
    if not _told_apart(docs, doc_id):
        docs, doc_id = _numbered(docs, doc_id, row), row
    found = _passages(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))).groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans))
    cut = docs.join(found, F.col(doc_id) == F.col(key), "left").withColumn(
        text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(cut_words(F.col(text), F.col(spans))))
    return cut.where(F.col(spans).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*columns)
