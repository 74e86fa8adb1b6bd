"""Pack documents into training sequences, in order, by dynamic programming.

Documents follow each other as one stream of tokens, which is cut into sequences
of at most 4096.  A shorter sequence is padded to 4096 unless its length is a
power of two.  Cuts lie at ends of documents or sentences; the search takes
those with the least padding plus penalties for cut documents.

The best cost up to a cut is the least, over the cuts up to 4096 tokens before
it, of their cost plus the padding in between.  As padding falls by one for each
token, a monotone queue holds the candidates, and each cut enters and leaves it
once.

Each partition is packed by itself, in blocks of whole documents, so nothing is
shuffled.  Null and empty texts are one end token.  Repeated rows are packed
each on its own.  Rows need a fixed order within partitions, as files have.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.tokens import WordTokenizer, text_ids, tokenizer_json

LENGTH = 4096
END_ID = 2
BLOCK_TOKENS = 1_000_000
#: Costs in tokens of padding: for each sequence, for a cut after a sentence, and within one.
SEQUENCE, SENTENCE, WITHIN = 8, 2, 24


def _distinct(places: np.ndarray) -> np.ndarray:
    places.sort(kind="stable")
    return places[np.diff(places, prepend=-1) > 0]


def possible_cuts(total: int, documents: np.ndarray, sentences: np.ndarray,
                  length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``total`` tokens may be cut, from 0 to the end, and the cost of a cut there."""
    # Cuts within sentences: where no sentence ends for long, and before the last
    # end, so that the rest can be made of powers of two.
    powers = 2 ** np.arange(length.bit_length())
    rest = np.concatenate([powers, (powers[:, None] + powers).ravel(), [0, total]])
    marks = _distinct(np.concatenate([documents, sentences, total - rest[rest <= total]]).astype(np.int64))
    wide = np.flatnonzero(np.diff(marks) > length // 4)
    more = [np.arange(marks[i], marks[i + 1], length // 8) for i in wide]
    marks = _distinct(np.concatenate([marks, *more]))
    penalty = np.full(len(marks), WITHIN + SEQUENCE)
    penalty[np.searchsorted(marks, sentences)] = SENTENCE + SEQUENCE
    penalty[np.searchsorted(marks, documents)] = SEQUENCE
    return marks, penalty


def cheapest_cuts(marks: np.ndarray, penalty: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The ends of sequences, among ``marks``, with the least padding and penalties."""
    # Earlier marks at a distance of a power of two, from which no padding is due.
    exact: dict[int, list[int]] = defaultdict(list)
    for power in 2 ** np.arange(length.bit_length()):
        at = np.searchsorted(marks, marks - power)
        same = np.flatnonzero((marks >= power) & (marks[at] == marks - power))
        for i, j in zip(same.tolist(), at[same].tolist()):
            exact[i].append(j)
    place, extra = marks.tolist(), penalty.tolist()
    cost, before = [0] * len(place), [0] * len(place)
    queue = deque([(0, 0, 0)])  # cost plus place, place, index; costs rise to the right
    for i in range(1, len(place)):
        here = place[i]
        while queue[0][1] < here - length:
            queue.popleft()
        best, _, origin = queue[0]
        best += length - here
        if i in exact:
            for j in exact[i]:
                if cost[j] < best:
                    best, origin = cost[j], j
        cost[i], before[i] = best + extra[i], origin
        value = cost[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts, i = [], len(place) - 1
    while i:
        cuts.append(place[i])
        i = before[i]
    return np.array(cuts[::-1], dtype=np.int64)


def _pieces(ids: np.ndarray, bounds: np.ndarray, sentences: np.ndarray, keys: pa.Array, sequence: int) -> tuple[pa.RecordBatch, int]:
    """Rows for the pieces of a block, and the next sequence number."""
    cuts = cheapest_cuts(*possible_cuts(len(ids), bounds[1:], sentences))
    starts = np.unique(np.concatenate([bounds[:-1], cuts[:-1]]))
    ends = np.append(starts[1:], len(ids))
    doc = np.searchsorted(bounds, starts, side="right") - 1
    own = np.searchsorted(cuts, starts, side="right")
    begin = np.concatenate([[0], cuts])[own]
    offsets = np.append(starts, len(ids)).astype(np.int64) * 4
    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    batch = pa.RecordBatch.from_arrays(
        [keys.take(pa.array(doc)), pa.array(starts - bounds[doc]), pa.array(ends - starts),
         pa.array((bounds[1:] - bounds[:-1])[doc]), pa.array(own + sequence), pa.array(starts - begin), data.cast(pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return batch, sequence + len(cuts)


def pack(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start`` is the piece's place in the document and ``offset`` that in the
    sequence; ``ids`` holds the token ids as little-endian 32-bit numbers.
    ``tokenizer`` is the path of a tokenizer file that splits at white space.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, "word_bpe_49k.json"))
    key = docs.schema[doc_id].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(content.value)  # goes with the task, so that idle workers don't hold it
        sequence = TaskContext.get().partitionId() << 36
        parts, size = [], 0

        def block() -> tuple[pa.RecordBatch, int]:
            shift = np.cumsum([0] + [len(p[0]) for p in parts])
            bounds = np.concatenate([[0], *(p[1][1:] + s for p, s in zip(parts, shift))])
            return _pieces(np.concatenate([p[0] for p in parts]), bounds,
                           np.concatenate([p[2] + s for p, s in zip(parts, shift)]),
                           pa.concat_arrays([p[3] for p in parts]), sequence)

        for batch in batches:
            for part in W.slices(batch, limit=3 << 20):
                parts.append((*text_ids(encoder, part.column(1), END_ID), part.column(0)))
                size += len(parts[-1][0])
                if size >= BLOCK_TOKENS:
                    out, sequence = block()
                    yield out
                    parts, size = [], 0
        if parts:
            yield block()[0]
        del encoder, parts
        W.give_back()

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        packed, f"doc_id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
