"""Score whole documents with a recurrent language model trained on the corpus itself.

The words of all training documents are counted.  The most frequent ones and the
classes of the others, by ending, are the symbols of a recurrent network.  A word
outside the network's vocabulary has the chance of its class times its share of the
class, from the counts over the whole corpus.

The network's first weights come from a quick fit to a few documents.  From there
every partition learns from its own training documents, every token of them once,
and after each of a few rounds the partitions' weights are averaged.  So the network
learns from the whole corpus, and only averages reach the driver.

Counts of up to a million frequent words go to every executor.  Rarer words are
joined with their counts, so the vocabulary may grow with the corpus.

A text's tokens are its words, lower-cased, and one end.  Null and empty texts
are the end alone.  Repeated rows are scored, and counted, each on its own.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.recurrent import Network
from churnwise.llm.store import stored

#: Words of the network, among them the end, and classes of all other words.
FREQUENT, ENDINGS = 1024, 64
#: Words whose counts are sent to every executor at most.
SENT_WORDS = 1_000_000
#: Documents of the first fit, about, and tokens learnt in one run.
SAMPLE_TEXTS, SAMPLE_TOKENS = 1000, 256
#: Rounds between which weights are averaged; each training document is in one of them, with all its tokens.
ROUNDS, RATE = 3, 0.002
#: Tokens that a task gathers before it learns from them.
LEARNT_AT_ONCE = 200_000
#: Weights in one row of those that tasks send to be averaged.
PIECE = 4096
END = np.uint64(0xE0D)


def ending_class(words: W.Words) -> np.ndarray:
    """A class for each word by its last two letters, without a closing mark."""
    data = words.data
    last = words.end - 1
    last = last - ((data[last] < 0x30) & (words.end - words.start > 1))
    pair = data[last].astype(np.uint64) | data[np.maximum(last - 1, words.start)].astype(np.uint64) << np.uint64(8)
    return (W.mix((pair | np.uint64(0x2020)) + np.uint64(1)) % np.uint64(ENDINGS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, limit=12 << 20):
            words = W.scan(part.column(0))
            codes, first, n = np.unique(words.code, return_index=True, return_counts=True)
            classes = ending_class(words)[first] if len(codes) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(codes, END).view(np.int64)), pa.array(np.append(classes, 0).astype(np.int32)),
                 pa.array(np.append(n, part.num_rows).astype(np.int64))], ["code", "ending", "n"])


class Vocabulary:
    """Counts of the more frequent words, and what is known of the classes of the others."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, tops: np.ndarray, open_words: np.ndarray, open_tokens: np.ndarray):
        order = np.argsort(codes)
        self.codes = codes[order]
        self.log_count = np.log10(counts[order] + 1)
        self.rank = np.full(len(codes), -1, dtype=np.int32)
        self.rank[np.searchsorted(self.codes, tops)] = np.arange(len(tops))
        self.log_open = np.log10(open_words + open_tokens + 1.0)  # unseen words share one place

    def look_up(self, words: W.Words) -> tuple[np.ndarray, ...]:
        """Codes, symbols, log counts (NaN if not here) of all tokens with their ends, and the texts' bounds."""
        tokens, inverse = np.unique(np.append(words.code, END), return_inverse=True)
        at = np.minimum(np.searchsorted(self.codes, tokens), len(self.codes) - 1)
        here = self.codes[at] == tokens if len(self.codes) else np.zeros(len(tokens), bool)
        log_count = np.where(here, self.log_count[at], np.nan)
        rank = np.where(here, self.rank[at], -1)
        texts = len(words.first) - 1
        bounds = words.first + np.arange(texts + 1)
        place = np.full(bounds[-1], inverse[-1])
        endings = np.zeros(bounds[-1], dtype=np.int64)
        own = np.arange(len(words.code)) + words.text_of_word()
        place[own] = inverse[:-1]
        if len(own):
            endings[own] = ending_class(words)
        symbols = np.where(rank[place] >= 0, rank[place], FREQUENT + endings)
        return tokens[place], symbols, log_count[place], bounds


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int, int, int]:
    """The vocabulary to send, the count from which words are in it, and all tokens and words."""
    steps = sorted({int(1.5 ** i) for i in range(1, 90)})
    row = counts.agg(F.sum("n"), F.count("*"), *[F.count(F.when(F.col("n") >= s, 1)) for s in steps]).first()
    least = next(s for s, n in zip(steps, row[2:]) if n <= SENT_WORDS)
    sent = counts.where(F.col("n") >= least).select("code", "n").toArrow()
    tops = counts.orderBy(F.desc("n"), "code").limit(FREQUENT).collect()
    of_class = {r["ending"]: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    words, tokens = (np.array([of_class[k][c] if k in of_class else 0 for k in range(ENDINGS)]) for c in ("words", "n"))
    for r in tops:
        words[r["ending"]] -= 1
        tokens[r["ending"]] -= r["n"]
    top_codes = np.array([r["code"] for r in tops], dtype=np.int64).view(np.uint64)
    codes, n = sent["code"].to_numpy(), sent["n"].to_numpy()
    more = np.flatnonzero(~np.isin(top_codes, codes.view(np.uint64)))  # in a tiny corpus, frequent words may be rare
    codes = np.concatenate([codes.view(np.uint64), top_codes[more]])
    n = np.concatenate([n, np.array([tops[i]["n"] for i in more], dtype=np.int64)])
    return Vocabulary(codes, n, top_codes, words, tokens), least, row[0] or 0, row[1]


def _train(learned: DataFrame, vocabulary, n_texts: int) -> Network:
    """A network fitted to windows of a sample of the training texts, spread over the corpus by hash."""
    share = min(1.0, SAMPLE_TEXTS / max(1, n_texts))
    chosen = learned.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                codes, symbols, _, bounds = vocabulary.value.look_up(W.scan(part.column(1)))
                at = np.maximum(0, np.diff(bounds) - SAMPLE_TOKENS)
                at = bounds[:-1] + (codes[bounds[:-1]] % (at + 1).astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(
                    [symbols[a:min(a + SAMPLE_TOKENS, b)].astype(np.int16) for a, b in zip(at, bounds[1:])],
                    pa.list_(pa.int16()))], ["symbols"])

    texts = [np.array(r["symbols"], dtype=np.int64) for r in chosen.select("doc_id", "text").mapInArrow(
        windows, "symbols array<smallint>").collect()]
    network = Network(FREQUENT, ENDINGS)
    if texts:
        texts = sorted(texts, key=lambda t: t.tobytes())
        network.start_from(texts)
        network.fit(texts, epochs=4)
    return network


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each piece of the weights, by the tokens that they were learnt from."""
    total: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for piece, n, values in zip(*(c.to_pylist() for c in batch.columns)):
            before, own = total.get(piece, (0, 0))
            total[piece] = before + n, own + n * np.frombuffer(values, np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([(v / n).astype(np.float32).tobytes() for n, v in total.values()], pa.binary())],
        ["piece", "weights"])


def _runs(symbols: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """All symbols of each text, in runs of bounded length."""
    return [symbols[i:min(i + SAMPLE_TOKENS, b)] for a, b in zip(bounds.tolist(), bounds[1:].tolist())
            for i in range(a, b, SAMPLE_TOKENS)]


def _learn_everywhere(learned: DataFrame, vocabulary, network: Network) -> Network:
    """The network after all partitions have learnt from all training documents."""
    sc = learned.sparkSession.sparkContext

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, runs, size, seen = copy.deepcopy(current.value), [], 0, 0
        for batch in batches:
            for part in W.slices(batch):
                _, symbols, _, bounds = vocabulary.value.look_up(W.scan(part.column(0)))
                runs += _runs(symbols, bounds)
                size += len(symbols)
                if size >= LEARNT_AT_ONCE:
                    own.fit(runs, epochs=1, rows=128, rate=RATE)
                    runs, size, seen = [], 0, seen + size
        if runs:
            own.fit(runs, epochs=1, rows=128, rate=RATE)
        if seen + size:
            weights = own.flat()
            pieces = [weights[i:i + PIECE].tobytes() for i in range(0, len(weights), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([seen + size] * len(pieces), pa.int64()),
                                              pa.array(pieces, pa.binary())], ["piece", "n", "weights"])

    for turn in range(ROUNDS):
        current = sc.broadcast(network)
        own = learned.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == turn).select("text")
        rows = (own.mapInArrow(trained, "piece int, n long, weights binary").repartition("piece")
                .mapInArrow(_averaged, "piece int, weights binary").collect())
        if rows:
            network = copy.deepcopy(network)
            network.set_flat(np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(rows, key=lambda r: r["piece"])), np.float32))
    return network


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document, from a model of those that aren't ``held_out``.

    ``score`` is the model's log10 chance of the whole text and ``base_score``
    that of single words with one added to each count.
    """
    key = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    learned = texts.where("NOT held_out")
    counts = stored(learned.select("text").mapInArrow(_counts, "code long, ending int, n long")
                    .groupBy("code").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    vocabulary, least, n_tokens, n_words = _vocabulary(counts)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(vocabulary)
    network = sc.broadcast(_learn_everywhere(learned, shared, _train(learned, shared, learned.count())))
    log_all = float(np.log10(n_tokens + n_words + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        words, model = shared.value, network.value
        for batch in batches:
            for part in W.slices(batch, limit=12 << 20):
                codes, symbols, log_count, bounds = words.look_up(W.scan(part.column(1)))
                n = np.diff(bounds)
                own = np.repeat(np.arange(len(n)), n)
                rare = np.isnan(log_count)
                log_count[rare] = 0
                counted = np.bincount(own, log_count, minlength=len(n))
                is_open = symbols >= FREQUENT
                in_class = np.zeros(len(symbols))
                in_class[is_open] = log_count[is_open] - words.log_open[symbols[is_open] - FREQUENT]
                score = model.score(symbols, bounds) / np.log(10) + np.bincount(own, in_class, minlength=len(n))
                some = np.concatenate([[0], np.cumsum(np.bincount(own[rare], minlength=len(n)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(n))), part.column(0), part.column(2), pa.array(n),
                     pa.array(n - np.diff(some)), pa.array(counted - n * log_all), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(some), pa.array(codes[rare].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
                row += len(n)

    rows = stored(texts.mapInArrow(scored, f"row long, doc_id {key}, held_out boolean, n_tokens long, n_known long, "
                                           "base_score double, score double, rare array<long>"), "scored-texts")
    # Rare words that no training text has add nothing: the log of one is zero.
    rest = (rows.select("row", F.explode("rare").alias("code")).join(counts.where(F.col("n") < least), "code")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    known, more = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0))
    return rows.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
