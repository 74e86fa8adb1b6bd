"""Language-model scores: exact counts, right gradients, and better held-out chances than single words."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from churnwise.llm import language_model
from churnwise.llm.queries import score_documents
from churnwise.llm.recurrent import Network


def test_base_scores_and_held_out_gain(spark, data_root, monkeypatch):
    monkeypatch.setattr(language_model, "SENT_WORDS", 3000)  # most words take the way over the join
    monkeypatch.setattr(language_model, "SAMPLE_TEXTS", 300)
    rows = score_documents(spark, f"{data_root}/odd").collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    assert len(rows) == len(docs)
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t in docs.items()}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        assert r["held_out"] == held[r["doc_id"]] and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in counts for t in own))
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    new = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in new) > 0.97 * sum(r["base_score"] for r in new)


def test_chances_sum_to_one_and_states_carry_over():
    network = Network(100, 5, hidden=6)
    state = np.random.default_rng(0).normal(size=(1, 6)).astype(np.float32)
    chances, _ = network.log_chance(np.repeat(state, 105, axis=0), np.arange(105))
    assert np.isclose(np.exp(chances).sum(), 1, atol=1e-4)
    texts = [np.array([1, 2, 101, 7]), np.array([3]), np.array([], np.int64), np.arange(50)]
    first = np.cumsum([0, *map(len, texts)])
    got = network.score(np.concatenate(texts).astype(np.int64), first, window=7)
    for text, score in zip(texts, got):
        state, plain = np.zeros((1, 6), np.float32), 0.0
        for symbol in text:
            plain += network.log_chance(state, np.array([symbol]))[0][0]
            state, _ = network.step(state, np.array([symbol]))
        assert np.isclose(score, plain, atol=1e-3)


def test_gradients_equal_small_differences():
    network = Network(70, 3, hidden=4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rng = np.random.default_rng(1)
    symbols, mask = rng.integers(0, 73, (3, 5)), np.array([[1] * 5, [1] * 3 + [0] * 2, [1] * 4 + [0]], bool)
    state = rng.normal(size=(3, 4))
    gradient, _, _ = network.window_gradient(state, symbols, mask)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.argmax(np.abs(gradient[name])), weight.shape)
        values = []
        for step in (1e-5, -2e-5):
            weight[at] += step
            values.append(network.window_gradient(state, symbols, mask)[1])
        weight[at] += 1e-5
        assert np.isclose((values[0] - values[1]) / 2e-5, gradient[name][at], rtol=1e-4), name


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, F.lit(False)).count() == 0


def test_score_equals_a_plain_version(spark, monkeypatch):
    # Texts made up for the test, with more words than the network has.
    frequent = language_model.FREQUENT
    network = Network(frequent, language_model.ENDINGS, hidden=5)
    monkeypatch.setattr(language_model, "_learn_everywhere", lambda *_: network)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.geometric(0.001, 60)) for _ in range(60)] + ["never seen", "", None]
    docs = spark.createDataFrame([(i, t, i % 5 == 2) for i, t in enumerate(texts)], "doc_id long, text string, new boolean")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("new")).collect()}
    scan = lambda w: language_model.W.scan(pa.array([w]))
    code = lambda w: int((scan(w).code if w else np.array([language_model.END])).view(np.int64)[0])
    ending = lambda w: int(language_model.ending_class(scan(w))[0])
    tokens = [[*(t or "").split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 2 for w in own)
    tops = sorted(counts, key=lambda w: (-counts[w], code(w)))[:frequent]
    assert len(counts) > frequent
    shared = Counter({k: 1 for k in range(language_model.ENDINGS)})
    for w in counts.keys() - set(tops):
        shared[ending(w)] += counts[w] + 1
    for i, own in enumerate(tokens):
        state, plain = np.zeros((1, 5), np.float32), 0.0
        for w in own:
            symbol = np.array([tops.index(w) if w in tops else frequent + ending(w)])
            plain += network.log_chance(state, symbol)[0][0] / math.log(10)
            if w not in tops:
                plain += math.log10((counts[w] + 1) / shared[ending(w)])
            state, _ = network.step(state, symbol)
        assert math.isclose(got[i], plain, abs_tol=1e-3), i


def test_weights_are_averaged_by_tokens():
    network = Network(70, 3, hidden=4)
    flat = network.flat()
    rows = [(0, 10, flat), (0, 30, flat + 4)]
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                                        pa.array([r[2].astype(np.float32).tobytes() for r in rows])], ["piece", "n", "weights"])
    mean = np.frombuffer(next(language_model._averaged(iter([batch]))).column(1)[0].as_py(), np.float32)
    assert np.allclose(mean, flat + 3, atol=1e-5)
    network.set_flat(mean)
    assert np.array_equal(network.flat(), mean) and network.weights["words"].shape == (2, 4, 64)


def test_every_token_of_every_text_is_learnt_once():
    symbols, bounds = np.arange(1500), np.array([0, 1, 700, 701, 1500])
    runs = language_model._runs(symbols, bounds)
    assert np.array_equal(np.concatenate(runs), symbols)
    assert max(map(len, runs)) <= language_model.SAMPLE_TOKENS and {0, 1, 700, 701} <= {int(r[0]) for r in runs}


def test_chances_of_large_and_small_weights_equal_a_plain_softmax():
    for size in (0.1, 40.0):  # the larger ones leave the range of exp in single precision
        network = Network(100, 5, hidden=6)
        network.weights["classes"] *= size * 10
        network.weights["words"] *= size * 10
        states = np.random.default_rng(3).uniform(-1, 1, (105, 6)).astype(np.float32)
        found, _ = network.log_chance(states, np.arange(105))
        w = {k: v.astype(np.float64) for k, v in network.weights.items()}
        plain = lambda x, i: x[i] - x.max() - math.log(np.exp(x - x.max()).sum())
        for symbol, (state, chance) in enumerate(zip(states, found)):
            own = int(network.class_of(np.array([symbol]))[0])
            right = plain(state @ w["classes"] + w["class_bias"], own)
            if symbol < 100:
                right += plain(state @ w["words"][own] + w["word_bias"][own], symbol % 64)
            assert math.isclose(chance, right, rel_tol=1e-4, abs_tol=1e-4)
