"""Weights, scores and ranks against a plain version; the radix sort against sorted()."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from churnwise.llm import radix_sort, resampling


def plain_draw(docs, target):
    def runs(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    corpus = {i: runs(t) for i, t in docs}
    s, t = Counter(b for _, r in corpus.values() for b in r), Counter(b for x in target for b in runs(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = {}
    for i, (_, r) in corpus.items():
        weight = sum(map(gain, r))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in corpus.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:5 * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_draw_equals_a_plain_version(spark):
    # Texts made up for the test.
    rng = random.Random(6)
    word = lambda: rng.choice(["Tax", "é", "x1", "the", "of", "w" * 70]) + str(rng.randrange(40))
    docs = [(i, " ,".join(word() for _ in range(rng.randrange(60)))) for i in range(400)] + [(900, None), (901, ""), (902, "--"), (903, "z" * 40000)]
    target = [" ".join(word() for _ in range(30)) for _ in range(8)] + [None]
    got = resampling.draw_ranks(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()} == plain_draw(docs, target)


def test_drawn_documents_keep_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(i if i else None, text, i) for i in range(41)], "doc_id long, text string, weight int")
    target = docs.limit(0)
    drawn = resampling.resampled(docs, target).collect()
    assert len(drawn) == 2 and all(r["weight"] == r["doc_id"] for r in drawn)
    assert resampling.resampled(docs.limit(0), target).count() == 0


def test_radix_sort_equals_sorted(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_BITS", 4)
    rng = random.Random(9)
    rows = [(rng.choice([-2**63, 2**63 - 1, 0, rng.randrange(-9999, 9999)]), i % 50 - 25) for i in range(700)]
    got = radix_sort.ranked(spark.createDataFrame(rows, "a long, b long").repartition(5), [("a", True), ("b", False)]).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 701))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows, key=lambda r: (-r[0], r[1]))
    same = radix_sort.ranked(spark.range(30).selectExpr("7L AS a"), [("a", False)])
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 31))
