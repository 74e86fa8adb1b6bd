"""Fingerprints and their groups against plain versions."""

import random
import re

import numpy as np
import xxhash

from churnwise.llm import simhash


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    codes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def plain_groups(prints):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((group[a], group[b]))
                group = {k: x if v == y else v for k, v in group.items()}
    return group


def test_fingerprints_and_groups_equal_all_pairs(spark, monkeypatch):
    # Texts made up for the test.
    rng = random.Random(3)
    word = lambda: f"W{rng.randrange(9000)}é"
    texts = [None, "", " \t ", "One two", "one TWO", "one two three", "a b c d", "x " * 300, "long word " + "y" * 5000]
    for size in (60, 400, 2000):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string")
    monkeypatch.setattr(simhash, "BUCKET", 8)  # so that buckets are dealt out anew
    got = {r["doc_id"]: r for r in simhash.fingerprint_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 10)}
    assert {i: r["print"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints)


def test_long_texts_are_split_anywhere(monkeypatch):
    text = " ".join(f"w{i * i % 701}" for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text) - (2**64 if whole < 0 else 0)


def test_masks_cover_all_close_pairs():
    rng = random.Random(1)
    for free in (2**64 - 1, 0x5A5A_1234_0FF0_8001, 0b1011):
        masks = simhash.covering_masks(free)
        bits = [i for i in range(64) if free >> i & 1]
        for _ in range(3000):
            changed = sum(1 << b for b in rng.sample(bits, min(3, len(bits))))
            assert any(m & changed == 0 for m in masks)
    level = {0}
    for _ in range(3):
        level = {s | m for s in level for m in simhash.covering_masks(~s & (2**64 - 1))}
    assert max(64 - m.bit_count() for m in level) <= 8  # so that a bucket can't outgrow its limit


def test_links_span_each_bucket():
    bits = np.array([0, 7, 63, 2**40 - 1, 0, 1], dtype=np.uint64)
    a, b = simhash.spanning_links(bits, np.array([0, 0, 0, 0, 1, 1]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(1, 0), (2, 0), (5, 4)]


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "p q r s", "x"), (None, "only here in this table", "x"), (4, "p q r s", "x"), (4, "p q r s", "x"), (2, "p q r s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.fingerprint_groups(docs).collect() if r["component_id"])
    assert got == [(0, 2), (2, 2), (4, 2), (4, 2)]
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0
