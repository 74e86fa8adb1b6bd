"""Repeated passages: planted copies are found whole, and the chain search equals a plain one."""

import random

import numpy as np

from churnwise.llm import repeated_passages as R


def made_up(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_are_found_with_their_bounds(spark):
    rng = random.Random(3)
    exact, fuzzy, short = made_up(rng, 55), made_up(rng, 200), made_up(rng, 40)
    changed = list(fuzzy)
    for i in range(10, 200, 25):
        changed[i] = "other"
    del changed[100]
    docs = {0: made_up(rng, 70) + exact + made_up(rng, 30), 1: fuzzy + made_up(rng, 50), 2: short + made_up(rng, 60),
            3: made_up(rng, 500), 7: exact + made_up(rng, 80), 8: made_up(rng, 90) + changed,
            9: made_up(rng, 20) + short + made_up(rng, 20), 10: made_up(rng, 40) + exact}
    rows = [(i, " ".join(w).upper() if i == 7 else " ".join(w)) for i, w in docs.items()] + [(11, None), (12, ""), (13, "x")]
    got = {(r["doc_id"], r["source_id"]): (r["start"], r["end"], r["source_start"], r["source_end"])
           for r in R.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(7, 0): (0, 55, 70, 125), (10, 0): (40, 95, 70, 125), (8, 1): (90, 289, 0, 200)}


def test_shared_passages_around_own_text(spark):
    rng = random.Random(8)
    head, foot = made_up(rng, 60), made_up(rng, 60)
    docs = {1: made_up(rng, 10) + head + foot, 2: head + made_up(rng, 60) + foot, 3: made_up(rng, 100) + foot}
    rows = [(i, " ".join(w)) for i, w in docs.items()]
    got = sorted(tuple(r)[:6] for r in R.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(2, 0, 60, 1, 10, 70), (2, 120, 180, 1, 70, 130), (3, 100, 160, 1, 70, 130)]


def test_copies_with_a_tenth_to_a_fifth_of_changed_words(spark):
    # Texts made up for the test: each copy has other words in regular or random places.
    rng = random.Random(9)
    rows, changes = [], [range(7, 100, 8), range(9, 100, 10), range(11, 100, 12)] * 10 + [rng.sample(range(100), n) for n in (10, 15, 18) * 10]
    for i, places in enumerate(changes):
        passage = made_up(rng, 100)
        copy = [f"other{rng.randrange(10**6)}" if k in places else w for k, w in enumerate(passage)]
        rows += [(i, " ".join(made_up(rng, 30) + passage)), (1000 + i, " ".join(made_up(rng, 40) + copy + made_up(rng, 30)))]
    got = R.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] == r["source_id"] + 1000 and 40 <= r["start"] < r["end"] <= 140 for r in got)
    assert len({r["doc_id"] for r in got}) == len(changes)
    assert sum(r["end"] - r["start"] for r in got) >= 90 * len(changes)


def test_passage_whose_halves_stand_in_earlier_documents(spark):
    rng = random.Random(10)
    passage = made_up(rng, 60)
    docs = [passage[:30] + made_up(rng, 40), made_up(rng, 40) + passage[30:], made_up(rng, 20) + passage, passage + made_up(rng, 20)]
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    got = [tuple(r)[:6] for r in R.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert got == [(3, 0, 60, 2, 20, 80)]


def test_common_words_are_a_longest_subsequence():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 40, 1800), rng.integers(0, 40, 1500)
    pairs = np.array(R.common(a, b))
    *_, last = R._ahead(a, b)
    assert len(pairs) == last[-1] and (np.diff(pairs, axis=0) > 0).all() and (a[pairs[:, 0]] == b[pairs[:, 1]]).all()


def test_cut_leaves_first_copies_and_other_words(spark):
    rng = random.Random(4)
    own, passage = " ".join(made_up(rng, 20)), " ".join(made_up(rng, 80))
    rows = [(1, f"{passage} end", "a"), (2, f"{own}. {passage}\nlast", "b"), (3, passage, "c"), (4, None, "d"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r["doc_id"]: (r["text"], r["spans"]) for r in R.cut_repeated_passages(docs).collect()}
    assert got == {1: (f"{passage} end", "a"), 2: (f"{own}. \nlast", "b"), 4: (None, "d"), 5: ("", None)}
    assert R.cut_repeated_passages(docs.limit(0)).count() == 0


def test_every_equal_document_but_the_first_is_repeated(spark):
    text = " ".join(made_up(random.Random(6), 60))
    docs = spark.createDataFrame([(i, text) for i in (4, 4, 5, 6)], "doc_id long, text string")
    assert {(r["doc_id"], r["source_id"]) for r in R.repeated_passages(docs).collect()} == {(5, 4), (6, 4)}


def test_best_chain_equals_a_search_over_all_pairs():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randrange(2, 12)
        x0, y0, size = ([rng.randrange(low, high) for _ in range(n)] for low, high in ((0, 200), (0, 200), (8, 40)))
        x1, y1 = [a + s for a, s in zip(x0, size)], [a + s for a, s in zip(y0, size)]
        best = [0.0] * n
        for i in sorted(range(n), key=lambda i: x0[i]):
            gains = [best[j] - R.GAP_COST * (x0[i] - x1[j] + y0[i] - y1[j])
                     for j in range(n) if x1[j] <= x0[i] and y1[j] <= y0[i]]
            best[i] = size[i] + max([0.0, *gains])
        own = R.chain(x0, x1, y0, y1)
        worth = sum(size[i] for i in own[0]) - R.GAP_COST * sum(
            x0[b] - x1[a] + y0[b] - y1[a] for a, b in zip(own[0], own[0][1:]))
        assert np.isclose(worth, max(best)) and sorted(i for c in own for i in c) == list(range(n))


def test_missing_and_shared_ids(spark):
    rng = random.Random(12)
    passage, other = " ".join(made_up(rng, 80)), " ".join(made_up(rng, 90))
    own = [" ".join(made_up(rng, 30)) for _ in range(4)]
    rows = [(None, f"{own[0]} {passage}"), (3, f"{other} {own[1]}"), (3, f"{own[2]} {passage}"), (5, f"{passage} {own[3]} {other}"), (None, own[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["start"], r["end"], r["source_id"]) for r in R.repeated_passages(docs).collect()}
    assert got == {(5, 0, 80, 3), (5, 110, 200, 3), (None, 30, 110, 3)}
    cut = sorted((r["doc_id"] or 9, " ".join(r["text"].split())) for r in R.cut_repeated_passages(docs).collect())
    assert cut == sorted([(9, own[0]), (3, rows[1][1]), (3, rows[2][1]), (5, own[3]), (9, own[3])])


def test_one_long_source_is_scanned_once_for_all_its_passages():
    import pyarrow as pa
    words = [f"w{i}" for i in range(3000)]
    spans = [{"low": low, "high": low + 128} for low in range(0, 3000, 64)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7, 8]), pa.array([" ".join(words), "a b"]),
         pa.array([spans, [{"low": 0, "high": 64}]], pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))], ["doc_id", "text", "spans"])
    got = pa.Table.from_batches(list(R._source_words(iter([batch])))).to_pylist()
    code = R.W.scan(pa.array([" ".join(words)])).code.astype(np.uint32)
    assert [r["source_id"] for r in got] == [7] * len(spans) + [8] and len(got[-1]["words"]) == 8
    assert all(r["words"] == code[r["low"]:r["high"]].tobytes() for r in got[:-1])
