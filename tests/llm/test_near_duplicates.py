"""Near-duplicate groups against all-pairs similarity on plain shingle sets."""

import random
import re

from churnwise.llm import near_duplicates
from churnwise.llm.components import components
from churnwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def plain_groups(rows):
    """Group of each id by comparing every two texts."""
    sets = []
    for _, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = {i: i for i, _ in rows}
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((group[rows[a][0]], group[rows[b][0]]))
                group = {k: x if v == y else v for k, v in group.items()}
    return {i: (group[i], len(s)) for (i, _), s in zip(rows, sets)}


def test_groups_equal_all_pairs(spark):
    # Texts made up for the test: copies with a growing number of changed words,
    # many of one template, and short, empty and missing ones.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = [None, "", "  ", "one two", "ONE two", "one two three", "a b c d e", "a b c d e", "x " * 50]
    for size, copies in ((40, 6), (120, 60), (300, 12)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(size // 20 + 1)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    line = " ".join(word() for _ in range(12))
    texts += [f"{line}\n" + " ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(80)]
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicate_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_clusters_over_several_blocks(spark, monkeypatch):
    from churnwise.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicate_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_empty_tables_repeated_rows_and_other_columns(spark):
    schema = "doc_id long, text string, sketch string, component long"
    docs = spark.createDataFrame([(5, "a b c d e f", "s", 1), (5, "a b c d e f", "s", 1), (9, "a b c d e f", None, 2)], schema)
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(5, "a b c d e f", "s", 1)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "only one of its kind here"), (None, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"),
            (3, "another text under that id"), (None, "twice without an id"), (None, "twice without an id"), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, "only one of its kind here"), (3, "a b c d e f"), (3, "another text under that id"),
                          (None, "twice without an id"), (8, ""), (9, None)], key=str)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 70)] + [(3, 5), (5, 3), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {**{i: 10 for i in range(10, 71)}, 3: 3, 5: 3}


def test_texts_go_to_python_in_batches_of_two_megabytes(spark, monkeypatch):
    # A long text made up for the test, in 60 rows of 100 kB.
    docs = spark.range(60).coalesce(1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 15000) AS text")
    limit, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before = spark.conf.get(limit)
    write = near_duplicates.stored

    def watched(df, name):
        seen.append((name, int(spark.conf.get(limit).rstrip("b"))))
        return write(df, name)

    monkeypatch.setattr(near_duplicates, "stored", watched)
    assert near_duplicate_groups(docs).count() == 60
    assert dict(seen)["sketches"] <= 2 << 20
    assert spark.conf.get(limit) == before
