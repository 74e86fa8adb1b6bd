"""Quality rules and decontamination against plain versions on small and odd texts."""

import re

import pytest
from pyspark.sql import functions as F

from churnwise.llm import decontamination, quality_rules

# Texts made up for these tests.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h " * 30, "Same line here\nother\nSame line here\n \n \n",
    "x" * 70_000 + " end", f"Intro, {PASSAGE.upper()} and more Äpfel", f"{PASSAGE} " * 3,
    "é è #*$ 漢字 word\x00word " * 9, " ".join(f"w{i}" for i in range(500)), "short item", "a short, item! b",
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_the_plain_version(spark, data_root):
    odd = [r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(TEXTS + odd[:300])), "id long, text string")
    rows = quality_rules.with_ledger(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        m = r["ledger"]
        got = (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"])
        assert got == plain_measures(r["text"]), r["id"]
        assert bool(m["failed"] & 1) == (m["n_words"] < 20)
        assert bool(m["failed"] & 2) == (100 * m["n_repeat_words"] > 30 * m["n_words"])


def test_policies_and_ablation_need_only_the_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (4,), (5,), (1 << 40,)], "failed long")
    assert ledger.where(quality_rules.passes(F.col("failed"))).count() == 2
    rows = {r["rule"]: (r["n_failed"], r["n_rejected_alone"]) for r in quality_rules.ablation(ledger).collect()}
    assert rows["too_few_words"] == (3, 2)
    assert rows["symbols"] == (2, 1)
    assert rows["capitals"] == (0, 0)


def test_keep_good_keeps_columns_and_empty_tables(spark):
    good = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, good, "x"), (2, "no", "y"), (3, None, None)], "id long, text string, ledger string")
    assert [tuple(r) for r in quality_rules.keep_good(docs).collect()] == [(1, good, "x")]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def plain_hits(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    words, hit, found = re.findall(pattern, lower(text)), set(), set()
    for item, t in items:
        w = re.findall(pattern, lower(t))
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("block_chars", [8_000_000, 60])
def test_hits_equal_the_plain_version(spark, data_root, block_chars):
    items = [(1, PASSAGE), (10, "Short  ITEM"), (2, None), (3, ""), (4, "Äpfel"), (10, "Short  ITEM"), (5, "漢字 word")]
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(100 if block_chars > 60 else 1)
    docs = spark.createDataFrame(list(enumerate(TEXTS + [r["text"] for r in odd.collect()])), "id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.with_hits(docs, bench, block_chars=block_chars).collect():
        h = r["hits"]
        assert (h["n_words"], h["n_hit"], ",".join(h["items"])) == plain_hits(r["text"], items), r["id"]


def test_contaminated_documents_go_and_hits_can_be_cut(spark):
    docs = spark.createDataFrame([(1, f"Before it. {PASSAGE}, after"), (2, "clean text"), (3, None)], "id long, text string")
    bench = spark.createDataFrame([("b", PASSAGE)], "item_id string, text string")
    assert {r["id"] for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 3}
    cut = decontamination.with_hits(docs, bench).select(
        "id", decontamination.cut_hits(F.col("text"), F.col("hits")).alias("t")).collect()
    assert {r["id"]: r["t"] for r in cut} == {1: "Before it. , after", 2: "clean text", 3: None}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 3
