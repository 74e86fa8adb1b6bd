"""The stages in a row: clean documents stay whole, the planted ones go."""

import random

import corpus_pipeline


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    # Texts made up for the test.
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    clean, passage, item = words(200), words(80), words(40)
    texts = {0: clean, 1: words(60) + " " + passage, 2: clean, 3: clean + " more", 4: "too short", 5: None,
             6: passage + " " + words(100), 7: item + " " + words(50), 8: "### $$$ " * 50, 9: words(300)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema == docs.schema
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert rows.keys() == {0, 1, 6, 9}
    assert [rows[i]["text"] for i in (0, 1, 9)] == [texts[i] for i in (0, 1, 9)]
    assert rows[6]["text"].split() == texts[6].split()[80:] and rows[6]["n_chars"] == len(rows[6]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == rows.keys()


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
