"""Counts after edits equal those of encoding the edited text as a whole."""

import os
import random

from tokenizers import Tokenizer

from churnwise.llm.edited_counts import PieceCounter, TokenTree, count_edited, personal_data
from churnwise.llm.queries import count_masked_tokens
from churnwise.llm.tokens import tokenizer_json


def test_any_edits_give_the_count_of_the_whole_text():
    counter = PieceCounter(tokenizer_json(None, "byte_bpe_50k.json"))
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    count = lambda t: len(whole.encode(t, add_special_tokens=False).ids)
    rng = random.Random(11)
    parts = ["word", " ", "  ", "\n", " \n\n", "it's", "'", "12", "é漢", "...", " <|endoftext|>", "\t", "don", "x" * 30, " "]
    make = lambda n: "".join(rng.choice(parts) for _ in range(n))
    for size in (0, 1, 40, 3000):
        for _ in range(60):
            tree = TokenTree(make(size), counter)
            assert tree.total == count(tree.text)
            for _ in range(6):
                start = rng.randrange(len(tree.text) + 1)
                end = min(len(tree.text), start + rng.choice([0, 0, 1, 5, 400]))
                tree.edit(start, end, make(rng.choice([0, 1, 3, 200])))
                assert tree.total == count(tree.text)
                assert tree.chars[1] == len(tree.text)
    text = make(20_000)
    assert count_edited(text, [(50_000, 50_001, "y")], counter)[2] < 2000


def test_many_edits_of_a_long_text_take_time_in_proportion():
    counter = PieceCounter(tokenizer_json(None, "byte_bpe_50k.json"))
    line = "some words of a long text, and a number 12345 that goes. "

    def encoded(n):
        edits = [(i * len(line) + line.index("1"), i * len(line) + line.index("1") + 5, "[NUMBER]") for i in range(n)]
        before, after, chars, text = count_edited(line * n, edits, counter)
        fresh = TokenTree(text, counter)
        assert text == line.replace("12345", "[NUMBER]") * n and after == fresh.total
        return chars / n

    assert encoded(16_000) < 1.1 * encoded(1_000)


def test_masked_counts_of_odd_documents(spark, data_root):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    rows = count_masked_tokens(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(texts) and any(r["n_edits"] for r in rows)
    for r in rows:
        assert r["n_tokens"] == len(whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        edited, shift = texts[r["doc_id"]], 0
        for start, end, new in personal_data(edited):
            edited = edited[:start + shift] + new + edited[end + shift:]
            shift += len(new) - (end - start)
        assert r["n_tokens_edited"] == len(whole.encode(edited, add_special_tokens=False).ids)


def test_personal_data_is_found_in_order():
    # Addresses and numbers made up for the test.
    text = "call 0123 456 789 01 or 12345678901@mail.example, not 12-34"
    assert [(text[a:b], new) for a, b, new in personal_data(text)] == [
        ("0123 456 789 01", "[NUMBER]"), ("12345678901@mail.example", "[EMAIL]")]
