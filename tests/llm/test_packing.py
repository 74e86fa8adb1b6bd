"""Packing: every id once and in order, little padding, and cuts as cheap as by plain search."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from churnwise.llm import packing


def padding(lengths):
    return sum(packing.LENGTH - n for n in lengths if n & (n - 1))


def test_pieces_give_back_the_tokenizer_ids(spark, data_root):
    # Odd texts made up for the test: marks, ligatures, joined signs, and a special token's name.
    texts = [None, "", " \n", "It's  Ångström Å, don't!", "<|endoftext|> ΣΑΣ x<|startoftext|>y", "e ́ é",
             " wide　space\x1cfs\x85nel", "no stop " * 3000, "x" * 20000, "漢字かな交じり。文", "1234 5.6 %%%'s '' 're"]
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")).dropDuplicates(["doc_id"])
    rows = packing.pack(docs.orderBy("doc_id")).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    known = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert by_doc.keys() == known.keys()
    for doc, text in known.items():
        ids = []
        for start, piece in sorted(by_doc[doc]):
            assert start == len(ids)
            ids += piece
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [2], doc
    lengths = []
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) <= packing.LENGTH
    assert padding(lengths) < 0.005 * sum(lengths)


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        marks = sorted({0, *rng.sample(range(1, 80), 30), *range(0, 81, 8)})
        penalty = [rng.randrange(6) for _ in marks]

        def price(a, b):
            n = marks[b] - marks[a]
            return penalty[b] + (16 - n if n & (n - 1) else 0)

        best = [0]
        for b in range(1, len(marks)):
            best.append(min(best[a] + price(a, b) for a in range(b) if marks[b] - marks[a] <= 16))
        cuts = [0] + [marks.index(c) for c in packing.cheapest_cuts(np.array(marks), np.array(penalty), 16)]
        assert sum(price(a, b) for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_long_texts_without_sentences_can_be_cut():
    marks, penalty = packing.possible_cuts(50_000, np.array([50_000]), np.array([], np.int64))
    assert np.diff(marks).max() <= packing.LENGTH
    lengths = np.diff([0, *packing.cheapest_cuts(marks, penalty)]).tolist()
    assert sum(lengths) == 50_000 and padding(lengths) < 500


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id string, text string")).count() == 0
