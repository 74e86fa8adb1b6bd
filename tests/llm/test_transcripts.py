"""Transcripts: roles come back where markers are missing, and paths equal a plain search."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm import transcripts as T

# Chats made up for these tests.
CHAT = "User: How do I reset it?\nAssistant: Hold the button.\nIt takes ten seconds.\n\nUser: Thanks, and then?\nAssistant: Wait."


def examples(spark):
    turns = [("user", 1), ("assistant", 2), ("user", 1), ("assistant", 1)]
    rows = [(CHAT, turns)] * 20 + [(CHAT.replace("Assistant: W", "W"), turns)] * 5 + [("odd\nlines", turns), (None, None)]
    return spark.createDataFrame(rows, "text string, turns array<struct<role:string,n_lines:int>>")


def test_roles_come_back_with_few_markers(spark):
    model = T.fit(examples(spark))
    chats = [(1, "Human: Is it on?\nAI: Yes.\nIt is.\n\n[user] So?\nYou may start now, it is ready for whatever you like to do with it next."),
             (2, None), (3, " \n"), (4, "### Assistant\nHello.")]
    rows = {r["id"]: r for r in T.with_turns(spark.createDataFrame(chats, "id long, text string"), model).select(
        "*", T.rendered(F.col("turns")).alias("page")).collect()}
    assert [t["role"] for t in rows[1]["turns"]][:3] == ["user", "assistant", "user"]
    assert rows[1]["turns"][1]["text"] == "Yes.\nIt is."
    assert rows[2]["turns"] == rows[3]["turns"] == [] and rows[2]["page"] == ""
    assert rows[4]["page"] == "<|assistant|>\nHello.\n<|end|>"
    assert T.with_turns(spark.createDataFrame([], "id long, text string"), model).count() == 0


def test_empty_lines_and_indents_within_a_turn_stay(spark):
    # A chat made up for this test.
    chat = "User: Show me?\nAssistant: Here.\n\n    x = 1\n\n\n    y = 2\n\nUser: Is that all?\nAssistant:\n    z = 3"
    turns = [("user", 1), ("assistant", 3), ("user", 1), ("assistant", 2)]
    model = T.fit(spark.createDataFrame([(chat, turns)] * 20, "text string, turns array<struct<role:string,n_lines:int>>"))
    assert [t["text"] for t in model.turns(chat)] == ["Show me?", "Here.\n\n    x = 1\n\n\n    y = 2", "Is that all?", "    z = 3"]


def test_paths_are_the_likeliest(spark):
    model = T.fit(examples(spark).limit(0))
    rng = np.random.default_rng(3)
    for _ in range(5):
        seen = np.stack([rng.integers(0, n, 5) for n in T.SIZES], axis=1)

        def chance(path):
            steps = sum(model.step[a, b] for a, b in zip(path, path[1:]))
            return model.start[path[0]] + steps + sum(f[s, x] for s, row in zip(path, seen) for f, x in zip(model.features, row))

        best = max(itertools.product(range(6), repeat=5), key=chance)
        assert np.isclose(chance(model.states(seen).tolist()), chance(best))
