"""Recover the turns of chat transcripts with a hidden Markov model over their lines.

A transcript marks speakers in its own way, and not always.  Each line is one of
six states: the first or a later line of a system, user or assistant turn.  What
is seen of a line is its speaker marker, its length, how it ends, and whether an
empty line comes before it.  Start, step and feature chances are counted on
labelled lines all over the cluster; the Viterbi path gives each line its state.
Turns are then rendered the same way everywhere.

Null and empty transcripts have no turns.  Without labelled lines the markers
alone decide, by the smoothing of the counts.  Repeated rows are parsed each on
its own.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by in transcripts.
SPEAKERS = {"system": ("system", "instructions", "sys"), "user": ("user", "human", "customer", "question", "q", "me"),
            "assistant": ("assistant", "ai", "bot", "agent", "answer", "model", "a")}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"^\s*(?:#+\s*|[<\[(*]{1,2}\s*)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")\s*(?:[>\])*]{1,2}\s*:?|:\**|(?<=\w)\s*$)\s*", re.IGNORECASE)
#: Values of each feature: marker, length, ending, empty line before.
SIZES = (4, 4, 4, 2)


def line_features(lines: list[str]) -> tuple[np.ndarray, list[str]]:
    """Features of each line that isn't empty, and the lines without their markers, after the empty ones before them."""
    rows, texts, gap = [], [], 0
    for line in lines:
        if not line.strip():
            gap += 1 if rows else 0
            continue
        marker = _MARKER.match(line)
        text = line[marker.end():] if marker else line
        words = len(text.split())
        rows.append((ROLES.index(_ROLE_OF[marker[1].lower()]) + 1 if marker else 0, min(3, words // 12),
                     {"?": 1, ".": 2}.get(text.rstrip()[-1:], 3 if not text.strip() else 0), min(1, gap)))
        texts.append("\n" * gap + text)
        gap = 0
    return np.array(rows, dtype=np.int64).reshape(-1, 4), texts


class TranscriptModel:
    """Log chances of a hidden Markov model, from counts of labelled lines."""

    def __init__(self, starts: np.ndarray, steps: np.ndarray, features: list[np.ndarray]):
        # A turn's later lines follow lines of the same turn only.
        allowed = np.array([[b % 2 == 0 or a // 2 == b // 2 for b in range(6)] for a in range(6)])
        self.start = np.where(np.arange(6) % 2 == 0, np.log(starts + 0.5), -np.inf)
        with np.errstate(divide="ignore"):
            self.step = np.log(np.where(allowed, steps + 0.5, 0) / np.where(allowed, steps + 0.5, 0).sum(axis=1, keepdims=True))
        features = [f + 0.1 for f in features]
        for role in range(3):  # a marker speaks for its role even where few examples have it
            features[0][2 * role, role + 1] += 20
        self.features = [np.log(f / f.sum(axis=1, keepdims=True)) for f in features]

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The likeliest states of a transcript's lines."""
        if not len(seen):
            return np.zeros(0, np.int64)
        given = sum(f[:, seen[:, i]].T for i, f in enumerate(self.features))
        best, back = self.start + given[0], np.zeros((len(seen), 6), dtype=np.int8)
        for t in range(1, len(seen)):
            ways = best[:, None] + self.step
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + given[t]
        path = [int(best.argmax())]
        for t in range(len(seen) - 1, 0, -1):
            path.append(int(back[t, path[-1]]))
        return np.array(path[::-1])

    def turns(self, transcript: str | None) -> list[dict]:
        """Roles and texts of a transcript's turns."""
        seen, texts = line_features((transcript or "").split("\n"))
        out: list[dict] = []
        for state, text in zip(self.states(seen).tolist(), texts):
            if state % 2 == 0 or not out:
                out.append({"role": ROLES[state // 2], "text": text.lstrip("\n").rstrip()})
            else:
                out[-1]["text"] = f"{out[-1]['text']}\n{text.rstrip()}".lstrip("\n")
        return out


def fit(labelled: DataFrame, text: str = "text", turns: str = "turns") -> TranscriptModel:
    """Count lines of transcripts whose ``turns`` are known: an array of struct ``role, n_lines``.

    ``n_lines`` counts the turn's lines that aren't empty.  Each task returns its
    own sums, some hundred numbers.
    """
    shapes = [(6,), (6, 6), *[(6, n) for n in SIZES]]
    size = sum(int(np.prod(s)) for s in shapes)

    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        parts = [p.reshape(s) for p, s in zip(np.split(total, np.cumsum([int(np.prod(s)) for s in shapes])[:-1]), shapes)]
        for batch in batches:
            for transcript, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen, _ = line_features((transcript or "").split("\n"))
                states = [2 * ROLES.index(t["role"]) + (i > 0) for t in known or [] if t["role"] in ROLES for i in range(t["n_lines"])]
                if states and len(states) == len(seen):
                    parts[0][states[0]] += 1
                    np.add.at(parts[1], (states[:-1], states[1:]), 1)
                    for i, part in enumerate(parts[2:]):
                        np.add.at(part, (states, seen[:, i]), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "n"])

    total = np.zeros(size)
    for row in labelled.select(text, turns).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    starts, steps, *features = [p.reshape(s) for p, s in zip(np.split(total, np.cumsum([int(np.prod(s)) for s in shapes])[:-1]), shapes)]
    return TranscriptModel(starts, steps, features)


def _parsed(model: Broadcast, transcripts: Column) -> Column:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def each(column: pa.Array) -> pa.Array:
        return pa.array([model.value.turns(t.as_py()) for t in column], kind)

    return F.arrow_udf(each, "array<struct<role:string,text:string>>")(transcripts)


def with_turns(transcripts: DataFrame, model: TranscriptModel, text: str = "text", turns: str = "turns") -> DataFrame:
    """Add an array column with the role and text of each recovered turn."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    return transcripts.withColumn(turns, _parsed(shared, F.col(text)))


def rendered(turns: Column) -> Column:
    """The turns in one canonical format."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
