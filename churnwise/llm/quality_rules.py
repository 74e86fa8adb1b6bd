"""Quality rules with a bitmask ledger.

Every rule is evaluated once for each document.  The ledger keeps the bits of
the failed rules beside the measurements behind them, so that a policy (a named
and versioned set of rules) and the effect of leaving a rule out are bitwise
operations on one integer column and never read the texts again.

Null texts count as empty and fail the rule on length.  Empty tables give empty
results.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letters", "n_capitals")
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule: its bit in the ledger, and when a document fails it."""

    bit: int
    name: str
    fails: str


#: Bits are never given anew, so that stored ledgers stay readable.
RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "5 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule(5, "capitals", "n_letters >= 40 AND 2 * n_capitals > n_letters"),
)

#: Rules of each policy version; versions are added, never changed.
POLICIES = {
    "length_and_repeats/1": ("too_few_words", "repeated_windows"),
    "web_text/1": ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "word_length", "capitals"),
}
CURRENT = "web_text/1"


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in POLICIES[policy])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``bounds``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _later_copies(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many codes of each text equal an earlier one of the same text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    distinct = np.unique(code ^ W.mix(text.astype(np.uint64)), return_index=True)[1]
    return np.diff(first) - np.bincount(text[distinct], minlength=len(first) - 1)


_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NOT_NEWLINE = ~W.byte_set((0x0A, 0x0A))
_CAPITAL = W.byte_set((0x41, 0x5A))
_LETTER = _CAPITAL | W.byte_set((0x61, 0x7A))
_CODE_POINT = ~W.byte_set((0x80, 0xBF))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measurements of each text."""
    words = W.scan(texts, W.SPACED, lower=False)
    data, bounds, n = words.data, words.text_start, len(texts)
    spans = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_CODE_POINT[data] & W.SPACED[data], out=spans[1:])

    lines = W.scan(texts, _NOT_NEWLINE, lower=False)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_first = np.concatenate([[0], np.cumsum(has_word)])[lines.first]

    repeated = np.zeros(len(words.code) + 1, dtype=np.int64)
    at = W.whole_windows(words, REPEAT_WINDOW)
    if len(at):
        code = W.windows(words.code, REPEAT_WINDOW)[at] ^ W.mix(words.text_of_word()[at].astype(np.uint64))
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(repeated, at[twice], 1)
        np.add.at(repeated, at[twice] + REPEAT_WINDOW, -1)
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(spans[bounds]),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": _later_copies(lines.code[has_word], line_first),
        "n_repeat_words": _per_text(np.cumsum(repeated[:-1]) > 0, words.first),
        "n_lines": np.diff(line_first),
        "n_letters": _per_text(_LETTER[data], bounds),
        "n_capitals": _per_text(_CAPITAL[data], bounds),
    } if n else {name: np.zeros(0, np.int64) for name in MEASURES}


def _measured(texts: Column) -> Column:
    """Struct of all measurements of a text column."""
    def each(column: pa.Array) -> pa.Array:
        parts = [measure(part.column(0)) for part in W.slices(pa.record_batch([column], ["text"]))]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASURES],
            list(MEASURES))

    return F.arrow_udf(each, ", ".join(f"{m} long" for m in MEASURES))(texts)


def with_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add a struct column: the bits of all failed rules, and the measurements."""
    measured = docs.withColumn(ledger, _measured(F.col(text)))
    fails = " | ".join(f"IF({rule.fails}, {1 << rule.bit}L, 0L)" for rule in RULES)
    for name in MEASURES:
        fails = fails.replace(name, f"`{ledger}`.{name}")
    return measured.withColumn(ledger, F.struct(F.expr(fails).alias("failed"), f"{ledger}.*"))


def passes(failed: Column, policy: str = CURRENT) -> Column:
    """Whether the failed bits leave a document in under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good(docs: DataFrame, policy: str = CURRENT, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    column = "ledger"
    while column in docs.columns:
        column += "_"
    return with_ledger(docs, text, column).where(passes(F.col(f"{column}.failed"), policy)).select(*docs.columns)


def ablation(ledger: DataFrame, policy: str = CURRENT, failed: str = "failed") -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many it alone rejects.

    Documents are first counted by their failed bits, of which there are at most
    two to the power of the number of rules.
    """
    mask = policy_mask(policy)
    patterns = (ledger.select(F.col(failed).bitwiseAND(F.lit(mask)).alias("bits"))
                .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit"))
                      for r in RULES if mask >> r.bit & 1])
    each = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_rejected_alone"))
