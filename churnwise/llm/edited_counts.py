"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens lie in leaves of 64; above them a segment tree holds the
characters and tokens of each subtree.  An edit looks up its leaves by position,
splits their text again from just before the change to the first old leaf border
that the new split meets, encodes only that, and updates the sums above.  The text
itself is joined once, after all edits.

Null texts count as empty.  Edits are ``(start, end, new)`` by characters of the
text as it came, in order and apart; others, and null ones, are an error of the
caller and raise.  Repeated rows are counted each on its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import accumulate, pairwise

import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import tokenizer_json

LEAF = 64
#: How byte-level tokenizers part a text before encoding.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same, and faster, for Latin texts without fractions, small digits and separators,
#: which the standard library's classes see otherwise.
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNLIKE = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")


class PieceCounter:
    """Characters and tokens of pre-tokens, kept for up to ``limit`` of them.

    Both stand in one number, characters from bit 32 on, so that one sum adds both.
    """

    def __init__(self, content: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.known = Tokenizer.from_str(content), limit, {}
        self.tokenizer.encode_special_tokens = True

    def sums(self, pieces: list[str], size: int) -> list[int]:
        """The sum over each ``size`` pieces."""
        while True:
            find = self.known.__getitem__
            try:
                return [sum(map(find, pieces[i:i + size])) for i in range(0, len(pieces), size)]
            except KeyError:
                self._learn(set(pieces))

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > self.limit:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((p, len(p) << 32 | len(e.ids)) for p, e in zip(part, found))


class TokenTree:
    """A text in leaves, with sums of characters and tokens over subtrees."""

    def __init__(self, text: str, counter: PieceCounter):
        self.counter, self.encoded = counter, 0
        plain = not _UNLIKE.search(text)
        leaves = counter.sums((_PLAIN_SPLIT if plain else _SPLIT).findall(text), LEAF)
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        level = leaves + [0] * (self.width - len(leaves))
        ends = [0, *accumulate(x >> 32 for x in level)]
        self.parts = [text[a:b] for a, b in pairwise(ends)]
        levels = [level]
        while len(level) > 1:
            level = list(map(int.__add__, level[::2], level[1::2]))
            levels.append(level)
        sums = [0, *(x for level in reversed(levels) for x in level)]
        self.chars, self.tokens = [x >> 32 for x in sums], [x & 0xFFFFFFFF for x in sums]

    @property
    def text(self) -> str:
        """The whole text as it is now."""
        return "".join(self.parts)

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        chars, tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def _after(self, place: int) -> str:
        """The two characters from ``place`` on, which decide where a pre-token before them ends."""
        seen = ""
        while len(seen) < 2 and place + len(seen) < self.chars[1]:
            leaf, begin = self._leaf_at(place + len(seen))
            at = place + len(seen) - begin
            seen += self.parts[leaf - self.width][at:at + 2 - len(seen)]
        return seen

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start:end`` and count anew around them."""
        if not 0 <= start <= end <= self.chars[1]:
            raise ValueError(f"edit {start}:{end} is outside a text of {self.chars[1]} characters")
        # A pre-token reaches at most one character beyond itself to decide its end.
        first, begin = self._leaf_at(max(0, start - 2))
        last, border, old = first, begin + self.chars[first], [self.parts[first - self.width]]
        while border < end:
            last, border = self._leaf_at(border)
            old.append(self.parts[last - self.width])
            border += self.chars[last]
        text = "".join(old)
        text = text[:start - begin] + new + text[end - begin:]
        pieces: list[str] = []
        while True:
            at = 0
            for match in _SPLIT.finditer(text + self._after(border)):
                if match.end() > len(text):
                    break
                pieces.append(match.group())
                at = match.end()
            if at == len(text):  # from this old border on, the old split holds
                break
            last, border = self._leaf_at(border)
            text = text[at:] + self.parts[last - self.width]
            border += self.chars[last]
        # What the leaves held is dealt out among them again, so that none grows with each edit.
        size = max(LEAF, -(-len(pieces) // (last - first + 1)))
        sums = self.counter.sums(pieces, size)
        for i, leaf in enumerate(range(first, last + 1)):
            both = sums[i] if i < len(sums) else 0
            if both or self.chars[leaf]:
                self.parts[leaf - self.width] = "".join(pieces[i * size:(i + 1) * size])
                self._set(leaf, both >> 32, both & 0xFFFFFFFF)
                self.encoded += both >> 32


def count_edited(text: str | None, edits: Iterable[tuple[int, int, str]], counter: PieceCounter) -> tuple[int, int, int, str]:
    """Tokens before and after the edits, characters encoded for them, and the new text."""
    tree = TokenTree(text or "", counter)
    before, shift, done = tree.total, 0, 0
    for start, end, new in edits:
        if start < done:
            raise ValueError("edits overlap or are out of order")
        tree.edit(start + shift, end + shift, new)
        shift += len(new) - (end - start)
        done = end
    return before, tree.total, tree.encoded, tree.text


def _counter(content: str, _kept: dict = {}) -> PieceCounter:
    if hash(content) not in _kept:
        _kept.clear()
        _kept[hash(content)] = PieceCounter(content)
    return _kept[hash(content)]


def _counted(content: Broadcast, text: Column, edits: Column) -> Column:
    def each(texts: pa.Array, changes: pa.Array) -> pa.Array:
        counter, rows = _counter(content.value), []
        for text, own in zip(texts, changes):
            own = [(e["start"], e["end"], e["new"]) for e in own.as_py() or []]
            before, after, encoded, _ = count_edited(text.as_py(), own, counter)
            rows.append({"n_tokens": before, "n_edits": len(own), "n_tokens_edited": after, "n_chars_encoded": encoded})
        return pa.array(rows, pa.struct([(n, pa.int64()) for n in ("n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded")]))

    return F.arrow_udf(each, "n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded long")(text, edits)


def with_edited_counts(docs: DataFrame, edits: Column, text: str = "text", counts: str = "counts",
                       tokenizer: str | None = None) -> DataFrame:
    """Add a struct column with each text's tokens before and after its ``edits``.

    ``edits`` is an array of struct ``start, end, new``; ``tokenizer`` the path of
    a byte-level tokenizer file.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, "byte_bpe_50k.json"))
    return docs.withColumn(counts, _counted(content, F.col(text), edits))


#: What is masked: mail addresses, and numbers as long as those of phones and cards.
_MAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_NUMBER = re.compile(r"\d(?:[ -]?\d){8,18}")


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Edits that mask mail addresses and long numbers, in order and apart."""
    mails = [m.span() for m in _MAIL.finditer(text)] if "@" in text else []
    edits, at = [], 0
    for start, end in [*mails, (len(text), None)]:
        edits += [(*m.span(), "[NUMBER]") for m in _NUMBER.finditer(text, at, start)]
        if end:
            edits.append((start, end, "[EMAIL]"))
            at = end
    return edits


def masking_edits(text: Column) -> Column:
    """Edits that put a mark in place of mail addresses and long numbers."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("new", pa.string())]))

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "new"), e)) for e in personal_data(t.as_py() or "")] for t in texts], kind)

    return F.arrow_udf(each, "array<struct<start:long,end:long,new:string>>")(text)
