"""Token ids of whole texts from a word-splitting tokenizer, one call for each new word."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from churnwise.llm import words as W


def tokenizer_json(path: str | None, name: str) -> str:
    """A tokenizer file's content, from ``path`` or from ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts word by word and keeps what it has seen.

    For tokenizers that drop white space, and split at it and between letters and
    marks before anything else, a text's ids are those of its words in order.  A corpus has far fewer
    distinct words than words.  ``limit`` bounds the kept words.
    """

    def __init__(self, content: str, limit: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # of the kept words, sorted
        self.place = np.zeros(0, np.int64)  # of each of them in start
        self.start = np.zeros(1, np.int64)  # of each word in ids, and the end of the last
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, words: W.Words, first: np.ndarray) -> None:
        ids, sizes = [self.ids], []
        for low in range(0, len(first), 10_000):  # what the tokenizer returns takes far more room than the ids
            texts = [words.string(i).decode("utf-8", "replace") for i in first[low:low + 10_000]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        place = np.arange(len(first)) + len(self.start) - 1
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(ids)
        codes = np.concatenate([self.codes, codes])
        order = np.argsort(codes, kind="stable")
        self.codes, self.place = codes[order], np.concatenate([self.place, place])[order]

    def encode(self, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        codes, first, inverse = np.unique(words.code, return_index=True, return_inverse=True)
        if len(self.codes) + len(codes) > self.limit:
            self._clear()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), dtype=bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != codes[inside]
        if new.any():
            self._learn(codes[new], words, first[new])
        place = self.place[np.searchsorted(self.codes, codes)][inverse]
        start = self.start[place]
        size = self.start[place + 1] - start
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(start - ends + size, size) + np.arange(total)], size


_STOPS = np.isin(np.arange(256), np.frombuffer(b".,!?;:", np.uint8))
_PLAIN = W.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))


def _last_stops(data: np.ndarray) -> np.ndarray:
    """Places of single marks between a letter or digit and white space.

    Tokenizers that part letters from marks encode both alike apart and together.
    """
    return np.flatnonzero(_STOPS[data[1:-1]] & _PLAIN[data[:-2]] & ~W.SPACED[data[2:]]) + 1


def text_ids(tokenizer: WordTokenizer, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of some texts with ``end`` after each, the texts' bounds, and the ends of sentences."""
    words = W.scan(texts, W.SPACED, lower=False, split=_last_stops)
    n = len(words.first) - 1
    ids, size = tokenizer.encode(words)
    after = np.concatenate([[0], np.cumsum(size)])
    bounds = after[words.first] + np.arange(n + 1)
    out = np.full(bounds[-1], end, dtype=np.uint32)
    out[np.arange(len(ids)) + np.repeat(words.text_of_word(), size)] = ids
    stop = np.isin(words.data[words.end - 1], np.frombuffer(b".!?", np.uint8))
    follows = np.minimum(words.end, len(words.data) - 1)
    stop |= words.data[follows] == 0x0A
    return out, bounds, (after[1:] + words.text_of_word())[stop]
