"""A gated recurrent network over word symbols with a class-factored softmax, in numpy.

A symbol is a frequent word or the class of all other words with like endings.
The network gives the next symbol in two steps: its class, and for a frequent
word, which of the class's words.  So a token costs two short sums instead of
one over the whole vocabulary.
"""

from __future__ import annotations

import numpy as np

GROUP = 64  # frequent words in a class


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log chances of one picked column in each row of ``x``, and the terms and sums behind all chances.

    The terms take the place of ``x``.  Rows are only shifted where their terms could leave the
    range of numbers: the largest of each row takes longer to find than all the rest.
    """
    if max(x.max(initial=0), -x.min(initial=0)) > 80:
        x -= x.max(axis=1, keepdims=True)
    own = x[np.arange(len(x)), picked]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return own - np.log(total), x, total


class Network:
    """Weights of a network for ``n_words`` frequent words and ``n_open`` classes of others."""

    def __init__(self, n_words: int, n_open: int, hidden: int = 24, seed: int = 7):
        self.n_words, self.n_open, self.hidden = n_words, n_open, hidden
        self.n_groups = -(-n_words // GROUP)
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "inputs": make(n_words + n_open, 3 * hidden), "recurrent": make(hidden, 3 * hidden),
            "bias": np.zeros(3 * hidden, np.float32),
            "classes": make(hidden, self.n_groups + n_open), "class_bias": np.zeros(self.n_groups + n_open, np.float32),
            "words": make(self.n_groups, hidden, GROUP), "word_bias": np.zeros((self.n_groups, GROUP), np.float32)}
        unused = self.n_groups * GROUP - n_words
        if unused:
            self.weights["word_bias"][-1, -unused:] = -30

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        """Frequent words stand in groups by rank, other words in a class each by ending."""
        return np.where(symbols < self.n_words, symbols // GROUP, symbols - self.n_words + self.n_groups)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The states after one more symbol each, and what a backward step needs."""
        w, n = self.weights, self.hidden
        given = w["inputs"][symbols]
        past = state @ w["recurrent"] + w["bias"]
        gates = _sigmoid(given[:, :2 * n] + past[:, :2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n:] + reset * past[:, 2 * n:])
        return new + keep * (state - new), (state, symbols, keep, reset, new, past[:, 2 * n:])

    def log_chance(self, states: np.ndarray, symbols: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log chances of the symbols that follow the states.

        With ``gradient``, also adds to the weights' gradients of the summed loss
        and returns that of the states.
        """
        w = self.weights
        rows, classes = np.arange(len(symbols)), self.class_of(symbols)
        scores = states @ w["classes"]
        scores += w["class_bias"]
        out, error, total = _softmax(scores, classes)
        back = None
        if gradient is not None:
            error /= total[:, None]
            error[rows, classes] -= 1
            gradient["classes"] += states.T @ error
            gradient["class_bias"] += error.sum(axis=0)
            back = error @ w["classes"].T
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(self.n_groups + 1))
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                at = order[a:b]
                scores = states[at] @ w["words"][k]
                scores += w["word_bias"][k]
                inner = symbols[at] - k * GROUP
                chance, error, total = _softmax(scores, inner)
                out[at] += chance
                if gradient is not None:
                    error /= total[:, None]
                    error[rows[:b - a], inner] -= 1
                    gradient["words"][k] += states[at].T @ error
                    gradient["word_bias"][k] += error.sum(axis=0)
                    back[at] += error @ w["words"][k].T
        return out, back

    def window_gradient(self, state: np.ndarray, symbols: np.ndarray, mask: np.ndarray) -> tuple[dict, float, np.ndarray]:
        """Gradient and summed loss of a window (rows: texts, columns: steps), and the states after it."""
        gradient = {k: np.zeros_like(v) for k, v in self.weights.items()}
        w, n = self.weights, self.hidden
        kept = []
        for t in range(symbols.shape[1]):
            state, cache = self.step(state, symbols[:, t])
            kept.append(cache)
        states = np.stack([cache[0] for cache in kept], axis=1)
        backs = np.zeros_like(states)
        chance, backs[mask] = self.log_chance(states[mask], symbols[mask], gradient)
        loss = -float(chance.sum())
        # The state that predicts step t comes from step t - 1; earlier windows get nothing.
        flow = np.zeros_like(state)
        d_given = np.zeros((symbols.shape[1], len(state), 3 * n), state.dtype)
        for t in range(symbols.shape[1] - 1, -1, -1):
            before, _, keep, reset, new, past = kept[t]
            d_new = flow * (1 - keep) * (1 - new * new)
            d_keep = flow * (before - new) * keep * (1 - keep)
            d_reset = d_new * past * reset * (1 - reset)
            d_past = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_given[t, :, :2 * n], d_given[t, :, 2 * n:] = d_past[:, :2 * n], d_new
            gradient["recurrent"] += before.T @ d_past
            gradient["bias"] += d_past.sum(axis=0)
            flow = flow * keep + d_past @ w["recurrent"].T + backs[:, t]
        given = symbols.T.ravel()
        order = np.argsort(given, kind="stable")
        found, first = np.unique(given[order], return_index=True)
        gradient["inputs"][found] += np.add.reduceat(d_given.reshape(-1, 3 * n)[order], first)
        return gradient, loss, state

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        """Take all weights from one row."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (name, old), part in zip(self.weights.items(), np.split(values.astype(np.float32), ends[:-1])):
            self.weights[name] = part.reshape(old.shape).copy()

    def start_from(self, texts: list[np.ndarray]) -> None:
        """Begin with the chances that symbols have on their own."""
        counts = np.bincount(np.concatenate(texts), minlength=self.n_words + self.n_open) + 0.5
        classes = np.bincount(self.class_of(np.arange(len(counts))), counts)
        self.weights["class_bias"][:] = np.log(classes / classes.sum())
        words = np.full(self.n_groups * GROUP, np.exp(-30))
        words[:self.n_words] = counts[:self.n_words]
        self.weights["word_bias"][:] = np.log(words.reshape(-1, GROUP) / words.reshape(-1, GROUP).sum(axis=1, keepdims=True))

    def fit(self, texts: list[np.ndarray], epochs: int = 6, rows: int = 64, window: int = 24, rate: float = 0.01, seed: int = 7) -> None:
        """Train with Adam by truncated backpropagation; states go on from window to window."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        turn, turns = 0, epochs * sum(-(-max(map(len, texts)) // window) for _ in range(0, len(texts), rows))
        by_length = np.argsort([len(t) for t in texts], kind="stable")
        blocks = [by_length[i:i + rows] for i in range(0, len(texts), rows)]
        for _ in range(epochs):
            for b in rng.permutation(len(blocks)):
                own = [texts[i] for i in blocks[b]]
                longest = max(map(len, own))
                symbols = np.zeros((len(own), longest), dtype=np.int64)
                mask = np.arange(longest) < np.array([len(t) for t in own])[:, None]
                symbols[mask] = np.concatenate(own)
                state = np.zeros((len(own), self.hidden), dtype=np.float32)
                for at in range(0, longest, window):
                    part = slice(at, at + window)
                    gradient, _, state = self.window_gradient(state, symbols[:, part], mask[:, part])
                    turn += 1
                    speed = rate * (1 - 0.9 * min(1, turn / turns))
                    for k, g in gradient.items():
                        g /= max(1, mask[:, part].sum())
                        first[k] += 0.1 * (g - first[k])
                        second[k] += 0.01 * (g * g - second[k])
                        self.weights[k] -= speed * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)

    def score(self, symbols: np.ndarray, first: np.ndarray, window: int = 32_768) -> np.ndarray:
        """Natural log chance of each whole text; text ``i`` is ``symbols[first[i]:first[i + 1]]``.

        All texts advance together, the longest first, so that those which have
        ended drop off at the end.  States are carried through; chances are taken
        for windows of some ten thousand symbols at once.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        steps = int(sizes.max()) if len(sizes) else 0
        live = np.searchsorted(-sizes[order], -np.arange(steps), side="left")
        out = np.zeros(len(sizes))
        state = np.zeros((len(sizes), self.hidden), dtype=np.float32)
        starts = first[:-1][order]
        states, given, waiting = [], [], 0
        for t, n in enumerate(live.tolist()):
            now = symbols[starts[:n] + t]
            state = state[:n]
            states.append(state)
            given.append(now)
            waiting += n
            if waiting >= window or t == steps - 1:
                chance, _ = self.log_chance(np.concatenate(states), np.concatenate(given))
                rows = np.concatenate([np.arange(len(g)) for g in given])
                out[:len(given[0])] += np.bincount(rows, chance, minlength=len(given[0]))
                states, given, waiting = [], [], 0
            state, _ = self.step(state, now)
        scores = np.zeros(len(sizes))
        scores[order] = out
        return scores
