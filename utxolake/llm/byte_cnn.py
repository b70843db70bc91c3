"""A small byte-level convolutional network for classifying short texts, in numpy.

Bytes are folded to 128 symbols (letters in one case, digits as one, all ASCII
white space as one).  Filters of several widths slide over a window, the
maximum of each filter over the window is kept, and a softmax layer turns the
maxima into class probabilities.  On one-hot input a filter of width 4 is a sum
of two table look-ups, one per pair of neighbouring symbols, so a trained
network needs neither embeddings nor matrix products over positions.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 128

FOLD = np.zeros(256, dtype=np.int32)
FOLD[33:128] = 2
FOLD[ord("0") : ord("9") + 1] = 1
FOLD[ord("a") : ord("z") + 1] = np.arange(3, 29)
FOLD[ord("A") : ord("Z") + 1] = np.arange(3, 29)
FOLD[128:] = 64 + np.arange(128) % 64  # lead bytes share a symbol with one continuation byte


class ByteCNN:
    """``widths`` are even; inputs are (windows, length) arrays of folded symbols."""

    def __init__(self, classes: list[str], widths=(2, 4, 6), filters: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes, self.widths, self.filters = classes, widths, filters
        self.taps = [rng.normal(0, 0.3, (w, SYMBOLS, filters)).astype(np.float32) for w in widths]
        self.dense = rng.normal(0, 0.1, (len(widths) * filters, len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), dtype=np.float32)
        self._prepare()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_pairs"}

    def __setstate__(self, state: dict) -> None:
        """Look-up tables are 60 times the size of the filters, so each worker makes its own."""
        vars(self).update(state)
        self._prepare()

    def _prepare(self) -> None:
        """Look-up tables by symbol pair, for taps 0-1, 2-3 and 4-5 of each filter."""
        self._pairs = [
            [(t[k][:, None, :] + t[k + 1][None, :, :]).reshape(-1, self.filters) for k in range(0, len(t), 2)] for t in self.taps
        ]

    def _responses(self, windows: np.ndarray):
        pairs = windows[:, :-1] * SYMBOLS + windows[:, 1:]
        for width, tables in zip(self.widths, self._pairs):
            positions = windows.shape[1] - width + 1
            total = tables[0][pairs[:, :positions]]
            for k, table in enumerate(tables[1:], 1):
                total += table[pairs[:, 2 * k : 2 * k + positions]]
            yield total

    def logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self._responses(windows)], axis=1)
        return np.maximum(pooled, 0) @ self.dense + self.bias

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 0):
        """Adam on the cross-entropy; every class is drawn equally often."""
        rng = np.random.default_rng(seed)
        by_class = [np.flatnonzero(labels == c) for c in range(len(self.classes))]
        params = [*self.taps, self.dense, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            classes = rng.integers(0, len(self.classes), batch)
            rows = np.array([rng.choice(by_class[c]) for c in classes])
            x = windows[rows]
            best = [r.argmax(axis=1) for r in self._responses(x)]
            sample, column = np.arange(batch)[:, None], np.arange(self.filters)[None, :]
            pooled = np.concatenate(
                [sum(t[k][x[sample, b + k], column] for k in range(len(t))) for t, b in zip(self.taps, best)], axis=1
            )
            active = np.maximum(pooled, 0)
            error = _softmax(active @ self.dense + self.bias)
            error[np.arange(batch), classes] -= 1
            error /= batch
            back = (error @ self.dense.T) * (pooled > 0)
            grads = []
            for i, (t, b) in enumerate(zip(self.taps, best)):
                grad, part = np.zeros_like(t), back[:, i * self.filters : (i + 1) * self.filters]
                for k in range(len(t)):  # only the position of the maximum takes part
                    np.add.at(grad[k], (x[sample, b + k], column), part)
                grads.append(grad)
            grads += [active.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            self._prepare()
        return self


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def text_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Folded symbols of a whole text in rows of ``length``; the last row is filled up with white space."""
    rows = max(1, -(-len(text) // length))
    out = np.zeros(rows * length, dtype=np.int32)
    out[: len(text)] = FOLD[text]
    return out.reshape(rows, length)


def class_scores(logits: np.ndarray) -> np.ndarray:
    """Class probabilities of whole texts from the mean logits of their windows."""
    return _softmax(logits)
