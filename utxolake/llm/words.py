"""Word-level views of UTF-8 texts for Arrow-batched functions.

A word is a run of bytes other than space and the ASCII control spaces
(0x09-0x0D); every other character, the Unicode spaces included, belongs to a
word.  Words are found and hashed with numpy on the bytes of the Arrow
buffer, without making Python strings, in blocks of about a megabyte, so the
memory a long text needs beyond its own bytes is eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

_rng = np.random.default_rng(20240701)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_PLACE_CODE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over the 64-bit range (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_views(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string array; null reads as empty."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if offsets is None or not len(texts):
        return
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield raw[ends[i] : ends[i + 1]] if valid[i] else raw[:0]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of one text."""
    space = np.ones(len(text) + 2, dtype=bool)
    space[1:-1] = IS_SPACE[text]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def blocks(text: np.ndarray, size: int = BLOCK) -> Iterator[np.ndarray]:
    """Cut a text into pieces of about ``size`` bytes that end at a space, or at the end."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while True:
            cut = np.flatnonzero(IS_SPACE[text[end : end + size]])
            if len(cut) or end + size >= len(text):
                break
            end += size
        end = end + int(cut[0]) if len(cut) else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of the words of a text, in order.

    ``fold_case`` reads A-Z as a-z.  A word's hash is a polynomial of its byte
    codes, taken as a difference of prefix sums over the whole block.
    """

    def __init__(self, fold_case: bool = True):
        self._code = _FOLDED_CODE if fold_case else _BYTE_CODE
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_RADIX, n), _powers(_RADIX_INVERSE, n)

    def _hash(self, text: np.ndarray) -> np.ndarray:
        starts, ends = word_bounds(text)
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        if len(text) >= len(self._up):
            self._grow(max(2 * len(self._up), len(text) + 1))
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self._code[text] * self._up[: len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def __call__(self, text: np.ndarray) -> np.ndarray:
        if len(text) <= BLOCK:
            return self._hash(text)
        return np.concatenate([self._hash(block) for block in blocks(text)])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` successive words (none when there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count] * _PLACE_CODE[0]
    for k in range(1, n):
        total += words[k : k + count] * _PLACE_CODE[k % len(_PLACE_CODE)]
    return mix(total)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    return np.unique(ngram_hashes(words, min(n, len(words))))
