"""Documents that contain benchmark items, verbatim, edited or paraphrased.

1. Benchmark items are cut into passages of at most ``PASSAGE_WORDS`` words.
2. Every pair of neighbouring words of a passage is a seed.  One pass over the
   corpus looks the seeds up in every document, and each hit marks a place
   where the passage may lie.
3. A copy with few pairs left must hold nearly all words of the passage, each
   parted from the next by an edit.  Places that have neither the pairs nor the
   words for the wanted similarity are dropped.
4. Smith-Waterman alignment over words scores the rest: 2 for an equal word, -1
   for another word or a gap.  The similarity is the score over that of a
   verbatim copy.

No seed is left out for being common, as an edited copy may have kept only
common ones.  At a wanted similarity of a half, the only copies without a seed
are those with a foreign word between all of the passage's words; their score
exceeds the limit by one point at most.

Long documents are searched in stretches that overlap by more than a copy can
span, so the time they take grows with their length.  Documents are never
shuffled.  The benchmark goes to the workers in blocks of
at most ``BLOCK_BYTES`` of text, one pass for each block.

Defined results: words compare without regard to the case of A-Z and to ASCII
white space.  Items with fewer than ``MIN_WORDS`` words, null and empty ones
included, are too short to tell a leak from chance and match nothing.  Null
and empty documents contain nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.words import WordHasher, ngram_hashes, utf8_views
from utxolake.sources.tables import read_table

MIN_WORDS = 8
PASSAGE_WORDS = 64
SEED_WORDS = 2
#: Hits whose places start within so many words of each other are aligned together.
PLACE_WORDS = 16
MIN_SIMILARITY = 0.5
BLOCK_BYTES = 8 << 20
#: Words of a document searched at once, and how many of them the next stretch repeats.
STRETCH_WORDS, OVERLAP_WORDS = 2048, 4 * PASSAGE_WORDS
#: Places aligned at once.
BATCH_PLACES = 256

MATCH, OTHER_WORD, GAP = 2, -1, -1


def align(passages: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its place, and where in the place it ends.

    Both are arrays of word hashes with one row per pair; 0 fills up short
    passages and 1 short places.  The row of scores for one passage word is
    made at once: gaps along the place are a running maximum.
    """
    pairs, width = places.shape
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    above = np.zeros((pairs, width + 1), dtype=np.int32)
    best, end = np.zeros(pairs, dtype=np.int32), np.zeros(pairs, dtype=np.int64)
    for k in range(passages.shape[1]):
        now = np.zeros_like(above)
        step = np.where(places == passages[:, k : k + 1], MATCH, OTHER_WORD)
        now[:, 1:] = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        above = np.maximum.accumulate(now + slope, axis=1) - slope
        top = above.argmax(axis=1)
        score = above[np.arange(pairs), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


class PassageIndex:
    """The passages of a block of benchmark items and their seeds."""

    def __init__(self, items: pa.Table):
        hasher = WordHasher()
        self.item_type = items.schema.field("item_id").type
        self.item_ids, self.items, self.passages = items["item_id"].to_pylist(), [], []
        for i, text in enumerate(utf8_views(items["text"].combine_chunks())):
            words = hasher(text)
            if len(words) >= MIN_WORDS:
                for part in np.array_split(words, -(-len(words) // PASSAGE_WORDS)):
                    self.items.append(i)
                    self.passages.append(part)
        self.lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self._first_word = np.cumsum(self.lengths) - self.lengths
        self._vocabulary, self._word = np.unique(np.concatenate([*self.passages, np.empty(0, np.uint64)]), return_inverse=True)
        runs = [ngram_hashes(passage, SEED_WORDS) for passage in self.passages]
        hashes = np.concatenate([*runs, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self._hash = hashes[order]
        self._passage = np.repeat(np.arange(len(runs)), [len(r) for r in runs]).astype(np.int64)[order]
        self._offset = np.concatenate([*(np.arange(len(r)) for r in runs), np.empty(0, np.int64)])[order]
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self._hash >> np.uint64(44)] = True

    def known(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs that are seeds."""
        maybe = np.flatnonzero(self._maybe[runs >> np.uint64(44)])
        found = np.searchsorted(self._hash, runs[maybe])
        return maybe[self._hash[np.minimum(found, len(self._hash) - 1)] == runs[maybe]] if len(self._hash) else maybe[:0]

    def _words_in(self, words: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """How many words of each of the passages occur in a text."""
        found = np.minimum(np.searchsorted(self._vocabulary, words), len(self._vocabulary) - 1)
        present = np.zeros(len(self._vocabulary), dtype=bool)
        present[found[self._vocabulary[found] == words]] = True
        lengths = self.lengths[passages]
        starts = np.cumsum(lengths) - lengths
        own = np.arange(lengths.sum()) + np.repeat(self._first_word[passages] - starts, lengths)
        return np.add.reduceat(present[self._word[own]], starts, dtype=np.int64)

    def leaks(self, words: np.ndarray, min_similarity: float, stretch: int = STRETCH_WORDS) -> list[tuple[int, float, int]]:
        """(item, similarity, end word) of every item found in a text, where it is most similar."""
        found: dict[int, tuple[float, int]] = {}
        for start in range(0, max(1, len(words) - OVERLAP_WORDS), stretch):
            for item, similarity, end in self._leaks(words[start : start + stretch + OVERLAP_WORDS], min_similarity):
                if similarity > found.get(item, (0.0, 0))[0]:
                    found[item] = (similarity, start + end)
        return [(item, *best) for item, best in sorted(found.items())]

    def _leaks(self, words: np.ndarray, min_similarity: float) -> list[tuple[int, float, int]]:
        runs = ngram_hashes(words, SEED_WORDS)
        hits = self.known(runs)
        if not len(hits):
            return []
        first, last = (np.searchsorted(self._hash, runs[hits], side) for side in ("left", "right"))
        count = last - first
        entry = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
        start = np.repeat(hits, count) - self._offset[entry]
        # one sorted number per hit: its passage, then where the passage would start; the margin keeps passages apart
        margin = 4 * PASSAGE_WORDS
        span = -(-(len(words) + 2 * margin) // PLACE_WORDS) * PLACE_WORDS
        at = np.sort(self._passage[entry] * span + start + margin)
        place = np.unique(at // PLACE_WORDS) * PLACE_WORDS
        passage, low = place // span, place % span - margin
        length, shift = self.lengths[passage], self._shift(passage, min_similarity)
        pairs = np.searchsorted(at, place + PLACE_WORDS + shift) - np.searchsorted(at, place - shift)
        candidates, which = np.unique(passage, return_inverse=True)
        likely = self._enough(self._words_in(words, candidates)[which], pairs, length, min_similarity)
        found: dict[int, tuple[float, int]] = {}
        places = np.stack([passage, low, pairs, shift], axis=1)[likely]
        for k in range(0, len(places), BATCH_PLACES):
            self._align(words, places[k : k + BATCH_PLACES], min_similarity, found)
        return [(item, *best) for item, best in sorted(found.items())]

    def _shift(self, passage: np.ndarray, min_similarity: float) -> np.ndarray:
        """Most words that gaps can move a part of a similar enough copy."""
        return np.floor(MATCH * self.lengths[passage] * (1 - min_similarity)).astype(np.int64)

    @staticmethod
    def _enough(equal, pairs, length, min_similarity: float):
        """Whether so many equal words and pairs can reach the similarity.

        Equal words that are not neighbours cost a point for what parts them,
        so n of them with p pairs score at most 2n - (n - 1 - p), and 2n at best.
        """
        return np.minimum(MATCH * equal, equal + 1 + pairs) >= MATCH * length * min_similarity

    def _align(self, words: np.ndarray, places: np.ndarray, min_similarity: float, found: dict) -> None:
        todo = []
        for passage, start, pairs, shift in places.tolist():
            wanted, low = self.passages[passage], max(0, start - shift)
            place = words[low : start + PLACE_WORDS + len(wanted) + shift]
            if self._enough(np.isin(wanted, place).sum(), pairs, len(wanted), min_similarity):
                todo.append((passage, low, wanted, place))
        if not todo:
            return
        left = np.zeros((len(todo), max(len(t[2]) for t in todo)), dtype=np.uint64)
        right = np.ones((len(todo), max(len(t[3]) for t in todo)), dtype=np.uint64)
        for row, (_, _, wanted, place) in enumerate(todo):
            left[row, : len(wanted)], right[row, : len(place)] = wanted, place
        for (passage, low, wanted, _), score, end in zip(todo, *align(left, right)):
            similarity, item = float(score) / (MATCH * len(wanted)), self.items[passage]
            if similarity >= min_similarity and similarity > found.get(item, (0.0, 0))[0]:
                found[item] = (similarity, low + int(end))


def leaked_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> Column:
    """Column over ``docs``: array of struct(item_id, similarity, end_word), one for each benchmark item in the text."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = f"array<struct<item_id:{items.schema['item_id'].dataType.simpleString()},similarity:double,end_word:int>>"
    columns = []
    for block in range(blocks):
        index = PassageIndex(items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow())
        columns.append(_finder(index, min_similarity, kind)(text_col))
    return F.concat(*columns)


def _finder(index: PassageIndex, min_similarity: float, kind: str):
    leak = pa.struct([("item_id", index.item_type), ("similarity", pa.float64()), ("end_word", pa.int32())])

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            leaks = [
                [{"item_id": index.item_ids[i], "similarity": s, "end_word": e} for i, s, e in index.leaks(hasher(text), min_similarity)]
                for text in utf8_views(texts)
            ]
            yield pa.array(leaks, pa.list_(leak))

    return F.arrow_udf(find, kind)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, end_word): the benchmark items found in each document."""
    leaks = docs.select(F.col(id_col).alias("doc_id"), leaked_items(docs, benchmark, text_col).alias("leaks"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
