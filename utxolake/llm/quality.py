"""Quality filter: base rules and gradient-boosted trees over document statistics.

The statistics of a text (words, symbols, repeated lines and passages, letter
case and so on) come from one pass over its bytes.  Texts that break a base rule
fail outright.  The others are scored by boosted trees trained on labelled
documents; more symbols, more repeated lines or more repeated passages can
never raise a score.  Training uses a bounded sample, at most
``SAMPLE_PER_GRADE`` documents of each grade.

Defined results: a null text has no words and fails.  Without labelled
documents, the base rules alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.boosted_trees import BoostedTrees
from utxolake.llm.samples import labelled_sample
from utxolake.llm.words import IS_SPACE, WordHasher, ngram_hashes, utf8_views
from utxolake.sources.tables import read_table

SAMPLE_PER_GRADE = 10_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Lowest probability of good quality that is kept.
KEEP_SCORE = 0.3

SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics as the trees see them, and the direction in which each may move the score.
FEATURES = {
    "symbols_per_char": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "exclamation_share": -1,
    "chars_per_word": 0,
    "log_words": 0,
    "capital_share": 0,
    "digit_share": 0,
    "punctuation_share": 0,
    "non_ascii_share": 0,
}

_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
_DIGIT = (_BYTE >= ord("0")) & (_BYTE <= ord("9"))
_LETTER = _CAPITAL | ((_BYTE >= ord("a")) & (_BYTE <= ord("z")))


def repeated_words(words: np.ndarray) -> int:
    """Words inside any run of five words that the text holds twice or more, the first one included."""
    windows = ngram_hashes(words, REPEAT_WINDOW)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[k : k + len(windows)] |= repeated
    return int(covered.sum())


def describe(text: np.ndarray, hasher: WordHasher) -> tuple[list[int], list[float]]:
    """STATISTICS and FEATURES of one text."""
    bytes_seen = np.bincount(text, minlength=256)
    chars = np.where(_CONTINUES | IS_SPACE, 0, bytes_seen)
    words = hasher(text)
    lines = [line for line in text.tobytes().split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    n, n_chars, n_symbols = len(words), int(chars.sum()), int(bytes_seen[list(SYMBOLS)].sum())
    repeated_lines, repeated = len(lines) - len(set(lines)), repeated_words(words)
    per_char = 1 / max(1, n_chars)
    features = [
        n_symbols * per_char,
        repeated_lines / max(1, len(lines)),
        repeated / max(1, n),
        bytes_seen[ord("!")] * per_char,
        n_chars / max(1, n),
        np.log1p(n),
        chars[_CAPITAL].sum() * per_char,
        chars[_DIGIT].sum() * per_char,
        chars[33:128][~(_LETTER | _DIGIT)[33:128]].sum() * per_char,
        chars[128:].sum() * per_char,
    ]
    return [n, n_chars, n_symbols, repeated_lines, repeated], features


def text_statistics(text: Column, model: BoostedTrees | None = None, features: bool = False) -> Column:
    """struct of STATISTICS and of the model's ``score``, or of ``features`` for training."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(fold_case=False)
        for texts in batches:
            rows = [describe(view, hasher) for view in utf8_views(texts)]
            counts = np.array([r[0] for r in rows], dtype=np.int64).reshape(-1, len(STATISTICS))
            inputs = np.array([r[1] for r in rows], dtype=np.float64).reshape(-1, len(FEATURES))
            score = model.score(inputs) if model else np.ones(len(rows))
            last = pa.array(list(inputs), pa.list_(pa.float64())) if features else pa.array(score, pa.float64())
            yield pa.StructArray.from_arrays([*map(pa.array, counts.T), last], [*STATISTICS, "features" if features else "score"])

    kinds = [f"{name} long" for name in STATISTICS] + ["features array<double>" if features else "score double"]
    return F.arrow_udf(measure, ", ".join(kinds))(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, grade_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> BoostedTrees | None:
    """Train on a bounded sample of the documents that ``labels`` grades 0 (poor) or 1 (good)."""
    grades = labels.select(F.col(id_col).alias("id"), F.col(grade_col).alias("grade")).filter("id IS NOT NULL AND grade IN (0, 1)")
    sample = labelled_sample(grades, "grade", "id", SAMPLE_PER_GRADE)  # two numbers for at most 2 * SAMPLE_PER_GRADE rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(sample), "id")
        .select("id", "grade", text_statistics(F.col("text"), features=True)["features"].alias("features"))
        .toArrow()
        .sort_by([("id", "ascending"), ("grade", "ascending")])
    )
    grade = rows["grade"].to_numpy()
    if len(set(grade)) < 2:
        return None
    return BoostedTrees(list(FEATURES.values())).fit(np.array(rows["features"].to_pylist()), grade)


def quality_rules(docs: DataFrame, model: BoostedTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, STATISTICS, base_failed, kept, score) per row."""
    counts = docs.select(F.col(id_col).alias("doc_id"), text_statistics(F.col(text_col), model).alias("s"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.select("doc_id", "s.*").select(
        "doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & (F.col("score") >= KEEP_SCORE)).alias("kept"), "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on all documents, learned from the graded ones."""
    docs = read_table(spark, folder, "documents")
    return quality_rules(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))
