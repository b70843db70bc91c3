"""Language identification with a byte convolutional network.

The network (``byte_cnn``) is trained on the driver on a bounded, documented
sample of labelled texts: at most ``SAMPLE_PER_LANGUAGE`` documents per
language, from each a stretch of ``SAMPLE_CHARS`` characters.  It is applied to
whole texts: every window of ``WINDOW`` bytes is scored, many windows at a
time, and a text's prediction comes from the mean over all its windows.  Only
the text is an input of a prediction.

Defined results: a null text, an empty one or one without any letter is
``und`` (undetermined) with score 0.  Without labelled rows to learn from,
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.byte_cnn import ByteCNN, class_scores, text_windows
from utxolake.llm.samples import labelled_sample
from utxolake.llm.words import utf8_views
from utxolake.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 1000
#: Windows scored at once; bounds the memory of a batch whatever the length of the texts.
BATCH_WINDOWS = 512


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> ByteCNN | None:
    """Train on a bounded sample of the rows with a text and a language."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("text").rlike(r"\p{L}"))
    span = F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS)
    start = (F.pmod(F.xxhash64("id"), span) + 1).cast("int")
    sample = labelled_sample(rows, "lang", "id", SAMPLE_PER_LANGUAGE).select(
        "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")
    ).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    if not len(sample):
        return None
    languages = sample["lang"].to_pylist()
    classes = sorted(set(languages))
    windows = [text_windows(text, WINDOW) for text in utf8_views(sample["text"].combine_chunks())]
    labels = np.repeat([classes.index(lang) for lang in languages], [len(w) for w in windows])
    return ByteCNN(classes).fit(np.concatenate(windows), labels)


def _text_logits(model: ByteCNN, texts: pa.Array) -> np.ndarray:
    """Mean logits of each text over all of its windows."""
    views = list(utf8_views(texts))
    out = np.zeros((len(views), len(model.classes)))
    counts = np.zeros(len(views))
    owners: list[np.ndarray] = []
    windows: list[np.ndarray] = []
    waiting = 0

    def score() -> None:
        owner = np.concatenate(owners)
        np.add.at(out, owner, model.logits(np.concatenate(windows)))
        np.add.at(counts, owner, 1)
        owners.clear()
        windows.clear()

    for i, text in enumerate(views):
        for start in range(0, max(1, len(text)), WINDOW * BATCH_WINDOWS):
            part = text_windows(text[start : start + WINDOW * BATCH_WINDOWS], WINDOW)
            windows.append(part)
            owners.append(np.full(len(part), i))
            waiting += len(part)
            if waiting >= BATCH_WINDOWS:
                score()
                waiting = 0
    if windows:
        score()
    return out / np.maximum(counts, 1)[:, None]


def predicted_language(text: Column, model: ByteCNN | None) -> Column:
    """struct(lang_pred, score) of a text column."""
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return undetermined

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = class_scores(_text_logits(model, texts))
            best = scores.argmax(axis=1) if len(scores) else np.empty(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array([model.classes[k] for k in best], pa.string()), pa.array(scores.max(axis=1, initial=0), pa.float64())],
                ["lang_pred", "score"],
            )

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.arrow_udf(predict, "lang_pred string, score double")(text)).otherwise(undetermined)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def identify_languages(docs: DataFrame, model: ByteCNN | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(is_held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
        predicted_language(F.col(text_col), model).alias("prediction"),
    ).select("doc_id", "held_out", "prediction.lang_pred", "prediction.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the labelled two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, fit_language_model(docs.filter(~is_held_out(F.col("doc_id")))))
