"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about equal size in bytes, whatever the number
of rows, and only the counts leave the Python worker.  Long texts are cut
before a space that follows another character: no piece of the vocabulary has
a word-start mark after another character, so no merge reaches over such a
cut, and the encoder puts back the dropped space as the mark that it adds in
front of every input.  The counts are therefore those of the uncut text.

Defined results: a null text counts as empty, with 0 bytes and 0 tokens.
Special strings such as ``</s>`` inside a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.sources.tables import read_table

MARK = "▁"
#: Where a text may be cut: the match itself, one space, is left out.
CUT = re.compile(f"(?<=[^ {MARK}]) (?=.)", re.DOTALL)

#: Characters in a batch given to the encoder at once, and in a part of a long text.
BATCH_CHARS = 1 << 18


class PieceCounter:
    """Counts tokens of texts with the SentencePiece model in ``model_file``."""

    def __init__(self, model_file: str, batch_chars: int = BATCH_CHARS):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        self._batch_chars = batch_chars
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        # a space alone must survive as marks, and no piece may join a word to the next one
        self._can_cut = bool(self._model.encode(" ")) and not any(MARK in piece.lstrip(MARK) for piece in pieces)

    def parts(self, text: str) -> Iterator[str]:
        start = 0
        while self._can_cut and len(text) - start > self._batch_chars:
            cut = CUT.search(text, start + self._batch_chars)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def __call__(self, texts: Iterator[str | None]) -> list[int]:
        counts: list[int] = []
        batch: list[str] = []
        owners: list[int] = []
        size = 0

        def flush() -> None:
            for owner, ids in zip(owners, self._model.encode(batch, num_threads=1)):
                counts[owner] += len(ids)
            batch.clear()
            owners.clear()

        for text in texts:
            counts.append(0)
            for part in self.parts(text or ""):
                batch.append(part)
                owners.append(len(counts) - 1)
                size += len(part)
                if size >= self._batch_chars:
                    flush()
                    size = 0
        if batch:
            flush()
        return counts


def token_count(text: Column | str, model_file: str) -> Column:
    """Number of tokens of a text column, without begin or end tokens."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model_file)
        for texts in batches:
            yield pa.array(counter(text.as_py() for text in texts), pa.int64())

    return F.arrow_udf(count, "long")(text)


def token_counts(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row; ``limit`` is the context length of the model to train."""
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with the 32,000-piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents"), model)
