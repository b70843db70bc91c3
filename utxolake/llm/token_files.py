"""Token-id files: documents as Parquet rows with a list column of token ids.

Files are in ascending document order and hold, per document, its id, its ids
with the end id appended, and where it starts within the file.

* Token ids repeat, so their column is dictionary-encoded: about two bytes an
  id before compression.  Document ids and starts only grow, so they are
  delta-encoded without a dictionary.
* Row groups and pages are small enough to read single documents: the page
  index tells a reader which pages of the id list hold a document, and a
  reader that asks for the metadata alone never touches the token pages.

The tokenizer's split pattern always starts a new token at a space that is
followed by a visible character.  Texts are cut there, each distinct piece is
encoded once per worker as long as it is remembered, and a document is put
together from the ids of its pieces, which gives exactly the ids of the whole
text.

Defined results: a null text counts as empty and has the end id alone.  Rows
with equal ids, null ids first, follow each other in the order of their texts.
An empty table gives files without rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.session import run_dir
from utxolake.sources.tables import read_table

SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
SPACE_BEFORE_SPACE = re.compile(r" \s")

#: Distinct pieces whose ids a worker remembers; it starts anew when they are more.
REMEMBERED_PIECES = 1_000_000
#: Token ids in an Arrow batch handed back to Spark.
BATCH_IDS = 1 << 20

FILE_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_start": "false",
}


class PieceEncoder:
    """Token ids of whole texts with the byte-level tokenizer in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # a token's name has a character per byte
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ids: dict[str, bytes] = {}  # of a piece after a space, as 32-bit integers

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces as one text, which takes half the time, and cut its ids where the pieces end."""
        ids = self._encode(" " + " ".join(pieces))
        piece_ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        cuts = [0, *(4 * (np.searchsorted(np.cumsum(self._n_bytes[ids]), piece_ends) + 1)).tolist()]
        packed = ids.tobytes()
        self._ids.update((piece, packed[a:b]) for piece, a, b in zip(pieces, cuts, cuts[1:]))

    def __call__(self, text: str) -> np.ndarray:
        if len(self._ids) > REMEMBERED_PIECES:
            self._ids.clear()
        cut = SPACE_BEFORE_WORD.split if SPACE_BEFORE_SPACE.search(text + " ") else partial(str.split, sep=" ")
        first, *pieces = cut(text)
        ids = list(map(self._ids.get, pieces))
        if None in ids:
            self._learn(list({piece for piece, known in zip(pieces, ids) if known is None}))
            ids = map(self._ids.__getitem__, pieces)
        return np.frombuffer(b"".join([self._encode(first).tobytes(), *ids]), dtype=np.int32)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so they share the pieces it remembers."""
    return PieceEncoder(tokenizer_file)


def _encoder(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = piece_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names = ["doc_id", "file_part", "file_start", "tokens"]

        def packed(doc_ids: pa.Array, documents: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal start
            ends = np.cumsum([0, *map(len, documents)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(documents), pa.int32()))
            starts = pa.array(start + ends[:-1], pa.int64())
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays([doc_ids, pa.array([part] * len(documents), pa.int32()), starts, tokens], names)

        for batch in batches:
            documents, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                documents.append(np.append(encoder(text.as_py() or ""), np.int32(end_id)))
                size += len(documents[-1])
                if size >= BATCH_IDS:
                    yield packed(batch.column(0).slice(first, len(documents)), documents)
                    documents, first, size = [], i + 1, 0
            if documents:
                yield packed(batch.column(0).slice(first, len(documents)), documents)

    return encode


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write them to the new folder ``path``, sorted by id over all files."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encoder(tokenizer_file, end_id), f"doc_id {id_type}, file_part int, file_start long, tokens array<int>")
        .write.options(**FILE_LAYOUT)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens); ``start`` counts the ids of all documents before this one.

    The totals of the files come from their metadata columns, one row per file.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("file_part").agg(F.sum(F.size("tokens").cast("long")).alias("total"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file_part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "file_part").select(
        "doc_id",
        (F.col("base") + F.col("file_start")).alias("start"),
        F.size("tokens").cast("long").alias("n_tokens"),
        "tokens",
    )


def _crc32(tokens: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in tokens], pa.int64())


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of stored token files; the checksum is over little-endian 32-bit ids."""
    crc32 = F.arrow_udf(_crc32, "long")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32"))


def tokenize_to_files(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return their checksums, read from the files."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(docs.sparkSession, path)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents."""
    return tokenize_to_files(read_table(spark, folder, "documents"))
