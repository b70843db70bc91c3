"""Removal of lines that many documents share (menus, notices, licence lines).

A line's key is the line without ASCII white space at both ends and with A-Z
in lower case.  Keys of at least ``min_chars`` characters that occur in at
least ``min_docs`` documents lose all their lines, except in the document with
the largest id among them, so one copy of the text survives.

Only 128-bit hashes of the keys, document ids and line numbers are exploded
and shuffled; the texts move once, to meet the numbers of the lines they lose.
These numbers are many and compress well, so their files look small enough to
broadcast long after they are not; the join is always a sort-merge join.
Documents per key are counted in two steps, first per key and document, so a
line found in a third of all documents is spread over the tasks.

Defined results: a null text reads as one empty line.  A document that loses
all lines keeps an empty text.  Copies of a row give copies of its result;
rows that share an id but not the text are told apart by the text, and count
as one document.  Rows with a null id are not counted as documents and lose
every shared line.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order; letters are folded once for the whole text."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _without_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    kept = []
    for text, dropped in zip(texts, numbers):
        if dropped.is_valid:
            lines = np.array(text.as_py().split("\n"), dtype=object)
            kept.append("\n".join(np.delete(lines, dropped.values.to_numpy())))
        else:
            kept.append(text.as_py())
    return pa.array(kept, pa.string())


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) per row of ``docs``; ``n_lines`` counts the lines before dropping."""
    base = run_dir(docs.sparkSession, "line-dedup")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    lines = stored(
        rows.select("doc_id", "text_key", F.posexplode(line_keys(F.col("text"))).alias("number", "key"))
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "number", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2")),
        f"{base}/lines",
    )
    shared = stored(
        lines.groupBy("k1", "k2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("k1", "k2")
        .agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("docs") >= min_docs),
        f"{base}/shared",
    )
    dropped = stored(
        lines.join(shared, ["k1", "k2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("number").alias("numbers")),
        f"{base}/dropped",
    ).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "numbers")
    without_lines = F.arrow_udf(_without_lines, "string")
    same_text = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text"))
    joined = rows.join(dropped.hint("merge"), same_text, "left")
    return joined.select(
        "doc_id",
        without_lines("text", "numbers").alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("numbers").isNull(), 0).otherwise(F.size("numbers")).cast("long").alias("n_dropped"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document, with the SHA-256 of the text that stays."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
