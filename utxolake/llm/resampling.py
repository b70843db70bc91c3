"""Draws the documents of a corpus that look most like a target set of texts.

Importance resampling by hashed word features (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023): a word's bucket is gained
when it is more frequent in the target than in the corpus, a document's weight
is the sum of the gains of its words, and random noise of a Gumbel
distribution makes the highest scores a sample without replacement in
proportion to the exponential of the weight.

1. One pass over the texts stores the bucket of every word, two bytes each.
   Counts and weights are read from there, as look-ups in arrays of one number
   per bucket, which is all that the driver and the tasks exchange.
2. The score that the last drawn document has is found by quickselect: random
   rows are pivots, one pass counts the rows before and at each pivot, and only
   the rows between the two pivots around the wanted place stay candidates.
3. Only the drawn documents are sorted and ranked.

Weights and noise are whole thousandths, so sums don't depend on their order.

Defined results: a null or empty text has no words and weight 0.  Rows are
scored by their own text, also when an id repeats; rows with equal ids have
equal noise, and so do all rows without an id.  Equal scores are ranked by id,
missing ids first, then by number of words.  Without a target all gains follow
from the smoothing alone, and an empty corpus gives no rows.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.ordering import numbered, with_row_number
from utxolake.llm.words import BLOCK, blocks, utf8_views
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

#: Buckets that words are hashed to, at most 65,536.
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the other documents to draw.
DRAWN_PERCENT = 10
SEED = 2024
#: Pivots counted in one pass of the quickselect.
PIVOTS = 16

#: Lower-case byte of each byte that belongs to a word (letters, digits, all beyond ASCII), 0 for the others.
WORD_BYTE = np.arange(256, dtype=np.uint8)
WORD_BYTE[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
WORD_BYTE[ord("A") : ord("Z") + 1] += 32

#: What a byte changes in the register of a CRC-32, taken from the checksums of single bytes.
CRC_STEP = np.array([zlib.crc32(bytes([byte ^ 0xFF])) ^ 0xFF000000 for byte in range(256)], dtype=np.uint32)
#: Words up to this many bytes are hashed together, byte by byte.
SHORT_WORD = 64


def crc32_of_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of ``data``."""
    short = np.minimum(ends - starts, SHORT_WORD + 1).astype(np.int8)
    order = np.argsort(-short, kind="stable")
    starts, ends, falling = starts[order], ends[order], -short[order]
    n_long = int(np.searchsorted(falling, -SHORT_WORD))
    register = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    for place in range(SHORT_WORD):
        active = slice(n_long, int(np.searchsorted(falling, -place)))  # the words longer than this
        if active.start >= active.stop:
            break
        old = register[active]
        register[active] = CRC_STEP[(old ^ data[starts[active] + place]) & 0xFF] ^ (old >> 8)
    register ^= np.uint32(0xFFFFFFFF)
    for i in range(n_long):
        register[i] = zlib.crc32(data[starts[i] : ends[i]])
    result = np.empty_like(register)
    result[order] = register
    return result


def _bucket_lists(texts: pa.Array, buckets: int) -> list[bytes]:
    """Buckets of the words of each text as packed 16-bit integers; about a megabyte of text is hashed at once."""
    lists = [[] for _ in range(len(texts))]
    pieces, owners, size = [], [], 0

    def flush() -> None:
        ends = np.cumsum([len(piece) for piece in pieces])
        data = WORD_BYTE[np.concatenate(pieces)]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], data != 0, [False]))))
        starts = edges[0::2]
        packed = (crc32_of_words(data, starts, edges[1::2]) % np.uint32(buckets)).astype("<u2")
        cuts = np.searchsorted(starts, ends[:-1])
        for owner, part in zip(owners, np.split(packed, cuts)):
            lists[owner].append(part.tobytes())
        pieces.clear()
        owners.clear()

    for i, text in enumerate(utf8_views(texts)):
        for piece in blocks(text):
            pieces.append(np.append(piece, np.uint8(0x20)))  # a space, so that words end where texts end
            owners.append(i)
            size += len(piece)
            if size >= BLOCK:
                flush()
                size = 0
    if pieces:
        flush()
    return [b"".join(parts) for parts in lists]


def word_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of the words of a text, in order, as packed 16-bit integers."""
    return F.arrow_udf(lambda texts: pa.array(_bucket_lists(texts, buckets), pa.binary()), "binary")(text)


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``buckets`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), dtype="<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, each count raised by 1."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def summed_gains(packed: Column, gains: np.ndarray) -> Column:
    def add(lists: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(item.as_buffer(), dtype="<u2")].sum()) for item in lists], pa.int64())

    return F.arrow_udf(add, "long")(packed)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable that depends on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000) * F.log(-F.log(uniform)))


def kth_row(rows: DataFrame, keys: list[str], k: int, path: str) -> Row:
    """The ``k``-th row (from 1) in ascending order of ``keys``, which no two rows share; ``path`` is a new folder."""
    types = [rows.schema[key].dataType for key in keys]
    key = F.struct(*keys)
    rows = rows.select(*keys)
    for i in itertools.count(1):
        pivots = rows.orderBy(F.rand(i)).limit(PIVOTS).orderBy(*keys).collect()
        marks = [F.struct(*[F.lit(value).cast(kind).alias(name) for name, value, kind in zip(keys, pivot, types)]) for pivot in pivots]
        before = list(rows.agg(*[F.count_if(key < mark) for mark in marks]).first())
        if k - 1 in before:
            return pivots[before.index(k - 1)]
        below = [j for j, n in enumerate(before) if n < k]
        if below:
            rows, k = rows.filter(key > marks[below[-1]]), k - before[below[-1]] - 1
        if len(below) < len(marks):
            rows = rows.filter(key < marks[len(below)])
        rows = stored(rows, f"{path}/candidates-{i}")


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null if it isn't drawn.

    ``target`` has its texts in a column of the same name.
    """
    path = run_dir(docs.sparkSession, "resampling")
    found = docs.select(F.col(id_col).alias("doc_id"), word_buckets(F.col(text_col), buckets).alias("buckets"))
    found = stored(found, f"{path}/buckets")
    wanted = bucket_counts(target.select(word_buckets(F.col(text_col), buckets).alias("buckets")), buckets)
    gains = bucket_gains(bucket_counts(found, buckets), wanted)
    scored = found.select(
        "doc_id", (F.octet_length("buckets") / 2).cast("long").alias("n_features"), summed_gains(F.col("buckets"), gains).alias("weight")
    )
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumn("loss", -F.col("score"))
    scored = stored(with_row_number(scored), f"{path}/scored")
    result = ["doc_id", "n_features", "weight", "score"]
    keys = ["loss", "doc_id", "n_features", "row"]

    long_enough = F.col("n_features") >= least_words
    k = scored.filter(long_enough).count() * percent // 100
    if not k:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = kth_row(scored.filter(long_enough), keys, k, f"{path}/select")
    mark = F.struct(*[F.lit(last[name]).cast(scored.schema[name].dataType).alias(name) for name in keys])
    drawn = long_enough & (F.struct(*keys) <= mark)
    ranked = numbered(scored.filter(drawn), keys, f"{path}/drawn").select(*result, (F.col("position") + 1).alias("rank"))
    return ranked.unionByName(scored.filter(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the documents towards the words of the benchmark texts."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
