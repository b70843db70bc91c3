"""Uniform shuffle of a dataset into shards of exact size.

Every order of the rows is equally likely, and shard sizes differ by one row at
most, although no task sees more than its own rows:

1. How many rows each partition sends to each shard is drawn up front.  In a
   uniform shuffle these counts form a random matrix with given row and column
   sums, with hypergeometric entries.  A task draws its own row of the matrix:
   it starts from the shard sizes and halves the partitions until only its own
   is left, drawing at each step how many of a shard's rows come from which
   half.  All tasks draw the same numbers for the same halves, so their rows fit
   together, and the whole matrix never exists anywhere.
2. A partition deals its counts to its rows in random order.
3. The rows are exchanged and put in random order within their shard.

The rows are stored first, so a task that runs again deals the same rows.

Defined results: rows are dealt by their place alone, so null, equal or very
long values change nothing.  Rows that are equal may land in different shards.
With fewer rows than shards some shards are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.ordering import ROW_BITS, numbered, with_row_number
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

SHARDS = 8
SEED = 2024


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good`` + ``bad`` are good.

    Inverts the distribution function over all values with a probability that
    doubles can tell from 0, so there is no limit on the numbers.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = (good + 1) * (draws + 1) // (total + 2)
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    reach = 30 + int(12 * spread)
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1)
    k = values[:-1].astype(float)
    steps = np.log((good - k) / (k + 1)) + np.log((draws - k) / (bad - draws + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    reached = np.cumsum(np.exp(logs - logs.max()))
    return int(values[min(np.searchsorted(reached, rng.random() * reached[-1], side="right"), len(values) - 1)])


def part_counts(part_rows: np.ndarray, shard_rows: list[int], part: int, seed: int) -> list[int]:
    """Rows that partition ``part`` sends to each shard."""
    before = np.concatenate(([0], np.cumsum(part_rows)))
    first, end, counts = 0, len(part_rows), list(shard_rows)
    while end - first > 1:
        middle = (first + end) // 2
        rng = np.random.default_rng([seed, first, end])
        draws, rest, left = int(before[middle] - before[first]), sum(counts), []
        for count in counts:
            rest -= count
            left.append(hypergeometric(rng, count, rest, draws))
            draws -= left[-1]
        if part < middle:
            end, counts = middle, left
        else:
            first, counts = middle, [count - taken for count, taken in zip(counts, left)]
    return counts


def dealt_shards(row: Column, part_rows: np.ndarray, shard_rows: list[int], seed: int) -> Column:
    """Shard of each row; ``row`` has the partition in its high bits and the place within it in the low ones."""

    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current, shards = None, None
        for batch in batches:
            rows = batch.to_numpy(zero_copy_only=False)
            parts, places = rows >> ROW_BITS, rows & ((1 << ROW_BITS) - 1)
            result = np.empty(len(rows), dtype=np.int32)
            for part in np.unique(parts):
                if part != current:
                    shards = np.repeat(np.arange(len(shard_rows), dtype=np.int32), part_counts(part_rows, shard_rows, int(part), seed))
                    np.random.default_rng([seed, int(part)]).shuffle(shards)
                    current = part
                own = parts == part
                result[own] = shards[places[own]]
            yield pa.array(result)

    return F.arrow_udf(deal, "int")(row)


def shuffled_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(document, shard, slot): each row of ``docs`` as a struct, its shard and its place there, both from 0."""
    path = run_dir(docs.sparkSession, "shards")
    rows = stored(with_row_number(docs.select(F.struct(*docs.columns).alias("document"))), f"{path}/rows")
    counted = rows.groupBy(F.shiftright("row", ROW_BITS).alias("part")).count().collect()
    part_rows = np.zeros(max([part for part, _ in counted], default=-1) + 1, dtype=np.int64)
    for part, n in counted:
        part_rows[part] = n
    share, more = divmod(int(part_rows.sum()), shards)
    shard_rows = [share + (shard < more) for shard in range(shards)]
    dealt = rows.withColumn("shard", dealt_shards(F.col("row"), part_rows, shard_rows, seed))
    dealt = stored(dealt.withColumn("ticket", F.xxhash64("row", F.lit(seed))), f"{path}/dealt")
    return numbered(dealt, ["ticket", "row"], f"{path}/order", group="shard", name="slot").select("document", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle of all documents into eight shards, told by id, size and checksum of the text."""
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffled_into_shards(facts).select(
        "document.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
