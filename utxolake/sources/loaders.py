"""Loading slices of the ingested transactions for analysis and models.

* newest-N loads: a top-k by height with txid as the tie-break, planned as
  ``TakeOrderedAndProject`` (each task keeps its own top N, and one task
  merges them).  For the many rows of a training load, rows are first counted
  per height; only those from the height that completes N are ingested and
  sorted, so the last task gets at most N rows and the rest of one block;
* a repeatable per-year sample: rank by ``md5(txid || salt)``, first within
  parts of each year, then among the first N of all its parts;
* range and year filters written as plain predicates on the height and on
  epoch seconds, so they reach the Parquet scan of stored tables;
* the union of several height ranges loaded separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.functions.timeparts import epoch_seconds, utc_year, year_bounds
from utxolake.operators.ingest import INGESTED_CTES_SQL, ingest_transactions, ingested_from
from utxolake.sources.blocks import ledger
from utxolake.sources.tables import CHAIN_TXS, SAMPLING_RANGES, read_table

TRAINING_COLUMNS = [
    "txid", "block_height", "ts", "size", "vsize", "weight", "fee", "feerate",
    "inputs_count", "outputs_count", "is_rbf", "coinjoin_score", "equal_output",
    "likely_change_index",
]
RECENT_COLUMNS = [
    "txid", "block_height", "ts", "vsize", "fee", "feerate", "inputs_count",
    "outputs_count", "is_rbf", "coinjoin_score", "equal_output",
]
FULL_COLUMNS = [
    "block_height", "ts", "size", "vsize", "weight", "fee", "feerate",
    "inputs_count", "outputs_count", "is_rbf", "coinjoin_score", "equal_output",
    "likely_change_index",
]

#: Rows that models are trained on.
TRAINING_ROWS = 100_000
#: Parts of a year that are ranked on their own before the year as a whole.
SAMPLE_SHARDS = 64


def newest(txs: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` rows with the largest height (ties by smaller txid)."""
    return txs.orderBy(F.col("block_height").desc(), F.col("txid").asc()).limit(n).select(*columns)


def newest_heights(txs: DataFrame, n: int, height: str = "block_height") -> DataFrame:
    """Rows of the newest heights that together hold ``n`` rows; all rows if there are fewer."""
    per_height = txs.groupBy(height).agg(F.count(F.lit(1)).alias("rows"))
    counted = per_height.withColumn("so_far", F.sum("rows").over(Window.orderBy(F.desc(height))))  # one short row a height
    lowest = counted.filter(F.col("so_far") >= n).agg(F.max(height)).first()[0]
    return txs if lowest is None else txs.filter(F.col(height) >= lowest)


def scan_training(txs: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    return newest(newest_heights(txs, n), n, TRAINING_COLUMNS)


def scan_recent(txs: DataFrame, n: int = 1000) -> DataFrame:
    return newest(txs, n, RECENT_COLUMNS)


def scan_full(txs: DataFrame) -> DataFrame:
    """All transactions without txid, missing flags read as false."""
    return txs.select(
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c) if c in ("is_rbf", "equal_output") else F.col(c)
            for c in FULL_COLUMNS
        ]
    )


def sample_yearly(txs: DataFrame, n: int = 5000, salt: str = "42") -> DataFrame:
    """Up to ``n`` rows per UTC year, the smallest ``md5(txid || salt)`` first (ties by txid).

    The first ``n`` of each of ``SAMPLE_SHARDS`` parts of a year are found in separate tasks, so
    the task that ranks the year gets a bounded number of rows.
    """
    year = utc_year(epoch_seconds(F.col("ts")))
    order = ["ticket", "txid"]
    w = Window.partitionBy("year").orderBy(*order)
    return (
        txs.select("txid", "block_height", "feerate", "coinjoin_score", year.alias("year"))
        .withColumn("ticket", F.md5(F.concat(F.col("txid"), F.lit(salt))))
        .withColumn("shard", F.pmod(F.xxhash64("txid"), F.lit(SAMPLE_SHARDS)))
        .withColumn("rank", F.row_number().over(Window.partitionBy("year", "shard").orderBy(*order)))
        .filter(F.col("rank") <= n)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("year", "txid", F.col("rank").cast("int").alias("rank"), "block_height", "feerate", "coinjoin_score")
    )


def filter_height(txs: DataFrame, lo: int, hi: int) -> DataFrame:
    return txs.filter(F.col("block_height").between(lo, hi))


def filter_year(txs: DataFrame, year: int) -> DataFrame:
    """Rows whose ``ts`` falls in the UTC calendar year, as a timestamp range predicate."""
    start, end = year_bounds(year)
    return txs.filter((F.col("ts") >= F.timestamp_seconds(F.lit(start))) & (F.col("ts") < F.timestamp_seconds(F.lit(end))))


def union_ranges(txs: DataFrame, ranges: list[tuple[int, int, int]]) -> DataFrame:
    """Rows of each (year, start, end) range loaded separately, combined, each row once; none without ranges."""
    parts = [
        filter_height(txs, lo, hi).select("txid", "block_height", F.lit(year).cast("int").alias("year"))
        for year, lo, hi in ranges
    ]
    out = txs.select("txid", "block_height", F.lit(None).cast("int").alias("year")).limit(0)
    for p in parts:
        out = out.unionByName(p)
    return out.dropDuplicates(["txid"])


# -- jobs ---------------------------------------------------------------------

def scan_training_job(spark: SparkSession, folder: str, n: int = TRAINING_ROWS) -> DataFrame:
    """The newest transactions; older ones are only looked up as parents."""
    rows = ledger(read_table(spark, folder, CHAIN_TXS))
    return newest(ingest_transactions(newest_heights(rows, n, "height"), parents=rows), n, TRAINING_COLUMNS)


def scan_recent_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_recent(ingested_from(spark, folder))


def scan_full_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_full(ingested_from(spark, folder))


def sample_yearly_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_yearly(ingested_from(spark, folder))


def filter_height_job(spark: SparkSession, folder: str, lo: int = 400_000, hi: int = 700_000) -> DataFrame:
    return filter_height(ingested_from(spark, folder), lo, hi).select("txid", "block_height", "fee")


def filter_year_job(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    return filter_year(ingested_from(spark, folder), year).select("txid", "ts", "feerate")


def union_ranges_job(spark: SparkSession, folder: str, years=(2013, 2017, 2021)) -> DataFrame:
    """The campaign windows of ``years`` loaded one by one and combined.

    The window bounds are read from the (one row per year) window table;
    only the chosen years' bounds reach the driver.
    """
    ranges = (
        read_table(spark, folder, SAMPLING_RANGES)
        .filter(F.col("year").isin(list(years)))
        .select("year", "start_height", "end_height")
        .collect()
    )
    bounds = sorted((r["year"], r["start_height"], r["end_height"]) for r in ranges)
    return union_ranges(ingested_from(spark, folder), bounds)


# -- DuckDB statements --------------------------------------------------------

SCAN_TRAINING_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, ts, size, vsize, weight, fee, feerate, inputs_count, outputs_count,
       is_rbf, coinjoin_score, equal_output, likely_change_index
FROM txs ORDER BY block_height DESC, txid LIMIT 100000
"""

SCAN_RECENT_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, ts, vsize, fee, feerate, inputs_count, outputs_count,
       is_rbf, coinjoin_score, equal_output
FROM txs ORDER BY block_height DESC, txid LIMIT 1000
"""

SCAN_FULL_SQL = INGESTED_CTES_SQL + """
SELECT block_height, ts, size, vsize, weight, fee, feerate, inputs_count, outputs_count,
       coalesce(is_rbf, false) AS is_rbf, coinjoin_score, coalesce(equal_output, false) AS equal_output,
       likely_change_index
FROM txs
"""

SAMPLE_YEARLY_SQL = INGESTED_CTES_SQL + """
, r AS (SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, txid, block_height, feerate,
        coinjoin_score,
        CAST(row_number() OVER (PARTITION BY year(ts AT TIME ZONE 'UTC') ORDER BY md5(txid || '42'), txid)
             AS INTEGER) AS rank
        FROM txs)
SELECT year, txid, rank, block_height, feerate, coinjoin_score FROM r WHERE rank <= 5000
"""

FILTER_HEIGHT_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, fee FROM txs WHERE block_height BETWEEN 400000 AND 700000
"""

FILTER_YEAR_SQL = INGESTED_CTES_SQL + """
SELECT txid, ts, feerate FROM txs WHERE year(ts AT TIME ZONE 'UTC') = 2020
"""

UNION_RANGES_SQL = INGESTED_CTES_SQL + """
SELECT t.txid, t.block_height, min(r.year) AS year FROM txs t
JOIN sampling_ranges r ON r.year IN (2013, 2017, 2021) AND t.block_height BETWEEN r.start_height AND r.end_height
GROUP BY t.txid, t.block_height
"""
