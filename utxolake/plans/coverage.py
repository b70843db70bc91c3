"""Ingest coverage: loaded heights, sampling windows, gaps, worker status.

The campaign samples one window of block heights per year.  These reports
answer "what is loaded, where to resume, what is missing, what failed" from
the ingested transactions, the window table and the workers' event log.

Scale notes: every report first reduces the transactions to their *distinct
heights* (one row per block, thousands of times smaller than the
transactions); window assignment then joins those heights to the window
table with a bucketed range join (see :mod:`utxolake.operators.joins`);
gap detection uses ``lead`` over the distinct heights of a window, never one
row per missing height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.operators.ingest import INGESTED_CTES_SQL, ingested_from
from utxolake.operators.joins import range_join
from utxolake.sources.tables import BLOCK_HEADERS, INGEST_LOG, SAMPLING_RANGES, read_table


def loaded_heights(txs: DataFrame) -> DataFrame:
    """Distinct block heights that hold at least one ingested transaction."""
    return txs.select("block_height").distinct()


def assign_windows(rows: DataFrame, ranges: DataFrame, height: str = "block_height",
                   how: str = "inner") -> DataFrame:
    """Rows joined to every sampling window whose inclusive bounds contain ``height``."""
    r = ranges.select("year", "start_height", "end_height")
    return range_join(rows, r, height, "start_height", "end_height", how=how)


def max_height(txs: DataFrame, lo: int, hi: int) -> DataFrame:
    """Largest ingested height overall and within [lo, hi]; 0 when none."""
    h = F.col("block_height")
    return txs.agg(
        F.coalesce(F.max(h), F.lit(0)).cast("int").alias("max_all"),
        F.coalesce(F.max(F.when((h >= lo) & (h <= hi), h)), F.lit(0)).cast("int").alias("max_in_range"),
    )


def progress(txs: DataFrame, target: int) -> DataFrame:
    """Ingest progress toward ``target`` height in percent (may exceed 100)."""
    cur = F.coalesce(F.max("block_height"), F.lit(0)).cast("int")
    return txs.agg(cur.alias("current")).select(
        "current",
        F.lit(target).cast("int").alias("target"),
        (F.col("current") * 100.0 / F.lit(target) if target > 0 else F.lit(0.0)).alias("pct"),
    )


def sampling_campaign_status(txs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per window: highest loaded height, resume height, done share, completion flag."""
    per_window = (
        assign_windows(loaded_heights(txs), ranges)
        .groupBy("year")
        .agg(F.max("block_height").alias("max_height"), F.count(F.lit(1)).alias("done"))
    )
    total = F.col("end_height") - F.col("start_height") + 1
    return ranges.join(per_window, "year", "left").select(
        "year", "start_height", "end_height",
        F.col("max_height").cast("int").alias("max_height"),
        F.when(F.col("max_height").isNull(), F.col("start_height"))
        .otherwise(F.greatest(F.col("start_height"), F.col("max_height") + 1)).cast("int").alias("resume_height"),
        F.coalesce(F.col("done"), F.lit(0)).cast("bigint").alias("done"),
        total.cast("int").alias("total"),
        (F.coalesce(F.col("done"), F.lit(0)) * 100.0 / total).alias("done_pct"),
        (F.col("max_height").isNotNull() & (F.col("max_height") >= F.col("end_height"))).alias("completed"),
    )


def campaign_plan(txs: DataFrame, ranges: DataFrame, end_year: int) -> DataFrame:
    """Heights still to ingest in each unfinished sampling window up to ``end_year``."""
    windows = ranges.filter((F.col("year") <= end_year) & (F.col("start_height") <= F.col("end_height")))
    return sampling_campaign_status(txs, windows).filter(~F.col("completed")).select(
        "year", F.col("resume_height").alias("from_height"), F.col("end_height").cast("int").alias("to_height"),
        (F.col("end_height") - F.col("resume_height") + 1).cast("int").alias("blocks"),
    )


def status_latest(log: DataFrame) -> DataFrame:
    """Current state per block: the latest event (by logged_at, then event_id) and attempts."""
    latest = log.groupBy("block_height").agg(
        F.max_by(
            F.struct("status", "worker_id", "started_at", "completed_at", "error_msg"),
            F.struct("logged_at", "event_id"),
        ).alias("e"),
        F.countDistinct(F.when(F.col("status") == "processing", F.col("started_at"))).alias("attempts"),
    )
    return latest.select(
        "block_height",
        F.col("e.status").alias("status"),
        F.col("e.worker_id").alias("worker_id"),
        F.col("e.started_at").alias("started_at"),
        F.when(F.col("e.status") == "completed", F.col("e.completed_at")).alias("completed_at"),
        F.col("e.error_msg").alias("error_msg"),
        F.col("attempts").cast("bigint").alias("attempts"),
    )


def height_gaps(txs: DataFrame, ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Missing height runs inside each window, plus blocks whose latest attempt failed."""
    inside = assign_windows(loaded_heights(txs), ranges).select("year", "block_height")
    w = Window.partitionBy("year").orderBy("block_height")
    runs = (
        inside.withColumn("next", F.lead("block_height").over(w))
        .filter(F.col("next") > F.col("block_height") + 1)
        .select(
            "year",
            (F.col("block_height") + 1).cast("int").alias("gap_start"),
            (F.col("next") - 1).cast("int").alias("gap_end"),
        )
        .withColumn("missing", (F.col("gap_end") - F.col("gap_start") + 1).cast("int"))
        .withColumn("kind", F.lit("gap"))
    )
    failed = status_latest(log).filter(F.col("status") == "failed").select("block_height")
    failed_rows = assign_windows(failed, ranges, how="left").select(
        "year",
        F.col("block_height").cast("int").alias("gap_start"),
        F.col("block_height").cast("int").alias("gap_end"),
        F.lit(1).alias("missing"),
        F.lit("failed").alias("kind"),
    )
    return runs.unionByName(failed_rows)


def blocks_loaded(headers: DataFrame, txs: DataFrame) -> DataFrame:
    """Per distinct header height: whether any ingested transaction has that height."""
    heights = headers.select("height").distinct()
    loaded = loaded_heights(txs).withColumnRenamed("block_height", "height").withColumn("x", F.lit(True))
    return heights.join(loaded, "height", "left").select(
        "height", F.coalesce(F.col("x"), F.lit(False)).alias("loaded")
    )


def stream_status_batch(chain_txs: DataFrame) -> DataFrame:
    """Per delivered block: rows, rows without txid, completed or failed ('no transactions')."""
    per = chain_txs.groupBy("block_hash", "height").agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.count_if(F.col("txid").isNull()).alias("bad_rows"),
    )
    failed = F.col("tx_rows") == F.col("bad_rows")
    return per.select(
        "block_hash", "height", "tx_rows", "bad_rows",
        F.when(failed, "failed").otherwise("completed").alias("status"),
        F.when(failed, "no transactions").alias("error"),
    )


# -- jobs ---------------------------------------------------------------------

def max_height_job(spark: SparkSession, folder: str, lo: int = 500_000, hi: int = 600_000) -> DataFrame:
    return max_height(ingested_from(spark, folder), lo, hi)


def progress_job(spark: SparkSession, folder: str, target: int = 900_000) -> DataFrame:
    return progress(ingested_from(spark, folder), target)


def sampling_campaign_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling_campaign_status(ingested_from(spark, folder), read_table(spark, folder, SAMPLING_RANGES))


def campaign_plan_job(spark: SparkSession, folder: str, end_year: int = 2023) -> DataFrame:
    return campaign_plan(ingested_from(spark, folder), read_table(spark, folder, SAMPLING_RANGES), end_year)


def status_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_latest(read_table(spark, folder, INGEST_LOG))


def height_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return height_gaps(
        ingested_from(spark, folder),
        read_table(spark, folder, SAMPLING_RANGES),
        read_table(spark, folder, INGEST_LOG),
    )


def blocks_loaded_job(spark: SparkSession, folder: str) -> DataFrame:
    return blocks_loaded(read_table(spark, folder, BLOCK_HEADERS), ingested_from(spark, folder))


def range_assign_job(spark: SparkSession, folder: str) -> DataFrame:
    txs = ingested_from(spark, folder).select("txid", "block_height")
    return assign_windows(txs, read_table(spark, folder, SAMPLING_RANGES)).select("txid", "block_height", "year")


# -- DuckDB statements --------------------------------------------------------

MAX_HEIGHT_SQL = INGESTED_CTES_SQL + """
SELECT CAST(coalesce(max(block_height), 0) AS INTEGER) AS max_all,
       CAST(coalesce(max(block_height) FILTER (WHERE block_height BETWEEN 500000 AND 600000), 0) AS INTEGER)
         AS max_in_range
FROM txs
"""

PROGRESS_SQL = INGESTED_CTES_SQL + """
SELECT CAST(coalesce(max(block_height), 0) AS INTEGER) AS current, 900000 AS target,
       100.0 * coalesce(max(block_height), 0) / 900000 AS pct
FROM txs
"""

SAMPLING_CAMPAIGN_STATUS_SQL = INGESTED_CTES_SQL + """
, h AS (SELECT DISTINCT block_height FROM txs)
SELECT r.year, r.start_height, r.end_height, CAST(max(h.block_height) AS INTEGER) AS max_height,
       CAST(CASE WHEN max(h.block_height) IS NULL THEN r.start_height
            ELSE greatest(r.start_height, max(h.block_height) + 1) END AS INTEGER) AS resume_height,
       count(h.block_height) AS done, r.end_height - r.start_height + 1 AS total,
       100.0 * count(h.block_height) / (r.end_height - r.start_height + 1) AS done_pct,
       coalesce(max(h.block_height) >= r.end_height, false) AS completed
FROM sampling_ranges r LEFT JOIN h ON h.block_height BETWEEN r.start_height AND r.end_height
GROUP BY r.year, r.start_height, r.end_height
"""

CAMPAIGN_PLAN_SQL = f"""
SELECT year, resume_height AS from_height, end_height AS to_height, end_height - resume_height + 1 AS blocks
FROM ({SAMPLING_CAMPAIGN_STATUS_SQL}) WHERE NOT completed AND year <= 2023 AND start_height <= end_height
"""

STATUS_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM ingest_log
  QUALIFY row_number() OVER (PARTITION BY block_height ORDER BY logged_at DESC, event_id DESC) = 1),
att AS (SELECT block_height, count(DISTINCT started_at) FILTER (WHERE status = 'processing') AS attempts
        FROM ingest_log GROUP BY block_height)
SELECT l.block_height, l.status, l.worker_id, l.started_at,
       CASE WHEN l.status = 'completed' THEN l.completed_at END AS completed_at,
       l.error_msg, a.attempts
FROM latest l JOIN att a ON a.block_height = l.block_height
"""

HEIGHT_GAPS_SQL = INGESTED_CTES_SQL + """
, h AS (SELECT DISTINCT r.year, t.block_height FROM txs t
        JOIN sampling_ranges r ON t.block_height BETWEEN r.start_height AND r.end_height),
n AS (SELECT year, block_height, lead(block_height) OVER (PARTITION BY year ORDER BY block_height) AS nxt FROM h),
latest AS (
  SELECT * FROM ingest_log
  QUALIFY row_number() OVER (PARTITION BY block_height ORDER BY logged_at DESC, event_id DESC) = 1)
SELECT year, CAST(block_height + 1 AS INTEGER) AS gap_start, CAST(nxt - 1 AS INTEGER) AS gap_end,
       CAST(nxt - block_height - 1 AS INTEGER) AS missing, 'gap' AS kind
FROM n WHERE nxt > block_height + 1
UNION ALL
SELECT r.year, l.block_height, l.block_height, 1, 'failed'
FROM latest l LEFT JOIN sampling_ranges r ON l.block_height BETWEEN r.start_height AND r.end_height
WHERE l.status = 'failed'
"""

BLOCKS_LOADED_SQL = INGESTED_CTES_SQL + """
SELECT DISTINCT h.height, h.height IN (SELECT block_height FROM txs) AS loaded FROM block_headers h
"""

RANGE_ASSIGN_SQL = INGESTED_CTES_SQL + """
SELECT t.txid, t.block_height, r.year FROM txs t
JOIN sampling_ranges r ON t.block_height BETWEEN r.start_height AND r.end_height
"""

STREAM_STATUS_SQL = """
SELECT block_hash, height, count(*) AS tx_rows, count(*) FILTER (WHERE txid IS NULL) AS bad_rows,
       CASE WHEN count(*) = count(*) FILTER (WHERE txid IS NULL) THEN 'failed' ELSE 'completed' END AS status,
       CASE WHEN count(*) = count(*) FILTER (WHERE txid IS NULL) THEN 'no transactions' END AS error
FROM chain_txs GROUP BY block_hash, height
"""
