"""Pool snapshot jobs: entries, snapshot table with quarantine, latest snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utxolake.session import run_dir
from utxolake.sinks.tables import append_new
from utxolake.sources.pool import latest_snapshots, pool_entries, pool_snapshots, pool_turnover, split_valid
from utxolake.sources.tables import CHAIN_TXS, POOL_POLLS, read_table


def scan_pool_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return pool_entries(read_table(spark, folder, POOL_POLLS))


def ingest_pool_snapshots(spark: SparkSession, polls: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """Write snapshot rows keyed by ts (append-if-absent) and set invalid polls aside."""
    _, quarantine = split_valid(polls)
    append_new(spark, pool_snapshots(polls), snapshot_path, "ts")
    append_new(spark, quarantine, quarantine_path, "poll_id")


def ingest_pool_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "pool")
    snap, quar = f"{base}/snapshots", f"{base}/quarantine"
    ingest_pool_snapshots(spark, read_table(spark, folder, POOL_POLLS), snap, quar)
    return spark.read.parquet(snap).select("ts", "total_tx", "total_size", "total_fee", "entries")


def stored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshots of all polls, stored and read back."""
    base = run_dir(spark, "snapshots")
    ingest_pool_snapshots(spark, read_table(spark, folder, POOL_POLLS), f"{base}/snapshots", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/snapshots")


def pool_turnover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover between the stored snapshots of all polls."""
    txids = read_table(spark, folder, CHAIN_TXS).select("txid").filter("txid IS NOT NULL").distinct()
    return pool_turnover(stored_snapshots(spark, folder), txids)


def scan_snapshots_job(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return latest_snapshots(pool_snapshots(read_table(spark, folder, POOL_POLLS)), n)


# -- DuckDB statements --------------------------------------------------------

_VALID_POLLS_SQL = """
WITH polls_ok AS (
  SELECT * FROM pool_polls WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
pool_entries AS (
  SELECT p.poll_id, p.polled_at, k.key AS txid,
         CAST(CAST(json_extract_string(p.payload, '$."' || k.key || '".fee') AS DECIMAL(38,8)) * 100000000 AS BIGINT)
           AS fee_sat,
         CAST(json_extract(p.payload, '$."' || k.key || '".vsize') AS INTEGER) AS vsize,
         CAST(json_extract(p.payload, '$."' || k.key || '".time') AS BIGINT) AS time,
         CAST(json_extract(p.payload, '$."' || k.key || '".height') AS INTEGER) AS height
  FROM polls_ok p, LATERAL (SELECT unnest(json_keys(p.payload)) AS key) k),
snap AS (
  SELECT p.poll_id, p.received_at, p.polled_at AS ts, p.size AS total_tx, CAST(p.bytes AS INTEGER) AS total_size,
         CAST(coalesce((SELECT sum(e.fee_sat) FROM pool_entries e WHERE e.poll_id = p.poll_id), 0) AS BIGINT)
           AS total_fee,
         CAST(len(json_keys(p.payload)) AS INTEGER) AS entries
  FROM polls_ok p),
snapshots AS (
  SELECT ts, total_tx, total_size, total_fee, entries FROM snap
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY received_at, poll_id) = 1)
"""

SCAN_POOL_ENTRIES_SQL = _VALID_POLLS_SQL + """
SELECT poll_id, polled_at, txid, fee_sat, vsize, time, height FROM pool_entries
"""

INGEST_POOL_SNAPSHOTS_SQL = _VALID_POLLS_SQL + "SELECT * FROM snapshots"

POOL_TURNOVER_SQL = _VALID_POLLS_SQL + """
, kept AS (
  SELECT polled_at AS ts, payload, lag(payload) OVER (ORDER BY polled_at) AS earlier FROM (
    SELECT * FROM polls_ok QUALIFY row_number() OVER (PARTITION BY polled_at ORDER BY received_at, poll_id) = 1)),
txids AS (
  SELECT ts, list_distinct(json_keys(payload)) AS now, coalesce(list_distinct(json_keys(earlier)), []) AS old FROM kept),
changes AS (
  SELECT ts, now, old, list_filter(old, lambda x: NOT list_contains(now, x)) AS gone FROM txids),
mined AS (
  SELECT g.ts, count(*) AS n FROM (SELECT ts, unnest(gone) AS txid FROM changes) g
  WHERE g.txid IN (SELECT txid FROM chain_txs WHERE txid IS NOT NULL) GROUP BY g.ts)
SELECT c.ts, len(now) AS entries, len(now) - (len(old) - len(gone)) AS entered, len(old) - len(gone) AS stayed,
       len(gone) AS gone, coalesce(n, 0) AS confirmed, len(gone) - coalesce(n, 0) AS dropped
FROM changes c LEFT JOIN mined m ON m.ts = c.ts
"""

SCAN_SNAPSHOTS_SQL = _VALID_POLLS_SQL + """
SELECT ts, total_tx, total_size, total_fee FROM snapshots ORDER BY ts DESC LIMIT 1000
"""
