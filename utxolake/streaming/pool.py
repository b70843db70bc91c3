"""Pool polls as a stream: hourly pool statistics, late and repeated polls tolerated.

Every micro-batch appends the snapshot row of each valid poll to a stored table
keyed by ``poll_id``, and invalid polls to a quarantine table, so a replayed
batch adds nothing.  Reading the statistics picks one snapshot per poll time by
the same rule as the batch job and counts them in hours.  The result therefore
does not depend on the order in which polls arrive or how late they are, and
the stream keeps no state besides its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.session import run_dir
from utxolake.sinks.tables import append_new
from utxolake.sources.pool import first_snapshots, pool_snapshots, snapshot_row, split_valid
from utxolake.sources.tables import POOL_POLLS, stream_table

WINDOW = "1 hour"


def hourly_stats(snapshots: DataFrame) -> DataFrame:
    """Hourly pool statistics from snapshot rows (batch or stream)."""
    return snapshots.groupBy(F.window("ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("total_tx").alias("avg_total_tx"),
        F.max("total_tx").alias("max_total_tx"),
        F.sum("total_fee").cast("bigint").alias("sum_fee"),
        F.avg("entries").alias("avg_entries"),
    ).select(F.col("w.start").alias("window_start"), "snapshots", "avg_total_tx", "max_total_tx",
             "sum_fee", "avg_entries")


def hourly_pool_stats_batch(polls: DataFrame) -> DataFrame:
    """The batch computation the stream converges to."""
    return hourly_stats(pool_snapshots(polls))


class PoolStreamPaths:
    def __init__(self, base: str):
        self.snapshots = os.path.join(base, "snapshots")
        self.quarantine = os.path.join(base, "quarantine")
        self.checkpoint = os.path.join(base, "_checkpoint")


def store_polls(spark: SparkSession, polls: DataFrame, paths: PoolStreamPaths) -> None:
    """Apply one micro-batch of polls to the stored tables (idempotent)."""
    valid, invalid = split_valid(polls)
    append_new(spark, snapshot_row(valid), paths.snapshots, "poll_id")
    append_new(spark, invalid, paths.quarantine, "poll_id")


def run_pool_stream(spark: SparkSession, polls_stream: DataFrame, paths: PoolStreamPaths, available_now: bool = True):
    """Start the query; with ``available_now`` it stops when the input is drained."""
    writer = polls_stream.writeStream.foreachBatch(lambda df, _: store_polls(spark, df, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_hourly(spark: SparkSession, paths: PoolStreamPaths) -> DataFrame:
    """Hourly statistics over all polls stored so far."""
    return hourly_stats(first_snapshots(spark.read.parquet(paths.snapshots)))


def stream_pool_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    paths = PoolStreamPaths(run_dir(spark, "pool-stream"))
    run_pool_stream(spark, stream_table(spark, folder, POOL_POLLS), paths).awaitTermination()
    return current_hourly(spark, paths)


STREAM_POOL_SNAPSHOTS_SQL = """
WITH polls_ok AS (
  SELECT * FROM pool_polls WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
snap AS (
  SELECT p.poll_id, p.received_at, p.polled_at AS ts, p.size AS total_tx,
         CAST(coalesce((SELECT sum(CAST(CAST(json_extract_string(p.payload, '$."' || k || '".fee') AS DECIMAL(38,8))
                                   * 100000000 AS BIGINT))
                        FROM (SELECT unnest(json_keys(p.payload)) AS k)), 0) AS BIGINT) AS total_fee,
         len(json_keys(p.payload)) AS entries
  FROM polls_ok p),
snapshots AS (
  SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY ts ORDER BY received_at, poll_id) = 1)
SELECT date_trunc('hour', ts) AS window_start, count(*) AS snapshots, avg(total_tx) AS avg_total_tx,
       max(total_tx) AS max_total_tx, CAST(sum(total_fee) AS BIGINT) AS sum_fee, avg(entries) AS avg_entries
FROM snapshots GROUP BY 1
"""
