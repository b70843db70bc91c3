"""Watches the pool transaction by transaction and raises alerts.

A *stay* is an unbroken run of snapshots that hold a transaction.  There are two
kinds of alert: ``stuck``, when a stay lasts longer than ``STUCK_HOURS``, and
``dropped``, when it ends and the transaction is not in the ledger.

Polls may arrive days late, so each micro-batch goes in two steps.  It stores
its snapshots by day, and then settles those that no late poll can precede any
more: it continues the stays that were open before them, stores their alerts,
and keeps the stays that are still open.  A batch therefore reads the open
stays, one per transaction in the pool, and the snapshots of the last days, no
matter how long the stream has been running.  Reading the alerts adds those of
the snapshots that aren't settled yet.

The ledger is a second stream, of which only the transaction ids are stored.
Whether a transaction was confirmed is decided when the alerts are read, so it
doesn't matter which of the two streams is ahead.

Stored rows are only ever added.  A batch that runs again after a failure adds
the same rows once more, and equal rows count once wherever they are read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.functions.timeparts import utc_date
from utxolake.session import run_dir
from utxolake.sinks.tables import append_new, read_stored
from utxolake.sources.pool import first_snapshots, parsed_payload, snapshot_row, split_valid
from utxolake.sources.tables import CHAIN_TXS, POOL_POLLS, stream_table

STUCK_HOURS = 24
#: How many days after its time a poll may still arrive.
LATE_DAYS = 3

OPEN_STAYS = "txid string, entered_at timestamp, stuck boolean"


@dataclass
class AlertPaths:
    """Folders of one watch: stored tables, state of the batches, checkpoints."""

    base: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.base, name)


def follow_stays(open_stays: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Continue ``open_stays`` through the following ``snapshots`` (ts, payload).

    Returns events (txid, kind, entered_at, raised_at), with kind ``stuck`` or
    ``left``, and the stays that are open after the last snapshot.
    """
    times = snapshots.select("ts", F.row_number().over(Window.orderBy("ts")).alias("n"))  # eight bytes a snapshot
    following = times.select((F.col("n") - 1).alias("last_n"), F.col("ts").alias("next_ts"))
    txids = F.array_distinct(F.map_keys(parsed_payload(F.col("payload"))))
    seen = snapshots.select("ts", F.explode(txids).alias("txid")).join(times, "ts").select("txid", "n", "ts", F.lit(False).alias("stuck"))
    before = open_stays.select("txid", F.lit(0).alias("n"), F.col("entered_at").alias("ts"), "stuck")
    run = F.col("n") - F.row_number().over(Window.partitionBy("txid").orderBy("n"))
    marked = before.unionByName(seen).withColumn("run", run)
    entered = F.min("ts").over(Window.partitionBy("txid", "run"))
    late = F.col("ts") > F.col("entered_at") + F.expr(f"INTERVAL {STUCK_HOURS} HOURS")
    stays = marked.withColumn("entered_at", entered).groupBy("txid", "run", "entered_at").agg(
        F.max("n").alias("last_n"), F.max("stuck").alias("known"), F.min(F.when(late, F.col("ts"))).alias("stuck_at")
    ).join(following, "last_n", "left")
    events = [
        F.when(~F.col("known") & F.col("stuck_at").isNotNull(), F.struct(F.lit("stuck").alias("kind"), F.col("stuck_at").alias("raised_at"))),
        F.when(F.col("next_ts").isNotNull(), F.struct(F.lit("left").alias("kind"), F.col("next_ts").alias("raised_at"))),
    ]
    raised = stays.select("txid", "entered_at", F.explode(F.array_compact(F.array(*events))).alias("e")).select("txid", "e.kind", "entered_at", "e.raised_at")
    still_open = stays.filter("next_ts IS NULL").select("txid", "entered_at", (F.col("known") | F.col("stuck_at").isNotNull()).alias("stuck"))
    return raised, still_open


def snapshots_after(spark: SparkSession, paths: AlertPaths, settled, until=None) -> DataFrame:
    """Stored snapshots after the time ``settled`` (all of them if it is null), one per time."""
    rows = read_stored(spark, paths.snapshots)
    if rows is None:
        return spark.createDataFrame([], "ts timestamp, payload string")
    if settled is not None:
        rows = rows.filter((F.col("day") >= F.lit(settled).cast("date")) & (F.col("ts") > F.lit(settled)))
    if until is not None:
        rows = rows.filter(F.col("ts") <= F.lit(until))
    return first_snapshots(rows)


def open_stays_after(spark: SparkSession, paths: AlertPaths, step: int) -> DataFrame:
    rows = read_stored(spark, f"{paths.open_stays}/{step}", OPEN_STAYS)
    return spark.createDataFrame([], OPEN_STAYS) if rows is None else rows.distinct()


def watch_batch(spark: SparkSession, polls: DataFrame, batch_id: int, paths: AlertPaths) -> None:
    """Store one micro-batch of polls and settle what has become final."""
    valid, invalid = split_valid(polls)
    append_new(spark, invalid, paths.quarantine, "poll_id")
    rows = snapshot_row(valid).withColumn("day", utc_date(F.unix_seconds("ts")))
    rows.write.mode("append").partitionBy("day").parquet(paths.snapshots)

    last = read_stored(spark, f"{paths.progress}/step={batch_id - 1}") if batch_id else None
    settled, newest = last.first() if last is not None else (None, None)
    arrived = polls.agg(F.max("polled_at")).first()[0]
    newest = max(filter(None, [newest, arrived]), default=None)
    final = newest and spark.range(1).select(F.lit(newest) - F.expr(f"INTERVAL {LATE_DAYS} DAYS")).first()[0]
    open_stays = open_stays_after(spark, paths, batch_id - 1)
    if final and not (due := snapshots_after(spark, paths, settled, final)).isEmpty():
        events, open_stays = follow_stays(open_stays, due)
        events.write.mode("append").parquet(paths.events)
        settled = final
    open_stays.write.mode("append").parquet(f"{paths.open_stays}/{batch_id}")
    progress = spark.createDataFrame([(settled, newest)], "settled timestamp, newest timestamp")
    progress.write.mode("append").parquet(f"{paths.progress}/step={batch_id}")


def run_pool_watch(spark: SparkSession, polls: DataFrame, paths: AlertPaths, available_now: bool = True):
    """Start watching; with ``available_now`` the query stops when the input is drained."""
    writer = polls.writeStream.foreachBatch(lambda df, batch_id: watch_batch(spark, df, batch_id, paths)).option(
        "checkpointLocation", paths.polls_checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_ledger_watch(spark: SparkSession, chain_txs: DataFrame, paths: AlertPaths, available_now: bool = True):
    """Start storing the ids of confirmed transactions."""
    writer = chain_txs.select("txid").filter("txid IS NOT NULL").writeStream.option("checkpointLocation", paths.ledger_checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(paths.confirmed, format="parquet", outputMode="append")


def current_alerts(spark: SparkSession, paths: AlertPaths) -> DataFrame:
    """(txid, kind, entered_at, raised_at) of all alerts so far."""
    progress = read_stored(spark, paths.progress)
    step, settled = progress.orderBy(F.desc("step")).select("step", "settled").first()
    events, _ = follow_stays(open_stays_after(spark, paths, step), snapshots_after(spark, paths, settled))
    stored = read_stored(spark, paths.events)
    if stored is not None:
        events = events.unionByName(stored.distinct())
    confirmed = spark.read.schema("txid string").parquet(paths.confirmed).distinct()
    dropped = events.filter("kind = 'left'").join(confirmed, "txid", "left_anti").withColumn("kind", F.lit("dropped"))
    return events.filter("kind = 'stuck'").unionByName(dropped)


def stream_pool_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    paths = AlertPaths(run_dir(spark, "pool-alerts"))
    queries = [
        run_ledger_watch(spark, stream_table(spark, folder, CHAIN_TXS), paths),
        run_pool_watch(spark, stream_table(spark, folder, POOL_POLLS), paths),
    ]
    for query in queries:
        query.awaitTermination()
    return current_alerts(spark, paths)


STREAM_POOL_ALERTS_SQL = """
WITH polls_ok AS (
  SELECT polled_at AS ts, list_distinct(json_keys(payload)) AS txids FROM pool_polls
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY polled_at ORDER BY received_at, poll_id) = 1),
times AS (SELECT ts, txids, row_number() OVER (ORDER BY ts) AS n, lead(ts) OVER (ORDER BY ts) AS next_ts FROM polls_ok),
seen AS (SELECT ts, n, next_ts, unnest(txids) AS txid FROM times),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY txid ORDER BY n) AS run FROM seen),
stays AS (SELECT txid, run, min(ts) AS entered_at, max(n) AS last_n FROM runs GROUP BY 1, 2)
SELECT txid, 'dropped' AS kind, entered_at, t.next_ts AS raised_at FROM stays JOIN times t ON t.n = last_n
WHERE t.next_ts IS NOT NULL AND txid NOT IN (SELECT txid FROM chain_txs WHERE txid IS NOT NULL)
UNION ALL
SELECT s.txid, 'stuck', s.entered_at, min(r.ts) FROM stays s JOIN runs r ON r.txid = s.txid AND r.run = s.run
WHERE r.ts > s.entered_at + INTERVAL 24 HOUR GROUP BY s.txid, s.run, s.entered_at
"""
