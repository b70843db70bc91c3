"""Streams equal their batch twins across splits, restarts and replays."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from oracle import assert_same
from utxolake.plans.coverage import STREAM_STATUS_SQL
from utxolake.sources import tables
from utxolake.streaming import alerts as SA
from utxolake.streaming import blocks as SB
from utxolake.streaming import pool as SP

STORED_SQL = SB.STREAM_BLOCKS_SQL


def _write(table, folder, name):
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


def test_block_stream_survives_restart_and_redelivery(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    chain = pq.read_table(os.path.join(sf001, "chain_txs.parquet"))
    early = chain.filter(pc.less(chain["height"], 500000))
    late = chain.filter(pc.greater_equal(chain["height"], 500000))
    _write(early, src, "part-000.parquet")

    paths = SB.IngestPaths(str(tmp_path / "store"))
    schema = spark.read.parquet(os.path.join(sf001, "chain_txs.parquet")).schema
    SB.run_ingest_stream(spark, SB.block_stream(spark, str(src), schema), paths).awaitTermination()
    first = spark.read.parquet(paths.transactions).count()
    assert first > 0

    # restart from the checkpoint with new files and a redelivered copy of an early block
    _write(late, src, "part-001.parquet")
    _write(early.slice(0, 50), src, "part-002.parquet")
    SB.run_ingest_stream(spark, SB.block_stream(spark, str(src), schema, files_per_batch=1),
                         paths).awaitTermination()
    assert_same(SB.stored_stream_result(spark, paths), sf001, STORED_SQL)

    # a replayed batch adds nothing
    before = spark.read.parquet(paths.transactions).count()
    SB.ingest_batch(spark, spark.read.parquet(str(src / "part-001.parquet")), 1, paths)
    assert spark.read.parquet(paths.transactions).count() == before
    assert spark.read.parquet(paths.heuristics).count() == before


def test_block_status_log(spark, sf001, tmp_path):
    paths = SB.IngestPaths(str(tmp_path / "store"))
    schema = spark.read.parquet(os.path.join(sf001, "chain_txs.parquet")).schema
    stream = SB.block_stream(spark, sf001, schema, file_glob="chain_txs.parquet")
    SB.run_ingest_stream(spark, stream, paths).awaitTermination()
    assert_same(SB.stored_block_status(spark, paths), sf001, STREAM_STATUS_SQL)
    bad = spark.read.parquet(paths.quarantine)
    assert bad.filter("txid IS NOT NULL").count() == 0


def split_table(folder, name, to, parts):
    """Store a table as a folder of ``parts`` files, its rows dealt out in turn, the last ones first."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    (to / f"{name}.parquet").mkdir()
    for i in reversed(range(parts)):
        _write(rows.take(list(range(i, rows.num_rows, parts))), to / f"{name}.parquet", f"part-{i}.parquet")


def test_dedup_stream_equals_batch(spark, sf001, tmp_path):
    assert_same(SB.stream_dedup_job(spark, sf001), sf001, SB.STREAM_DEDUP_SQL)
    split_table(sf001, "chain_txs", tmp_path, 3)
    stream = tables.stream_table(spark, str(tmp_path), "chain_txs", files_per_batch=1)
    SB.run_dedup_stream(stream, str(tmp_path / "first"), str(tmp_path / "checkpoint")).awaitTermination()
    SB.dedup_batch(tables.read_table(spark, sf001, "chain_txs"), str(tmp_path / "first"))  # a batch that runs again
    assert_same(SB.stored_first_delivery(spark, str(tmp_path / "first")), sf001, SB.STREAM_DEDUP_SQL)


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    for name in ("chain_txs", "pool_polls"):
        split_table(folder, name, tmp_path, 3)
    assert_same(SB.stream_blocks_job(spark, str(tmp_path)), folder, STORED_SQL)
    assert_same(SP.stream_pool_snapshots_job(spark, str(tmp_path)), folder, SP.STREAM_POOL_SNAPSHOTS_SQL)


def test_pool_stream_late_and_repeated_polls(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    split_table(folder, "pool_polls", tmp_path, 4)
    paths = SP.PoolStreamPaths(str(tmp_path / "out"))
    for _ in range(2):  # the second run finds nothing new
        stream = tables.stream_table(spark, str(tmp_path), "pool_polls", files_per_batch=1)
        SP.run_pool_stream(spark, stream, paths).awaitTermination()
        assert_same(SP.current_hourly(spark, paths), folder, SP.STREAM_POOL_SNAPSHOTS_SQL)


def test_pool_alerts_over_late_polls_and_restarts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    polls = pq.read_table(os.path.join(folder, "pool_polls.parquet")).sort_by("received_at")
    (tmp_path / "pool_polls.parquet").mkdir()
    paths, parts = SA.AlertPaths(str(tmp_path / "out")), 6
    chain = tables.stream_table(spark, folder, "chain_txs")
    for i in range(parts):
        start, end = (polls.num_rows * k // parts for k in (i, i + 1))
        _write(polls.slice(start, end - start), tmp_path / "pool_polls.parquet", f"part-{i}.parquet")
        if i % 2:  # every run finds two new files, and the ledger comes after the first of them
            stream = tables.stream_table(spark, str(tmp_path), "pool_polls", files_per_batch=1)
            SA.run_pool_watch(spark, stream, paths).awaitTermination()
            SA.run_ledger_watch(spark, chain, paths).awaitTermination()
    assert spark.read.parquet(paths.events).count() > 0  # some alerts were settled on the way
    assert_same(SA.current_alerts(spark, paths), folder, SA.STREAM_POOL_ALERTS_SQL)
    last = spark.read.parquet(str(tmp_path / "pool_polls.parquet" / f"part-{parts - 1}.parquet"))
    SA.watch_batch(spark, last, parts - 1, paths)  # a replay repeats no alert
    assert_same(SA.current_alerts(spark, paths), folder, SA.STREAM_POOL_ALERTS_SQL)


def test_pool_alerts_without_valid_polls(spark, tmp_path):
    paths = SA.AlertPaths(str(tmp_path / "out"))
    polls = spark.createDataFrame([], "poll_id long, polled_at timestamp, received_at timestamp, size int, bytes long, payload string")
    SA.watch_batch(spark, polls, 0, paths)
    spark.createDataFrame([("a",)], "txid string").write.parquet(paths.confirmed)
    assert SA.current_alerts(spark, paths).count() == 0
