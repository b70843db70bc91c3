"""Rules of single jobs on hand-written rows (all made up for the tests)."""

import datetime as dt

import pytest

from rows import coinbase, frame, outs, spend, tx
from utxolake.functions import heuristics as H
from utxolake.operators.graph import taint_hops, taint_haircut, spend_edges
from utxolake.operators.ingest import ingest_chain
from utxolake.plans import pool, reports, transactions

T0 = dt.datetime(2024, 7, 1)
POLL = "poll_id long, polled_at timestamp, received_at timestamp, size int, bytes long, payload string"


def test_pool_payloads(spark, tmp_path):
    entry = '{"a": {"fee": %s, "vsize": 1, "time": 2, "height": 3}, "b": {"fee": 0.000000005, "vsize": 1, "time": 2, "height": 3}}'
    payloads = {
        1: entry % "0.000000005", 2: entry % "0.00000001", 3: "{}", 4: entry % "null",
        5: "{} trailing", 6: '{"a": ', 7: "[1]", 8: "{}, {}", 9: "",
    }
    rows = [(i, T0 + dt.timedelta(hours=i), T0, 5, 6, p) for i, p in payloads.items()]
    rows += [(21, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=1), 7, 7, "{}"), (20, rows[0][1], T0, 8, 8, "{}")]
    snapshots, quarantine = str(tmp_path / "s"), str(tmp_path / "q")
    pool.ingest_pool_snapshots(spark, spark.createDataFrame(rows, POLL), snapshots, quarantine)
    got = {(r.ts - T0).seconds // 3600: (r.total_tx, r.total_fee, r.entries) for r in spark.read.parquet(snapshots).collect()}
    assert got == {1: (5, 1, 2), 2: (5, 1, 2), 3: (5, 0, 0), 4: (5, 0, 2)}  # half satoshis add up before the cut
    assert {r.poll_id for r in spark.read.parquet(quarantine).collect()} == {5, 6, 7, 8, 9}


def test_registered_heuristic_adds_its_column(spark, tmp_path):
    chain = frame(spark, [tx("a", [coinbase()], outs(1_000_000)), tx("b", [coinbase()], outs(3))])
    H.register_heuristic("round_outputs", H.round_outputs)
    try:
        assert {r.txid: r.round_outputs for r in transactions.heuristics_view(chain).collect()} == {"a": True, "b": False}
        transactions.ingest_blocks(spark, chain, str(tmp_path / "t"), str(tmp_path / "h"))
        assert "round_outputs" in spark.read.parquet(str(tmp_path / "h")).columns
    finally:
        H.unregister_heuristic("round_outputs")
    spark.read.parquet(str(tmp_path / "h")).filter("txid = 'a'").write.parquet(str(tmp_path / "part"))
    read = lambda **k: transactions.read_ingested(spark, str(tmp_path / "t"), str(tmp_path / "part"), **k)
    assert read().count() == 1
    assert {r.txid: r.is_rbf for r in read(all_transactions=True).collect()} == {"a": False, "b": False}


def test_heuristic_report_of_an_empty_table(spark):
    txs = ingest_chain(frame(spark, []))
    row = reports.heuristic_report(txs).first()
    assert (row.rbf_count, row.rbf_pct) == (0, None)


def test_haircut_follows_a_long_chain_to_its_end(spark):
    n = 24
    rows = [tx("t00", [coinbase()], outs(100, 100), height=1), tx("clean", [coinbase()], outs(100), height=1, pos=1)]
    rows += [tx(f"t{i:02}", [spend(f"t{i - 1:02}", 0)] + [spend("clean", 0)] * (i == 5), outs(100), height=i + 1) for i in range(1, n)]
    txs = frame(spark, rows)
    edges = spend_edges(txs)
    hops = taint_hops(edges, spark.createDataFrame([("t00",)], "txid string"), n)
    got = {r.txid: r.taint for r in taint_haircut(txs, edges, hops).collect()}
    assert got == {f"t{i:02}": pytest.approx(1.0 if i < 5 else 0.5) for i in range(n)}
