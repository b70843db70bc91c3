"""Jobs over documents, wallets and chains on hand-written rows (all made up for the tests)."""

import datetime as dt
import json

import pytest

from oracle import assert_same
from rows import coinbase, frame, out, outs, spend, tx
from utxolake.operators.graph import peel_chains
from utxolake.operators.joins import latest_before
from utxolake.plans import forensics, market, transactions
from utxolake.sources.loaders import SCAN_TRAINING_SQL, newest_heights, scan_training_job, union_ranges

T0 = dt.datetime(2024, 7, 1)


def test_block_documents_are_ingested_or_set_aside(spark, tmp_path):
    paid = {"txid": "a", "size": 9, "vin": [{"coinbase": "00", "sequence": 1}], "vout": [{"value": 0.00000001, "n": 0}]}
    spent = {"txid": "b", "vsize": 1, "vin": [{"txid": "a", "vout": 0}], "vout": []}
    block = json.dumps({"hash": "h", "height": 7, "time": 1719533378, "tx": [paid, {"size": 1, "vin": [], "vout": []}, spent]})
    malformed = [block[: len(block) // 2], block + "x", block + "] x", block + "} x", block + "}] x", "", "[1]"]
    documents = spark.createDataFrame([(d,) for d in [block, block, '{"hash": "p", "height": 8}', None, *malformed]], "document string")
    paths = [str(tmp_path / name) for name in ("t", "h", "q")]
    for _ in range(2):  # a rerun adds nothing
        transactions.ingest_block_documents(spark, documents, *paths)
        rows = transactions.read_ingested(spark, *paths[:2]).collect()
        assert {(r.txid, r.block_height, r.size, r.fee) for r in rows} == {("a", 7, 9, 0), ("b", 7, 0, 1)} and len(rows) == 2
        assert sorted(r.document for r in spark.read.parquet(paths[2]).collect()) == sorted(malformed)


def test_backfill_adds_only_missing_heuristics(spark, tmp_path):
    chain = frame(spark, [tx(t, [coinbase()], outs(5, 5)) for t in "abc"])
    paths = str(tmp_path / "t"), str(tmp_path / "all")
    transactions.ingest_blocks(spark, chain, *paths)
    heuristics = str(tmp_path / "h")
    spark.read.parquet(paths[1]).filter("txid = 'a'").selectExpr("* EXCEPT (notes)", "'kept' AS notes").write.parquet(heuristics)
    for _ in range(2):
        transactions.backfill_heuristics(spark, chain, paths[0], heuristics)
        rows = spark.read.parquet(heuristics).collect()
        assert sorted((r.txid, r.notes, r.equal_output) for r in rows) == [("a", "kept", True), ("b", "", True), ("c", "", True)]


def test_wallet_flows_join_addresses_that_pay_together(spark):
    pay = lambda *to: [out(value, i, "pubkeyhash", address) for i, (address, value) in enumerate(to)]
    txs = [
        tx("c", [coinbase()], pay(("a1", 10), ("a2", 20), ("b", 30)), height=1),
        tx("t", [spend("c", 0), spend("c", 1)], pay(("b", 7), ("shop", 9), ("a2", 3), ("shop", None)), height=2),
        tx("u", [spend("t", 2)], pay(("shop", 2)), height=5),
        tx("v", [spend("c", 2)], pay(("a1", 30)), height=6),
    ]
    got = {tuple(r) for r in forensics.wallet_flows(frame(spark, txs)).collect()}
    assert got == {("a1", "b", 1, 7, 2, 2), ("a1", "shop", 2, 11, 2, 5), ("b", "a1", 1, 30, 6, 6)}


def test_peel_chain_of_any_length_and_its_forks(spark):
    n = 21
    txs = [tx("s00", [coinbase()], outs(1000, 1), height=1)]
    txs += [tx(f"s{i:02}", [spend(f"s{i - 1:02}", 0)], outs(1000 - i, 1), height=i + 1) for i in range(1, n)]
    txs += [
        tx("fork", [spend("s03", 0)], outs(1, 500), height=90),  # spends the same output as s04
        tx("small", [spend("s05", 1)], outs(1, 2), height=91),  # spends what was split off
        tx("equal", [spend("s20", 0)], outs(5, 5), height=92),
        tx("two", [spend("s20", 0), spend("fork", 1)], outs(5, 6), height=93),
        tx("early", [spend("s20", 0)], outs(5, 6), height=1, pos=9),
    ]
    assert [tuple(r) for r in peel_chains(frame(spark, txs)).collect()] == [("s00", n + 1, n + 1, 1, 90)]
    assert peel_chains(frame(spark, [])).count() == 0


def test_no_ranges_give_no_rows(spark):
    txs = spark.createDataFrame([("a", 5)], "txid string, block_height int")
    assert union_ranges(txs, []).count() == 0
    assert [tuple(r) for r in union_ranges(txs, [(2013, 1, 5), (2014, 5, 9)]).select("txid", "block_height").collect()] == [("a", 5)]


def test_latest_event_is_strictly_before_and_may_lie_days_back(spark):
    at = lambda *hours: spark.createDataFrame([(T0 + dt.timedelta(hours=h),) for h in hours], "ts timestamp")
    got = {(r.ts - T0, r.event_ts - T0) for r in latest_before(at(0, 5, 6, 6, 500), at(5, 2, 30)).collect()}
    hour = lambda h: dt.timedelta(hours=h)
    assert got == {(hour(5), hour(2)), (hour(6), hour(5)), (hour(500), hour(30))}


def test_hot_snapshots_are_swept_in_parts(spark, data_root, monkeypatch):
    monkeypatch.setattr(market, "TRANSACTIONS_PER_SWEEP", 50)
    assert_same(market.pool_at_confirmation_job(spark, f"{data_root}/odd"), f"{data_root}/odd", market.POOL_AT_CONFIRMATION_SQL)


@pytest.mark.parametrize("n", [1, 250])
def test_training_load_stops_at_the_height_that_completes_it(spark, sf001, n):
    assert_same(scan_training_job(spark, sf001, n), sf001, SCAN_TRAINING_SQL.replace("LIMIT 100000", f"LIMIT {n}"))


def test_newest_heights(spark):
    rows = spark.createDataFrame([(h,) for h in [1, 2, 2, 3, 3, 3]], "block_height int")
    assert [newest_heights(rows, n).count() for n in (1, 3, 4, 6, 7)] == [3, 3, 5, 6, 6]
