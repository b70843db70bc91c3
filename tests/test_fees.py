"""Fee rules on hand-written transactions (all ids and values made up for the tests)."""

import re

from rows import coinbase, frame, outs, spend, tx
from utxolake.operators.fees import tx_fees
from utxolake.operators.ingest import ingest_chain
from utxolake.sources.blocks import ledger


def fees(spark, rows):
    return {r.txid: (r.fee, r.feerate) for r in tx_fees(ledger(frame(spark, rows))).collect()}


def test_fee_rules(spark):
    rows = [
        tx("cb", [coinbase()], outs(5000, 1000), pos=0),
        tx("ok", [spend("cb", 0), spend("cb", 1)], outs(4000, 1500), pos=1, vsize=100),
        tx("same_block_child", [spend("ok", 0)], outs(3000), pos=2, vsize=0),
        tx("unknown_parent", [spend("zzz", 0)], outs(1), pos=3),
        tx("bad_index", [spend("cb", 2)], outs(1), pos=4),
        tx("negative_index", [spend("cb", -1)], outs(1), pos=5),
        tx("null_parent", [(None, None, 0, 1)], outs(1), pos=6),
        tx("overspend", [spend("ok", 1)], outs(99999), pos=7),
        tx("exact_zero", [spend("same_block_child", 0)], outs(3000), pos=8),
        tx("no_inputs", [], outs(), pos=9),
        tx("no_inputs_paying", [], outs(5), pos=10),
    ]
    got = fees(spark, rows)
    assert got["cb"] == (0, 0.0)
    assert got["ok"] == (500, 5.0)
    assert got["same_block_child"] == (1000, None)
    assert got["unknown_parent"] == (None, None)
    assert got["bad_index"] == (None, None)
    assert got["negative_index"] == (None, None)
    assert got["null_parent"] == (None, None)
    assert got["overspend"] == (None, None)
    assert got["exact_zero"] == (0, 0.0)
    assert got["no_inputs"] == (0, 0.0)
    assert got["no_inputs_paying"] == (None, None)


def test_null_parent_value_counts_zero(spark):
    rows = [
        tx("p", [coinbase()], outs(None, 700), pos=0),
        tx("c", [spend("p", 0), spend("p", 1)], outs(600), pos=1, vsize=10),
    ]
    assert fees(spark, rows)["c"] == (100, 10.0)


def test_first_delivery_wins_and_sizes_default(spark):
    rows = [
        tx("a", [coinbase()], outs(1), height=10, pos=3, size=None, vsize=None, weight=None),
        tx("a", [coinbase()], outs(1), height=10, pos=3, size=None, vsize=None, weight=None, block="b2"),
        tx("a", [coinbase()], outs(1), height=12, pos=0, size=999),
        tx(None, [coinbase()], outs(1), height=10, pos=4),
        tx("b", [coinbase()], outs(1), height=11, pos=1, size=100, vsize=None, weight=None),
    ]
    got = {r.txid: r for r in ingest_chain(frame(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].block_height, got["a"].size, got["a"].vsize, got["a"].weight) == (10, 0, 0, 0)
    assert (got["b"].size, got["b"].vsize, got["b"].weight) == (100, 100, 400)
    assert got["a"].feerate is None


def test_ingest_shuffles_no_scripts_and_addresses(spark, capsys):
    """The arrays of a transaction stay where they are stored; measures and references travel."""
    ingest_chain(frame(spark, [tx("a", [coinbase()], outs(1))])).explain("formatted")
    nodes = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]
    assert len(nodes) >= 3 and not any(re.search(r"[ \[](vin|vout)#", node) for node in nodes)
