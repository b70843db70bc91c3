"""Heuristic rules on hand-written transactions, including odd shapes."""

import pytest
from pyspark.sql import functions as F

from rows import coinbase, frame, outs, spend, tx
from utxolake.functions import heuristics as H
from utxolake.plans.transactions import heuristics_view

# (outputs in satoshi, score, equal, change index)
OUTPUT_CASES = [
    ("none", [], 0.0, False, None),
    ("all null values", [None, None], 0.0, False, None),
    ("single", [7], 1.0, False, None),
    ("pair", [9, 4], 0.5, False, 1),
    ("equal pair", [5, 5], 1.0, True, 0),
    ("tie at top", [5, 5, 1], 2 / 3, True, 0),
    ("tie at second", [5, 3, 3], 2 / 3, True, None),
    ("triple", [5, 5, 5], 1.0, True, None),
    ("null gap", [9, None, 4], 0.5, False, 1),
    ("descending", [9, 4, 1], 1 / 3, False, 1),
    ("second repeats later", [1, 8, 3, 8, 9], 0.4, True, None),
    ("ascending", [1, 2, 3, 4], 0.25, False, 2),
]


@pytest.mark.parametrize("name,values,score,equal,change", OUTPUT_CASES, ids=[c[0] for c in OUTPUT_CASES])
def test_output_heuristics(spark, name, values, score, equal, change):
    df = frame(spark, [tx("t", [spend("p", 0)], outs(*values))])
    row = heuristics_view(df).collect()[0]
    assert row.coinjoin_score == pytest.approx(score)
    assert row.equal_output is equal
    assert row.likely_change_index == change
    assert row.notes == ""


def test_change_n_is_stored_index(spark):
    df = frame(spark, [tx("t", [spend("p", 0)], outs(9, None, 4))])
    row = df.select(H.change_output_n("vout").alias("n")).collect()[0]
    assert row.n == 2


@pytest.mark.parametrize(
    "vin,expected",
    [
        ([spend("p", 0, 4294967293)], True),
        ([spend("p", 0, 4294967294)], False),
        ([spend("p", 0, 4294967295)], False),
        ([spend("p", 0, None)], False),
        ([], False),
        ([spend("p", 0), spend("q", 1, 0)], True),
        ([coinbase(4294967293)], True),
    ],
)
def test_rbf(spark, vin, expected):
    df = frame(spark, [tx("t", vin, outs(1))])
    assert df.select(H.is_rbf("vin").alias("r")).collect()[0].r is expected


def test_coinbase_and_script_types(spark):
    vout = [
        (None, 0, ("pubkeyhash", "x")),
        (None, 1, (None, None)),
        (None, 2, ("pubkeyhash", "y")),
        (None, 3, ("nulldata", None)),
    ]
    df = frame(spark, [tx("t", [coinbase()], vout), tx("u", [], [])])
    got = {r.txid: (r.cb, r.st) for r in df.select("txid", H.is_coinbase("vin").alias("cb"),
                                                       H.script_types("vout").alias("st")).collect()}
    assert got["t"] == (True, {"pubkeyhash": 2, "unknown": 1, "nulldata": 1})
    assert got["u"] == (False, {})


def test_registered_heuristic_adds_a_column(spark):
    df = frame(spark, [tx("t", [spend("p", 0)], outs(2_000_000, 5_000_000)),
                       tx("u", [spend("p", 1)], outs(2_000_000, 5)),
                       tx("v", [spend("p", 2)], outs(None))])
    H.register_heuristic("round_outputs", H.round_outputs)
    try:
        got = {r.txid: r for r in heuristics_view(df, extra=H.registered_heuristics()).collect()}
    finally:
        H.unregister_heuristic("round_outputs")
    assert got["t"].round_outputs is True
    assert got["u"].round_outputs is False
    assert got["v"].round_outputs is False
    base = {r.txid: r for r in heuristics_view(df).collect()}
    for k in got:
        assert got[k].coinjoin_score == base[k].coinjoin_score
        assert got[k].likely_change_index == base[k].likely_change_index


def test_builtin_names_cannot_be_replaced():
    with pytest.raises(ValueError):
        H.register_heuristic("is_rbf", H.round_outputs)


def test_nested_matches_flat_form(spark, sf001):
    """Nested array expressions equal a flat group-by formulation over exploded outputs."""
    from utxolake.sources.blocks import explode_outputs, ledger

    led = ledger(spark.read.parquet(f"{sf001}/chain_txs.parquet"))
    nested = heuristics_view(led).select("txid", "coinjoin_score", "equal_output")
    o = explode_outputs(led).filter(F.col("value_sat").isNotNull())
    per_value = o.groupBy("txid", "value_sat").count()
    flat = per_value.groupBy("txid").agg(
        (F.max("count") / F.sum("count")).alias("s"), (F.max("count") >= 2).alias("e")
    )
    joined = nested.join(flat, "txid", "left").select(
        "txid", "coinjoin_score", "equal_output",
        F.coalesce("s", F.lit(0.0)).alias("s"), F.coalesce("e", F.lit(False)).alias("e"),
    )
    bad = joined.filter((F.abs(F.col("coinjoin_score") - F.col("s")) > 1e-12) | (F.col("equal_output") != F.col("e")))
    assert bad.count() == 0
