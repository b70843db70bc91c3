"""Tracing of single satoshi and wallet ranks against plain calculations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import coinbase, frame, outs, spend, tx
from utxolake.operators.graph import coinbase_seeds
from utxolake.operators.tracing import taint_fifo
from utxolake.plans.transactions import ledger_from
from utxolake.sinks.tables import stored_by


def plain_fifo(rows):
    """Replays the ledger with one entry (seed or None, length) per stretch of each output."""
    sat = lambda o: max(0, int(round(o.value * 100_000_000))) if o.value is not None else 0
    outputs, fees = {}, {}
    for t in sorted(rows, key=lambda r: (r.height, r.tx_pos, r.txid)):
        mined = any(i.coinbase is not None for i in t.vin)
        seed = t.txid if mined and t.txid[-1].lower() in "02468ace" else None
        queue = []
        for i in [] if mined else t.vin:
            queue += outputs.pop((i.txid, i.vout), [])
        for pos, o in enumerate(t.vout):
            room, own = sat(o), []
            while not seed and room and queue:
                owner, n = queue.pop(0)
                own.append((owner, min(n, room)))
                if n > room:
                    queue.insert(0, (owner, n - room))
                room -= own[-1][1]
            outputs[t.txid, pos] = own + [(seed, room)]
        for owner, n in queue:
            fees[owner] = fees.get(owner, 0) + n
    held = {(seed, "fee", -1): n for seed, n in fees.items() if seed and n}
    for (txid, pos), own in outputs.items():
        for seed, n in own:
            if seed and n:
                held[seed, txid, pos] = held.get((seed, txid, pos), 0) + n
    return held


def traced(txs):
    return {(r.seed_txid, r.txid, r.pos): r.value_sat for r in taint_fifo(txs, coinbase_seeds(txs)).collect()}


def test_made_up_ledger_with_splits_merges_and_double_spends(spark):
    rng, rows, made = random.Random(2), [], []
    for n in range(120):
        txid = f"{n:03d}{rng.choice('01')}"
        if n < 8 or rng.random() < 0.05:
            vin = [coinbase()]
        else:
            vin = [spend(*rng.choice(made[-40:])) for _ in range(rng.randrange(1, 4))] + rng.choice([[], [spend("unknown", 0)], [spend(None, None)]])
        vout = outs(*[rng.choice([None, 0, 1, 7, 30, 100]) for _ in range(rng.randrange(0, 5))])
        rows.append(tx(txid, vin, vout, height=n // 5, pos=n % 5))
        made += [(txid, pos) for pos in range(len(vout))]
    txs = frame(spark, rows)
    assert traced(txs) == plain_fifo(txs.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_ledger(spark, data_root, name):
    txs = ledger_from(spark, f"{data_root}/{name}")
    assert traced(txs) == plain_fifo(txs.collect())


def test_joins_on_its_keys_leave_a_stored_table_in_place(spark, tmp_path):
    table = stored_by(spark.range(1000).withColumn("n", F.col("id") * 2), str(tmp_path / "table"), "id")
    joined = spark.range(0, 2000, 5).hint("merge").join(table, "id")
    assert joined.count() == 200
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
