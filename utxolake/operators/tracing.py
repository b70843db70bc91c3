"""First-in-first-out tracing of single satoshi.

The satoshi that a transaction spends, joined end to end in the order of its
inputs, fill its outputs in their order; what is left over is its fee.  Traced
money is kept as stretches: a seed, an output, and which of the output's
satoshi come from the seed.  Each hop moves all stretches whose output is spent
to where they lie among the spending transaction's inputs, and cuts them at the
borders of its outputs.  Stretches in unspent outputs and in fees stay.

An output is spent by the first input in a later transaction that names it; any
other input that names it, or one whose output is unknown, brings nothing.  A
hop shuffles moving stretches only: both tables it joins them with are stored
once, in buckets of the keys they are joined on.  A stretch has one way to go, so no satoshi is lost or counted twice.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.functions.heuristics import is_coinbase
from utxolake.functions.money import to_sat
from utxolake.session import run_dir
from utxolake.sinks.tables import stored, stored_by

#: Stands for the output of satoshi that were paid as fees.
FEE, FEE_POS = "fee", -1


def _output_ranges(txs: DataFrame) -> DataFrame:
    """(txid, outputs): start and end of each output among the satoshi of its transaction."""
    values = F.transform("vout", lambda o: F.greatest(F.coalesce(to_sat(o["value"]), F.lit(0)), F.lit(0)).cast("bigint"))
    sums = F.aggregate(
        values, F.array(F.lit(0).cast("bigint")), lambda ends, value: F.concat(ends, F.array(F.element_at(ends, -1) + value))
    )
    outputs = F.transform(
        values, lambda value, i: F.struct(i.cast("int").alias("pos"), F.get("sums", i).alias("start"), F.get("sums", i + 1).alias("end"))
    )
    return txs.withColumn("sums", sums).select("txid", outputs.alias("outputs"))


def _moves(txs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(txid, pos, to_txid, shift): where a spent output's satoshi lie among those of the transaction that spends it."""
    order = F.struct("height", "tx_pos", "txid")
    inputs = txs.filter(~is_coinbase("vin")).select(order.alias("at"), F.posexplode("vin").alias("i", "input")).select(
        "at", "i", F.col("input.txid").alias("txid"), F.col("input.vout").alias("pos")
    )
    outputs = txs.select(order.alias("created"), "txid").join(ranges, "txid").select("created", "txid", F.explode("outputs").alias("o")).select(
        "created", "txid", F.col("o.pos").alias("pos"), (F.col("o.end") - F.col("o.start")).alias("value")
    )
    spent = inputs.join(outputs, ["txid", "pos"]).filter("at > created").groupBy("txid", "pos").agg(
        F.min(F.struct("at", "i")).alias("by"), F.first("value").alias("value")
    )
    earlier = Window.partitionBy("to_txid").orderBy("by.i").rowsBetween(Window.unboundedPreceding, -1)  # a transaction's inputs are one stored row
    return spent.withColumn("to_txid", F.col("by.at.txid")).select(
        "txid", "pos", "to_txid", F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("shift")
    )


def taint_fifo(txs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed_txid, txid, pos, value_sat): where the satoshi of the seeds' outputs are at the end of the ledger."""
    path = run_dir(txs.sparkSession, "taint-fifo")
    ranges = stored_by(_output_ranges(txs), f"{path}/outputs", "txid")
    moves = stored_by(_moves(txs, ranges), f"{path}/moves", "txid", "pos")
    held = ranges.join(seeds.select("txid"), "txid", "left_semi").select("txid", F.explode("outputs").alias("o")).select(
        F.col("txid").alias("seed_txid"), "txid", F.col("o.pos").alias("pos"), F.lit(0).cast("bigint").alias("start"),
        (F.col("o.end") - F.col("o.start")).alias("end"),
    )
    settled = []
    for i in itertools.count(1):
        placed = stored(held.filter("end > start").join(moves, ["txid", "pos"], "left"), f"{path}/hop-{i}")
        settled.append(placed.filter("to_txid IS NULL").groupBy("seed_txid", "txid", "pos").agg(F.sum(F.col("end") - F.col("start")).alias("value_sat")))
        moving = placed.filter("to_txid IS NOT NULL").select(
            "seed_txid", F.col("to_txid").alias("txid"), (F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end")
        )
        if moving.isEmpty():
            break
        total = F.coalesce(F.try_element_at("outputs", F.lit(-1))["end"], F.lit(0))
        rest = F.struct(F.lit(FEE_POS).alias("pos"), total.alias("start"), F.lit((1 << 63) - 1).alias("end"))
        met = F.filter(
            F.concat("outputs", F.array(rest)), lambda o: (o["start"] < F.col("end")) & (o["end"] > F.col("start")) & (o["end"] > o["start"])
        )
        held = moving.join(ranges, "txid").select(
            "seed_txid", "txid", "start", "end", F.explode(met).alias("o")
        ).select(
            "seed_txid", F.when(F.col("o.pos") == FEE_POS, FEE).otherwise(F.col("txid")).alias("txid"), F.col("o.pos").alias("pos"),
            (F.greatest("start", "o.start") - F.col("o.start")).alias("start"), (F.least("end", "o.end") - F.col("o.start")).alias("end"),
        )
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.groupBy("seed_txid", "txid", "pos").agg(F.sum("value_sat").cast("bigint").alias("value_sat"))
