"""Small hand-built ledger rows for unit tests (all values made up for the tests)."""

from decimal import Decimal

from pyspark.sql import types as T

from utxolake.sources.blocks import INPUT, OUTPUT

CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("block_time", T.LongType()),
        T.StructField("tx_pos", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("vsize", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("vin", T.ArrayType(INPUT)),
        T.StructField("vout", T.ArrayType(OUTPUT)),
    ]
)


def sat(v):
    return None if v is None else Decimal(v) / Decimal(100_000_000)


def out(value_sat, n=0, stype="pubkeyhash", address="a1"):
    return (None if value_sat is None else sat(value_sat).quantize(Decimal("0.00000001")), n, (stype, address))


def outs(*values):
    return [out(v, i, "pubkeyhash", f"addr{i}") for i, v in enumerate(values)]


def spend(txid, vout, sequence=4294967295):
    return (None, txid, vout, sequence)


def coinbase(sequence=4294967295):
    return ("03abcdef", None, None, sequence)


def tx(txid, vin, vout, height=800000, pos=0, size=200, vsize=150, weight=600, time=1719533378, block="b1"):
    return (txid, block, height, time, pos, size, vsize, weight, vin, vout)


def frame(spark, rows):
    return spark.createDataFrame(rows, CHAIN_SCHEMA)
