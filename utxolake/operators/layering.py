"""Layering: money that leaves one transaction on separate ways and meets again in a later one.

A way has one or two transactions between its ends.  Ways through one common
transaction don't count as separate, so the ends need at least two children or
two parents, which rules most transactions out before any way is followed.
Ways are summed up per pair of ends and transaction between them as they are
found; they are never gathered in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.operators.graph import spend_edges
from utxolake.session import run_dir
from utxolake.sinks.tables import stored


def layering(txs: DataFrame) -> DataFrame:
    """(source_txid, target_txid, ways, value_sat, source_height, target_height) per pair with separate ways."""
    path = run_dir(txs.sparkSession, "layering")
    # ways are many; with a number for each transaction they are short
    numbered = stored(txs.select("txid", F.col("height").cast("int").alias("height"), F.monotonically_increasing_id().alias("id")), f"{path}/numbered")
    spent = (
        spend_edges(txs).select("from_txid", "to_txid", "pos", "value_sat").filter("from_txid != to_txid")
        .join(numbered.select(F.col("txid").alias("from_txid"), F.col("id").alias("from_id")), "from_txid")
        .join(numbered.select(F.col("txid").alias("to_txid"), F.col("id").alias("to_id")), "to_txid")
        .select("from_id", "to_id", "pos", "value_sat").distinct()
    )
    links = stored(spent.groupBy("from_id", "to_id").agg(F.sum(F.coalesce("value_sat", F.lit(0))).alias("value_sat")), f"{path}/links")
    splits = links.groupBy(F.col("from_id").alias("s")).count().filter("count > 1").select("s")
    merges = links.groupBy(F.col("to_id").alias("t")).count().filter("count > 1").select("t")

    first = links.select(F.col("from_id").alias("s"), F.col("to_id").alias("a")).join(splits, "s", "left_semi")
    middle = links.select(F.col("from_id").alias("a"), F.col("to_id").alias("b"))
    last = links.select(F.col("from_id").alias("b"), F.col("to_id").alias("t")).join(merges, "t", "left_semi")
    short = first.join(last.withColumnRenamed("b", "a"), "a").filter("s != t").select("s", "t", F.array("a").alias("between"), F.col("a").alias("last"))
    long = first.join(middle, "a").filter("s != b").join(last, "b").filter("t != s AND t != a")
    ways = short.unionByName(long.select("s", "t", F.array("a", "b").alias("between"), F.col("b").alias("last")))

    nodes = ways.select("s", "t", "last", F.explode("between").alias("node")).groupBy("s", "t", "node").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("node") == F.col("last")).alias("ends")
    )
    values = links.select(F.col("from_id").alias("node"), F.col("to_id").alias("t"), "value_sat")
    pairs = nodes.join(values, ["node", "t"], "left").groupBy("s", "t").agg(
        F.sum("ends").alias("ways"), F.max("n").alias("most"), F.sum(F.when(F.col("ends") > 0, F.col("value_sat"))).alias("value_sat")
    ).filter("ways > 1 AND most < ways")
    return (
        pairs.join(numbered.select(F.col("id").alias("s"), F.col("txid").alias("source_txid"), F.col("height").alias("source_height")), "s")
        .join(numbered.select(F.col("id").alias("t"), F.col("txid").alias("target_txid"), F.col("height").alias("target_height")), "t")
        .select("source_txid", "target_txid", "ways", F.col("value_sat").cast("bigint"), "source_height", "target_height")
    )
