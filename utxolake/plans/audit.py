"""Checks on the loaded blocks before they are analysed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import is_coinbase
from utxolake.operators.fees import input_totals, output_total_sat
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.sources.blocks import ledger
from utxolake.sources.tables import BLOCK_HEADERS, CHAIN_TXS, read_table


def linked_headers(headers: DataFrame) -> DataFrame:
    """(block_hash, height, n_tx, linked) per header; ``linked`` is null if no header is one below."""
    headers = headers.select("block_hash", "height", "prev_hash", "n_tx").dropDuplicates(["block_hash"])
    below = headers.select((F.col("height") + 1).alias("height")).distinct().withColumn("below", F.lit(True))
    before = headers.select(F.col("block_hash").alias("prev_hash"), (F.col("height") + 1).alias("height"), F.lit(True).alias("found"))
    joined = headers.join(below, "height", "left").join(before, ["prev_hash", "height"], "left")
    return joined.select("block_hash", "height", "n_tx", F.when(F.col("below"), F.col("found").isNotNull()).alias("linked"))


def overspending(txs: DataFrame) -> DataFrame:
    """(txid) of transactions that pay out more than their inputs bring, where all of these are known."""
    known = txs.select("txid", is_coinbase("vin").alias("coinbase"), output_total_sat("vout").alias("out_sat")).join(input_totals(txs), "txid", "left")
    missing = F.coalesce("unresolved", F.lit(0)) > 0
    return known.filter(~F.col("coinbase") & ~missing & (F.coalesce("in_sat", F.lit(0)) < F.col("out_sat"))).select("txid")


def double_spending(txs: DataFrame) -> DataFrame:
    """(txid) of transactions with an input that stands in another transaction too.

    An outpoint knows its smallest and largest spender, so one that many
    transactions name is never gathered in one task.
    """
    inputs = txs.select("txid", F.explode("vin").alias("i")).select("txid", F.col("i.txid").alias("parent"), F.col("i.vout").alias("pos"))
    inputs = inputs.filter("parent IS NOT NULL AND pos IS NOT NULL")
    shared = inputs.groupBy("parent", "pos").agg(F.min("txid").alias("one"), F.max("txid").alias("other")).filter("one != other")
    return inputs.join(shared, ["parent", "pos"], "left_semi").select("txid").distinct()


def audit_blocks(headers: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """(block_hash, height, delivered, missing, linked, overspent, double_spent) per block in either table."""
    delivered = chain_txs.groupBy("block_hash", "tx_pos").agg(F.min("height").alias("height")).groupBy("block_hash").agg(
        F.count("tx_pos").alias("delivered"), F.min("height").alias("tx_height")
    )
    txs = ledger(chain_txs)
    marked = overspending(txs).withColumn("kind", F.lit(1)).unionByName(double_spending(txs).withColumn("kind", F.lit(2)))
    faults = txs.select("txid", "block_hash").join(marked, "txid").groupBy("block_hash").agg(
        F.count_if(F.col("kind") == 1).alias("overspent"), F.count_if(F.col("kind") == 2).alias("double_spent")
    )
    blocks = linked_headers(headers).join(delivered, "block_hash", "full").join(faults, "block_hash", "left")
    count = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("delivered", "overspent", "double_spent")}
    return blocks.select(
        "block_hash", F.coalesce("height", "tx_height").alias("height"), count["delivered"],
        (F.col("n_tx") - F.coalesce("delivered", F.lit(0))).alias("missing"), "linked", count["overspent"], count["double_spent"],
    )


def audit_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_blocks(read_table(spark, folder, BLOCK_HEADERS), read_table(spark, folder, CHAIN_TXS))


AUDIT_BLOCKS_SQL = INGESTED_CTES_SQL + """
, headers AS (SELECT DISTINCT block_hash, height, prev_hash, n_tx FROM block_headers),
delivered AS (SELECT block_hash, min(height) AS height, count(DISTINCT tx_pos) AS delivered FROM chain_txs GROUP BY 1),
over AS (
  SELECT l.block_hash, count(*) AS n FROM ledger l
  LEFT JOIN in_agg a ON a.txid = l.txid LEFT JOIN out_agg o ON o.txid = l.txid
  WHERE NOT coalesce(a.has_cb, false) AND coalesce(a.missing, 0) = 0 AND coalesce(a.in_sat, 0) < coalesce(o.out_sat, 0)
  GROUP BY 1),
twice AS (
  SELECT prev_txid, prev_vout FROM ins WHERE prev_txid IS NOT NULL AND prev_vout IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT txid) > 1),
doubles AS (
  SELECT l.block_hash, count(DISTINCT l.txid) AS n FROM ledger l JOIN ins i ON i.txid = l.txid
  JOIN twice t ON t.prev_txid = i.prev_txid AND t.prev_vout = i.prev_vout GROUP BY 1)
SELECT block_hash, coalesce(h.height, d.height) AS height, coalesce(d.delivered, 0) AS delivered,
       h.n_tx - coalesce(d.delivered, 0) AS missing,
       CASE WHEN h.height - 1 IN (SELECT height FROM headers)
            THEN EXISTS (SELECT 1 FROM headers p WHERE p.height = h.height - 1 AND p.block_hash = h.prev_hash) END AS linked,
       coalesce(o.n, 0) AS overspent, coalesce(x.n, 0) AS double_spent
FROM headers h FULL JOIN delivered d USING (block_hash) LEFT JOIN over o USING (block_hash) LEFT JOIN doubles x USING (block_hash)
"""
