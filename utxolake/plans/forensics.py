"""Forensics jobs over a folder: spend edges, taint tracing, address clusters, address reuse.

Address reuse counts, per receiving address, the transactions paying to it,
its outputs, the satoshi received and the first and last height.  Reusing an
address links payments to one owner, and the most reused addresses are
usually services.  A hot address (a third of all outputs) is one group key:
the outputs are first reduced per (address, txid) and then per address, both
with map-side partial aggregation, so the task that finishes that address
receives one partial row per map task, not its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import heuristic_columns
from utxolake.operators.graph import (
    address_clusters,
    coinbase_seeds,
    input_addresses,
    peel_chains,
    spend_edges,
    taint_haircut,
    taint_hops,
)
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.operators.layering import layering
from utxolake.operators.merges import add_blocks, stored_merges
from utxolake.operators.ranking import page_rank
from utxolake.operators.tracing import taint_fifo
from utxolake.plans.transactions import ledger_from
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.blocks import explode_inputs, explode_outputs

TAINT_HOPS = 3


def spend_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    return spend_edges(ledger_from(spark, folder))


def taint_hops_job(spark: SparkSession, folder: str, k: int = TAINT_HOPS) -> DataFrame:
    txs = ledger_from(spark, folder)
    return taint_hops(spend_edges(txs), coinbase_seeds(txs), k)


def taint_haircut_job(spark: SparkSession, folder: str, k: int = TAINT_HOPS) -> DataFrame:
    txs = ledger_from(spark, folder)
    edges = spend_edges(txs).checkpoint()
    hops = taint_hops(edges, coinbase_seeds(txs), k)
    return taint_haircut(txs, edges, hops)


def paying_addresses(txs: DataFrame) -> DataFrame:
    """(txid, address): input addresses of the ledger's transactions, mixing ones left out."""
    cols = heuristic_columns()
    heur = txs.select("txid", cols["equal_output"].alias("equal_output"), cols["coinjoin_score"].alias("coinjoin_score"))
    return input_addresses(heur, spend_edges(txs))


def addr_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    payers = stored(paying_addresses(ledger_from(spark, folder)), f"{run_dir(spark, 'addr-clusters')}/payers")
    return address_clusters(payers)


def wallet_merges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which block revealed that known wallets belong together."""
    base = run_dir(spark, "wallets")
    add_blocks(ledger_from(spark, folder), base)
    return stored_merges(spark, base)


def wallet_flows(txs: DataFrame) -> DataFrame:
    """(from_wallet, to_wallet, transactions, value_sat, first_height, last_height) between different wallets.

    A wallet is an address cluster, or an address that never paid.  Payments
    are summed up per transaction and receiving wallet first, so two wallets
    that trade a lot meet in partial sums.
    """
    base = run_dir(txs.sparkSession, "wallet-flows")
    payers = stored(paying_addresses(txs), f"{base}/payers")
    wallets = stored(address_clusters(payers).select("address", F.col("cluster").alias("wallet")), f"{base}/wallets")
    one_payer = payers.groupBy("txid").agg(F.min("address").alias("address"))  # all of them are in one wallet
    paid_from = one_payer.join(wallets, "address").select("txid", F.col("wallet").alias("from_wallet"))
    outputs = explode_outputs(txs).filter(F.col("address").isNotNull())
    return (
        outputs.join(paid_from, "txid")
        .join(wallets, "address", "left")
        .withColumn("to_wallet", F.coalesce("wallet", "address"))
        .filter(F.col("from_wallet") != F.col("to_wallet"))
        .groupBy("from_wallet", "to_wallet", "txid")
        .agg(F.sum(F.coalesce("value_sat", F.lit(0))).alias("sat"), F.first("block_height").alias("height"))
        .groupBy("from_wallet", "to_wallet")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("sat").cast("bigint").alias("value_sat"),
            F.min("height").cast("int").alias("first_height"),
            F.max("height").cast("int").alias("last_height"),
        )
    )


def wallet_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return wallet_flows(ledger_from(spark, folder))


def layering_job(spark: SparkSession, folder: str) -> DataFrame:
    return layering(ledger_from(spark, folder))


def wallet_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets ranked by the payments that lead to them; services and hubs come out on top."""
    return page_rank(wallet_flows(ledger_from(spark, folder)))


def taint_fifo_job(spark: SparkSession, folder: str) -> DataFrame:
    txs = ledger_from(spark, folder)
    return taint_fifo(txs, coinbase_seeds(txs))


def address_balances(ledger_rows: DataFrame) -> DataFrame:
    """(address, unspent_outputs, balance_sat, oldest_height): what each address holds at the end of the ledger.

    An output is unspent when no input of the ledger names it.  Null values
    count as 0.  Outputs are matched one by one, and a hot address only meets
    in the sums that each task has made of its share.
    """
    spent = explode_inputs(ledger_rows).select(F.col("prev_txid").alias("txid"), F.col("prev_vout").alias("pos"))
    unspent = explode_outputs(ledger_rows).filter(F.col("address").isNotNull()).join(spent, ["txid", "pos"], "left_anti")
    return unspent.groupBy("address").agg(
        F.count(F.lit(1)).alias("unspent_outputs"),
        F.coalesce(F.sum("value_sat"), F.lit(0)).cast("bigint").alias("balance_sat"),
        F.min("block_height").cast("int").alias("oldest_height"),
    )


def address_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_balances(ledger_from(spark, folder))


def peel_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return peel_chains(ledger_from(spark, folder))


def address_reuse(ledger_rows: DataFrame) -> DataFrame:
    """(address, receiving_txs, outputs, received_sat, first_height, last_height, reused)."""
    outs = explode_outputs(ledger_rows).filter(F.col("address").isNotNull())
    per_tx = outs.groupBy("address", "txid").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.sum("value_sat").alias("received_sat"),
        F.min("block_height").alias("first_height"),
        F.max("block_height").alias("last_height"),
    )
    return per_tx.groupBy("address").agg(
        F.count(F.lit(1)).alias("receiving_txs"),
        F.sum("outputs").alias("outputs"),
        F.sum("received_sat").alias("received_sat"),
        F.min("first_height").alias("first_height"),
        F.max("last_height").alias("last_height"),
    ).withColumn("reused", F.col("receiving_txs") > 1)


def address_reuse_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_reuse(ledger_from(spark, folder))


# -- DuckDB statements --------------------------------------------------------

SPEND_EDGES_SQL = INGESTED_CTES_SQL + """
SELECT i.prev_txid AS from_txid, CAST(i.prev_vout AS INTEGER) AS pos, o.sat AS value_sat, o.address,
       i.txid AS to_txid, i.block_height AS to_height
FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout
"""

TAINT_HOPS_SQL = INGESTED_CTES_SQL + """
, edges AS (SELECT DISTINCT i.prev_txid AS from_txid, i.txid AS to_txid
            FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout),
seeds AS (SELECT txid FROM txs WHERE is_coinbase AND lower(right(txid, 1)) IN ('0','2','4','6','8','a','c','e')),
reach AS (
  WITH RECURSIVE r(txid, hop) AS (
    SELECT txid, 0 FROM seeds
    UNION
    SELECT e.to_txid, r.hop + 1 FROM r JOIN edges e ON e.from_txid = r.txid WHERE r.hop < 3)
  SELECT txid, min(hop) AS hop FROM r GROUP BY txid)
SELECT txid, CAST(hop AS INTEGER) AS hop FROM reach
"""

ADDRESS_REUSE_SQL = INGESTED_CTES_SQL + """
SELECT address, count(DISTINCT txid) AS receiving_txs, count(*) AS outputs, sum(sat) AS received_sat,
       min(block_height) AS first_height, max(block_height) AS last_height,
       count(DISTINCT txid) > 1 AS reused
FROM outs WHERE address IS NOT NULL GROUP BY address
"""

ADDRESS_BALANCES_SQL = INGESTED_CTES_SQL + """
SELECT address, count(*) AS unspent_outputs, CAST(sum(coalesce(sat, 0)) AS BIGINT) AS balance_sat,
       min(block_height) AS oldest_height
FROM outs o
WHERE address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ins i WHERE i.prev_txid = o.txid AND i.prev_vout = o.pos)
GROUP BY address
"""

PEEL_CHAINS_SQL = INGESTED_CTES_SQL.replace("WITH ledger", "WITH RECURSIVE ledger", 1) + """
, splits AS (
  SELECT txid, min(sat) AS peeled, arg_max(pos, sat) AS rest_pos
  FROM outs GROUP BY txid HAVING count(*) = 2 AND count(DISTINCT sat) = 2),
nodes AS (
  SELECT s.*, l.height, l.tx_pos, len(l.vin) AS n_in, l.vin[1].txid AS prev_txid, l.vin[1].vout AS prev_vout
  FROM splits s JOIN ledger l USING (txid)),
links AS (
  SELECT a.txid AS a, b.txid AS b FROM nodes a JOIN nodes b
  ON b.n_in = 1 AND b.prev_txid = a.txid AND b.prev_vout = a.rest_pos AND (b.height, b.tx_pos) > (a.height, a.tx_pos)),
chain AS (
  SELECT DISTINCT a AS start_txid, a AS txid FROM links WHERE a NOT IN (SELECT b FROM links)
  UNION ALL
  SELECT c.start_txid, l.b FROM chain c JOIN links l ON l.a = c.txid)
SELECT start_txid, count(*) AS length, CAST(sum(peeled) AS BIGINT) AS peeled_sat,
       min(CASE WHEN txid = start_txid THEN height END) AS start_height, max(height) AS end_height
FROM chain JOIN nodes USING (txid) GROUP BY start_txid
"""

LAYERING_SQL = INGESTED_CTES_SQL + """
, edges AS (
  SELECT DISTINCT o.txid AS a, o.pos, i.txid AS b, coalesce(o.sat, 0) AS sat
  FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout WHERE o.txid <> i.txid),
links AS (SELECT DISTINCT a, b FROM edges),
ways AS (
  SELECT x.a AS s, y.b AS t, [x.b] AS between FROM links x JOIN links y ON y.a = x.b WHERE x.a <> y.b
  UNION ALL
  SELECT x.a, z.b, [x.b, y.b] FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b
  WHERE x.a <> y.b AND x.a <> z.b AND x.b <> z.b),
pairs AS (
  SELECT s, t, count(*) AS ways, list(between) AS all_ways, list(DISTINCT between[-1]) AS ends FROM ways GROUP BY s, t HAVING count(*) > 1)
SELECT s AS source_txid, t AS target_txid, ways,
       (SELECT CAST(sum(sat) AS BIGINT) FROM edges e WHERE e.b = t AND list_contains(ends, e.a)) AS value_sat,
       ls.height AS source_height, lt.height AS target_height
FROM pairs JOIN ledger ls ON ls.txid = s JOIN ledger lt ON lt.txid = t
WHERE len(list_filter(all_ways[1], lambda n: len(list_filter(all_ways, lambda w: list_contains(w, n))) = ways)) = 0
"""
