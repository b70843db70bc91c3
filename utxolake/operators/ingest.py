"""Batch ingest: ledger rows -> transaction table + heuristics table.

One row per txid (first delivery wins) with defaulted sizes, input and output
counts, fee and fee rate, script-type histogram and the privacy heuristics.
The two stored tables are projections of that one row:

* transactions: txid, block_height, ts, size, vsize, weight, fee, feerate,
  inputs_count, outputs_count, script_types
* heuristics: txid, is_rbf, coinjoin_score, equal_output,
  likely_change_index, notes

Writing is append-if-absent keyed by txid (see :mod:`utxolake.sinks.tables`),
so rerunning over the same or a larger input never rewrites stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import all_heuristic_columns, is_coinbase, registered_heuristics, script_types
from utxolake.operators.fees import (
    defaulted_sizes,
    fee_from,
    feerate_from,
    input_totals,
    output_sats,
    output_total_sat,
    resolved_totals,
    spent_outpoints,
)
from utxolake.sources.blocks import first_delivery
from utxolake.sources.tables import CHAIN_TXS, read_table

TRANSACTION_COLUMNS = [
    "txid", "block_height", "ts", "size", "vsize", "weight", "fee", "feerate",
    "inputs_count", "outputs_count", "script_types",
]
HEURISTIC_COLUMNS = [
    "txid", "is_rbf", "coinjoin_score", "equal_output", "likely_change_index", "notes",
]
INGESTED_COLUMNS = TRANSACTION_COLUMNS + HEURISTIC_COLUMNS[1:]


def ingest_transactions(
    ledger_rows: DataFrame,
    parents: DataFrame | None = None,
    extra_heuristics=None,
    parent_vals: DataFrame | None = None,
) -> DataFrame:
    """Compute the stored columns for each ledger row.

    ``parents`` are the transactions whose outputs inputs may spend (defaults
    to ``ledger_rows`` itself, which covers parents in the same block).
    Registered heuristics, or ``extra_heuristics`` instead, become extra columns.
    ``parent_vals`` are stored (p_txid, p_sats) rows used instead of
    ``parents`` (the incremental ingest keeps them as a table).
    """
    return with_input_totals(
        measured(ledger_rows, extra_heuristics), input_totals(ledger_rows, parents, parent_vals), extra_heuristics
    )


def measured(rows: DataFrame, extra_heuristics=None) -> DataFrame:
    """All that a transaction's own row tells, without its arrays; ``own`` is what its fee needs."""
    sizes = defaulted_sizes(rows)
    heur = all_heuristic_columns("vin", "vout", extra=extra_heuristics)
    return rows.select(
        "txid", "height", "tx_pos",
        F.timestamp_seconds("block_time").alias("ts"),
        sizes["size"].alias("size"),
        sizes["vsize"].alias("vsize"),
        sizes["weight"].alias("weight"),
        F.size("vin").cast("int").alias("inputs_count"),
        F.size("vout").cast("int").alias("outputs_count"),
        script_types("vout").alias("script_types"),
        F.struct(is_coinbase("vin").alias("coinbase"), output_total_sat("vout").alias("out_sat")).alias("own"),
        *[c.alias(name) for name, c in heur.items()],
    )


def with_input_totals(txs: DataFrame, totals: DataFrame, extra_heuristics=None) -> DataFrame:
    """The stored columns of :func:`measured` rows, their fee worked out from what their inputs bring."""
    fee = fee_from(F.col("own.coinbase"), F.col("unresolved"), F.col("in_sat"), F.col("own.out_sat"))
    rated = txs.join(totals, "txid", "left").withColumn("fee", fee)
    return rated.withColumn("feerate", feerate_from(F.col("fee"), F.col("vsize"))).select(
        "txid", F.col("height").alias("block_height"), "ts", "size", "vsize", "weight", "fee", "feerate",
        "inputs_count", "outputs_count", "script_types", *all_heuristic_columns(extra=extra_heuristics), F.lit("").alias("notes"),
    )


def transaction_table(ingested: DataFrame) -> DataFrame:
    return ingested.select(*TRANSACTION_COLUMNS)


def heuristics_table(ingested: DataFrame) -> DataFrame:
    return ingested.select(*HEURISTIC_COLUMNS, *(name for name in registered_heuristics() if name in ingested.columns))


def ingest_chain(chain_txs: DataFrame) -> DataFrame:
    """chain_txs rows -> one ingested row per txid.

    Inputs and outputs are read where they are stored.  Only measures, spent
    outpoints and output values are shuffled and sorted to find the first
    delivery of each txid, not scripts and addresses.
    """
    place = ["txid", "height", "tx_pos"]
    spenders = first_delivery(chain_txs.select(*place, spent_outpoints("vin").alias("spent")))
    parents = first_delivery(chain_txs.select(*place, output_sats("vout").alias("p_sats")))
    totals = resolved_totals(spenders, parents.select(F.col("txid").alias("p_txid"), "p_sats"))
    return with_input_totals(first_delivery(measured(chain_txs)), totals)


def ingested_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested transactions of the ``chain_txs`` table stored in ``folder``."""
    return ingest_chain(read_table(spark, folder, CHAIN_TXS))


# DuckDB statement of the ingest over a ``chain_txs`` view, written flat
# (exploded inputs and outputs, window ranks) rather than with nested arrays,
# so it checks the Spark plan by an independent route.  It ends with the CTE
# ``txs`` (one row per txid, all ingested columns); queries over the ingested
# table append their own SELECT.
INGESTED_CTES_SQL = """
WITH ledger AS (
  SELECT * FROM chain_txs WHERE txid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, tx_pos) = 1),
outs AS (
  SELECT l.txid, l.height AS block_height, u.pos - 1 AS pos, u.o.n AS n,
         CAST(CAST(u.o.value AS DECIMAL(38,8)) * 100000000 AS BIGINT) AS sat,
         u.o.scriptPubKey.type AS script_type, u.o.scriptPubKey.address AS address
  FROM ledger l, LATERAL (SELECT unnest(l.vout) AS o, generate_subscripts(l.vout, 1) AS pos) u),
ins AS (
  SELECT l.txid, l.height AS block_height, u.i - 1 AS i, u.inp.txid AS prev_txid,
         u.inp.vout AS prev_vout, u.inp.sequence AS sequence, u.inp.coinbase AS coinbase
  FROM ledger l, LATERAL (SELECT unnest(l.vin) AS inp, generate_subscripts(l.vin, 1) AS i) u),
in_agg AS (
  SELECT i.txid, bool_or(i.coinbase IS NOT NULL) AS has_cb,
         count(*) FILTER (WHERE p.txid IS NULL) AS missing,
         sum(coalesce(p.sat, 0)) AS in_sat,
         bool_or(coalesce(i.sequence, 4294967295) < 4294967294) AS rbf
  FROM ins i LEFT JOIN outs p ON p.txid = i.prev_txid AND p.pos = i.prev_vout
  GROUP BY i.txid),
out_agg AS (SELECT txid, sum(coalesce(sat, 0)) AS out_sat FROM outs GROUP BY txid),
valued AS (
  SELECT txid, n, sat, row_number() OVER (PARTITION BY txid ORDER BY pos) - 1 AS vpos
  FROM outs WHERE sat IS NOT NULL),
ranked AS (
  SELECT txid, n, sat, vpos,
         row_number() OVER (PARTITION BY txid ORDER BY sat DESC, vpos) AS rnk,
         count(*) OVER (PARTITION BY txid, sat) AS same,
         count(*) OVER (PARTITION BY txid) AS k
  FROM valued),
second AS (SELECT txid, sat AS w FROM ranked WHERE rnk = 2),
heur AS (
  SELECT r.txid, max(r.same) AS top, max(r.k) AS k,
         bool_or(r.rnk >= 3 AND r.sat = s.w) AS w_again,
         min(CASE WHEN r.sat = s.w THEN r.vpos END) AS w_pos,
         min_by(r.n, r.vpos) FILTER (WHERE r.sat = s.w) AS w_n
  FROM ranked r LEFT JOIN second s ON r.txid = s.txid GROUP BY r.txid),
ingested AS (
  SELECT l.txid, l.height AS block_height, to_timestamp(l.block_time) AS ts,
    CAST(coalesce(l.size, 0) AS INTEGER) AS size,
    CAST(coalesce(l.vsize, l.size, 0) AS INTEGER) AS vsize,
    CAST(coalesce(l.weight, 4 * coalesce(l.size, 0)) AS INTEGER) AS weight,
    CAST(CASE WHEN coalesce(a.has_cb, false) THEN 0
         WHEN coalesce(a.missing, 0) > 0 THEN NULL
         WHEN coalesce(a.in_sat, 0) - coalesce(o.out_sat, 0) < 0 THEN NULL
         ELSE coalesce(a.in_sat, 0) - coalesce(o.out_sat, 0) END AS BIGINT) AS fee,
    CAST(len(l.vin) AS INTEGER) AS inputs_count, CAST(len(l.vout) AS INTEGER) AS outputs_count,
    coalesce(a.rbf, false) AS is_rbf,
    CASE WHEN h.k IS NULL THEN 0.0 ELSE h.top / h.k END AS coinjoin_score,
    coalesce(h.top >= 2, false) AS equal_output,
    CAST(CASE WHEN h.k >= 2 AND NOT (h.k >= 3 AND h.w_again) THEN h.w_pos END AS INTEGER)
      AS likely_change_index,
    CAST(CASE WHEN h.k >= 2 AND NOT (h.k >= 3 AND h.w_again) THEN h.w_n END AS INTEGER)
      AS change_n,
    coalesce(a.has_cb, false) AS is_coinbase,
    '' AS notes
  FROM ledger l LEFT JOIN in_agg a ON a.txid = l.txid LEFT JOIN out_agg o ON o.txid = l.txid
  LEFT JOIN heur h ON h.txid = l.txid),
txs AS (
  SELECT *, CASE WHEN fee IS NOT NULL AND vsize > 0 THEN fee / vsize END AS feerate
  FROM ingested)
"""
