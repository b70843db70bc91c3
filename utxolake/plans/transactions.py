"""Per-transaction views of the ledger: scans, explodes, fees, heuristics, ingest.

Every job reads ``chain_txs`` from a folder and keeps one row per txid (the
first delivery).  Heuristics and size metrics are column expressions on the
ledger row; fees need the outpoint join of :mod:`utxolake.operators.fees`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions import heuristics as H
from utxolake.operators.fees import defaulted_sizes, tx_fees
from utxolake.operators.ingest import (
    HEURISTIC_COLUMNS,
    INGESTED_CTES_SQL,
    TRANSACTION_COLUMNS,
    heuristics_table,
    ingest_chain,
    ingest_transactions,
    measured,
    transaction_table,
)
from utxolake.session import run_dir
from utxolake.sinks.tables import append_new, append_new_large, stored
from utxolake.sources.blocks import (
    block_transactions,
    explode_inputs,
    explode_outputs,
    first_delivery,
    ledger,
    parent_outputs,
    parsed_documents,
    script_type_counts,
)
from utxolake.sources.tables import CHAIN_TXS, read_table


def ledger_from(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(read_table(spark, folder, CHAIN_TXS))


def scan_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger: one row per txid, columns as stored."""
    return ledger_from(spark, folder)


def explode_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    return explode_inputs(ledger_from(spark, folder))


def explode_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    return explode_outputs(ledger_from(spark, folder))


def tx_fee_job(spark: SparkSession, folder: str) -> DataFrame:
    return tx_fees(ledger_from(spark, folder))


def tx_metrics(txs: DataFrame) -> DataFrame:
    sizes = defaulted_sizes(txs)
    return txs.select(
        "txid",
        sizes["size"].alias("size"),
        sizes["vsize"].alias("vsize"),
        sizes["weight"].alias("weight"),
        F.size("vin").cast("int").alias("inputs_count"),
        F.size("vout").cast("int").alias("outputs_count"),
    )


def tx_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return tx_metrics(ledger_from(spark, folder))


def heuristics_view(txs: DataFrame, extra=None) -> DataFrame:
    """One row per transaction with the built-in heuristics and the registered ones (or ``extra`` instead)."""
    cols = H.all_heuristic_columns("vin", "vout", extra=extra)
    return txs.select("txid", *[c.alias(n) for n, c in cols.items()], F.lit("").alias("notes"))


def h_rbf_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from(spark, folder).select("txid", H.is_rbf("vin").alias("is_rbf"))


def h_coinbase_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_from(spark, folder).select("txid", H.is_coinbase("vin").alias("is_coinbase"))


def coinjoin_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return heuristics_view(ledger_from(spark, folder)).select("txid", "coinjoin_score")


def equal_output_job(spark: SparkSession, folder: str) -> DataFrame:
    return heuristics_view(ledger_from(spark, folder)).select("txid", "equal_output")


def likely_change_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = H.heuristic_columns()
    return ledger_from(spark, folder).select(
        "txid",
        cols["likely_change_index"].alias("likely_change_index"),
        H.change_output_n("vout").alias("change_n"),
    )


def heuristics_job(spark: SparkSession, folder: str) -> DataFrame:
    return heuristics_view(ledger_from(spark, folder))


def h_custom_job(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in heuristics plus the sample user rule ``round_outputs``."""
    return heuristics_view(
        ledger_from(spark, folder), extra={"round_outputs": H.round_outputs}
    ).drop("notes")


def script_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return script_type_counts(ledger_from(spark, folder))


def parent_fetch_job(spark: SparkSession, folder: str, min_height: int = 800_000) -> DataFrame:
    """Outputs of the stored parents spent by the batch of transactions at ``min_height`` and above."""
    txs = ledger_from(spark, folder)
    return parent_outputs(txs.filter(F.col("height") >= min_height), txs)


def ingest_blocks(spark: SparkSession, chain_txs: DataFrame, tx_path: str, heur_path: str) -> None:
    """Ingest block rows into the transaction and heuristics tables (append-if-absent).

    The ingested rows (no input or output arrays) are kept for the two writes,
    so the ledger dedup and the fee join run once; lost cached blocks are
    recomputed from the plan.
    """
    ingested = ingest_chain(chain_txs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(spark, transaction_table(ingested), tx_path, "txid", order_by=["block_height"])
        append_new(spark, heuristics_table(ingested), heur_path, "txid")
    finally:
        ingested.unpersist()


def read_ingested(spark: SparkSession, tx_path: str, heur_path: str, all_transactions: bool = False) -> DataFrame:
    """Stored transactions joined with their stored heuristics.

    With ``all_transactions``, those without stored heuristics stay: their flags read as false,
    their other heuristics as null.
    """
    how = "left" if all_transactions else "inner"
    rows = spark.read.parquet(tx_path).join(spark.read.parquet(heur_path), "txid", how)
    return rows.select(*TRANSACTION_COLUMNS, *HEURISTIC_COLUMNS[1:]).fillna(False, ["is_rbf", "equal_output"])


def ingest_block_documents(
    spark: SparkSession, documents: DataFrame, tx_path: str, heur_path: str, quarantine_path: str
) -> None:
    """Ingest the JSON documents (column ``document``) that a node returns for its blocks.

    Malformed documents are set aside whole, keyed by the hash of their text.
    The documents are parsed once, into a table that the ingest then reads.
    """
    base = run_dir(spark, "block-documents")
    parsed = stored(parsed_documents(documents.select("document").filter("document IS NOT NULL")).select(
        F.when(F.col("block").isNull(), F.col("document")).alias("document"), "block"
    ), f"{base}/parsed")
    malformed = parsed.filter("block IS NULL").select(F.sha2("document", 256).alias("sha256"), "document")
    append_new_large(spark, malformed, quarantine_path, "sha256")
    ingest_blocks(spark, block_transactions(parsed.filter("block IS NOT NULL")), tx_path, heur_path)


def backfill_heuristics(spark: SparkSession, chain_txs: DataFrame, tx_path: str, heur_path: str) -> None:
    """Add the heuristics of stored transactions that lack them; stored rows stay as they are.

    The stored tables hold no inputs and outputs, so the heuristics are worked
    out where ``chain_txs`` is read.  Only they are shuffled, not the inputs and
    outputs, to find the missing transactions and their first delivery.
    """
    missing = spark.read.parquet(tx_path).select("txid").join(spark.read.parquet(heur_path).select("txid"), "txid", "left_anti")
    append_new(spark, heuristics_of(chain_txs, missing), heur_path, "txid")


def heuristics_of(chain_txs: DataFrame, txids: DataFrame) -> DataFrame:
    """Heuristics of the first delivery of each of ``txids``."""
    names = list(H.all_heuristic_columns())
    found = first_delivery(measured(chain_txs).select("txid", "height", "tx_pos", *names))
    # an inner join, as Spark would move a semi join to before the heuristics
    return found.join(txids.distinct(), "txid").select("txid", *names, F.lit("").alias("notes"))


def ingest_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest into a fresh pair of stored tables; returns the stored rows."""
    base = run_dir(spark, "ingest")
    tx_path, heur_path = f"{base}/transactions", f"{base}/heuristics"
    ingest_blocks(spark, read_table(spark, folder, CHAIN_TXS), tx_path, heur_path)
    return read_ingested(spark, tx_path, heur_path)


def append_new_job(spark: SparkSession, folder: str, split_height: int = 500_000) -> DataFrame:
    """Two loads into an empty table keyed by txid: heights below ``split_height``, then all."""
    chain = read_table(spark, folder, CHAIN_TXS)
    path = f"{run_dir(spark, 'append')}/loaded"

    def load(rows: DataFrame, batch: str) -> None:
        append_new(
            spark,
            rows.select("txid", F.col("height").alias("block_height"), "tx_pos", F.lit(batch).alias("batch")),
            path, "txid", order_by=["block_height", "tx_pos"],
        )

    load(chain.filter(F.col("height") < split_height), "A")
    load(chain, "B")
    load(chain, "B")
    return spark.read.parquet(path).select("txid", "block_height", "batch")


# -- DuckDB statements --------------------------------------------------------

LEDGER_SQL = """
SELECT txid, block_hash, height, block_time, tx_pos, size, vsize, weight, vin, vout
FROM chain_txs WHERE txid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, tx_pos) = 1
"""

EXPLODE_INPUTS_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, CAST(i AS INTEGER) AS i, prev_txid, prev_vout, sequence, coinbase,
       coinbase IS NOT NULL AS is_coinbase
FROM ins
"""

EXPLODE_OUTPUTS_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, CAST(pos AS INTEGER) AS pos, n, sat AS value_sat, script_type, address
FROM outs
"""

TX_FEE_SQL = INGESTED_CTES_SQL + "SELECT txid, fee, feerate FROM txs"

TX_METRICS_SQL = INGESTED_CTES_SQL + """
SELECT txid, size, vsize, weight, inputs_count, outputs_count FROM txs
"""

H_RBF_SQL = INGESTED_CTES_SQL + "SELECT txid, is_rbf FROM txs"
H_COINBASE_SQL = INGESTED_CTES_SQL + "SELECT txid, is_coinbase FROM txs"
COINJOIN_SCORE_SQL = INGESTED_CTES_SQL + "SELECT txid, coinjoin_score FROM txs"
EQUAL_OUTPUT_SQL = INGESTED_CTES_SQL + "SELECT txid, equal_output FROM txs"
LIKELY_CHANGE_SQL = INGESTED_CTES_SQL + "SELECT txid, likely_change_index, change_n FROM txs"
HEURISTICS_SQL = INGESTED_CTES_SQL + """
SELECT txid, is_rbf, coinjoin_score, equal_output, likely_change_index, notes FROM txs
"""

H_CUSTOM_SQL = INGESTED_CTES_SQL + """
, rounds AS (
  SELECT txid, count(*) > 0 AND bool_and(sat % 1000000 = 0) AS round_outputs
  FROM outs WHERE sat IS NOT NULL GROUP BY txid)
SELECT t.txid, t.is_rbf, t.coinjoin_score, t.equal_output, t.likely_change_index,
       coalesce(r.round_outputs, false) AS round_outputs
FROM txs t LEFT JOIN rounds r ON r.txid = t.txid
"""

SCRIPT_TYPES_SQL = INGESTED_CTES_SQL + """
SELECT txid, coalesce(script_type, 'unknown') AS script_type, CAST(count(*) AS INTEGER) AS count
FROM outs GROUP BY 1, 2
"""

PARENT_FETCH_SQL = INGESTED_CTES_SQL + """
, parents AS (
  SELECT DISTINCT i.prev_txid AS txid FROM ins i
  WHERE i.block_height >= 800000 AND i.prev_txid IS NOT NULL)
SELECT o.txid, CAST(o.pos AS INTEGER) AS pos, o.sat AS value_sat, o.address
FROM outs o JOIN parents p ON p.txid = o.txid
"""

INGEST_BLOCKS_SQL = INGESTED_CTES_SQL + """
, types AS (
  SELECT txid, map(list(t ORDER BY t), list(c ORDER BY t)) AS script_types FROM (
    SELECT txid, coalesce(script_type, 'unknown') AS t, CAST(count(*) AS INTEGER) AS c
    FROM outs GROUP BY 1, 2) GROUP BY txid)
SELECT x.txid, x.block_height, x.ts, x.size, x.vsize, x.weight, x.fee, x.feerate,
       x.inputs_count, x.outputs_count, coalesce(ty.script_types, MAP {}) AS script_types,
       x.is_rbf, x.coinjoin_score, x.equal_output, x.likely_change_index, x.notes
FROM txs x LEFT JOIN types ty ON ty.txid = x.txid
"""

APPEND_NEW_SQL = """
WITH a AS (
  SELECT txid, height AS block_height FROM chain_txs WHERE txid IS NOT NULL AND height < 500000
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, tx_pos) = 1),
b AS (
  SELECT txid, height AS block_height FROM chain_txs WHERE txid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, tx_pos) = 1)
SELECT txid, block_height, 'A' AS batch FROM a
UNION ALL
SELECT txid, block_height, 'B' AS batch FROM b WHERE txid NOT IN (SELECT txid FROM a)
"""
