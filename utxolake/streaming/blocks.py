"""Incremental block ingest with Structured Streaming.

Block rows arrive as files (``chain_txs``-shaped Parquet).  A file-stream
query hands each micro-batch to :func:`ingest_batch`, which

1. quarantines rows without a txid and logs one status row per delivered
   block of the batch (rows, rows without txid, completed / failed);
2. keeps the first delivery per txid inside the batch and drops txids that
   are already stored (redelivered blocks and replayed batches add nothing);
3. resolves fees against the stored parent outputs plus the batch itself (so
   parents from earlier batches, the same batch and the same block count);
   only measures, spent outpoints and output values are shuffled for that;
4. appends parent values, transactions and heuristics to their stored
   tables, each append-if-absent keyed by txid.

Every write is keyed and idempotent, and the stream's checkpoint records the
batches done, so the query can be stopped and restarted (or an executor
lost) at any point without duplicates.  Stored rows are never rewritten: a
child whose parent arrives only in a later batch keeps the fee it first got.
State lives in the stored tables, not in the streaming state store, so it
does not grow with the stream's memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.fees import output_sats, resolved_totals, spent_outpoints
from utxolake.operators.ingest import INGESTED_CTES_SQL, heuristics_table, measured, transaction_table, with_input_totals
from utxolake.plans.transactions import read_ingested
from utxolake.session import run_dir
from utxolake.sinks.tables import append_new, read_stored, stored
from utxolake.sources.blocks import CHAIN_TX_COLUMNS, first_delivery
from utxolake.sources.tables import CHAIN_TXS, stream_table

STREAM_COLUMNS = [
    "txid", "block_height", "ts", "fee", "feerate", "inputs_count", "outputs_count",
    "is_rbf", "coinjoin_score", "equal_output", "likely_change_index",
]


class IngestPaths:
    """Folders of one incremental ingest: stored tables, logs and checkpoint."""

    def __init__(self, base: str):
        self.base = base
        self.transactions = os.path.join(base, "transactions")
        self.heuristics = os.path.join(base, "heuristics")
        self.parents = os.path.join(base, "parent_values")
        self.status = os.path.join(base, "block_status")
        self.quarantine = os.path.join(base, "quarantine")
        self.checkpoint = os.path.join(base, "_checkpoint")


def block_status_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """One status row per delivered block of a batch."""
    per = batch.groupBy("block_hash", "height").agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.count_if(F.col("txid").isNull()).alias("bad_rows"),
    )
    failed = F.col("tx_rows") == F.col("bad_rows")
    return per.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "block_hash", "height", "tx_rows", "bad_rows",
        F.when(failed, "failed").otherwise("completed").alias("status"),
        F.when(failed, "no transactions").alias("error"),
        F.concat_ws(":", F.lit(batch_id).cast("string"), "block_hash").alias("status_key"),
    )


def batch_parents(batch: DataFrame) -> DataFrame:
    """(p_txid, p_sats) of a batch's transactions."""
    sats = first_delivery(batch.select("txid", "height", "tx_pos", output_sats("vout").alias("p_sats")))
    return sats.select(F.col("txid").alias("p_txid"), "p_sats")


def ingested_batch(batch: DataFrame, transactions: DataFrame | None, parents: DataFrame | None) -> DataFrame:
    """The ingested transactions of a batch that are not among the stored ``transactions``.

    Fees are resolved with the stored ``parents`` and the batch's own.
    """
    rows, vals = first_delivery(measured(batch)), batch_parents(batch)
    if transactions is not None:
        rows = rows.join(transactions.select("txid"), "txid", "left_anti")
    if parents is not None:
        vals = parents.unionByName(vals.join(parents.select("p_txid"), "p_txid", "left_anti"))
    spenders = first_delivery(batch.select("txid", "height", "tx_pos", spent_outpoints("vin").alias("spent")))
    return with_input_totals(rows, resolved_totals(spenders, vals))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Apply one micro-batch of block rows to the stored tables (idempotent)."""
    batch = batch.select(*CHAIN_TX_COLUMNS).persist()
    try:
        append_new(spark, block_status_rows(batch, batch_id), paths.status, "status_key")
        bad = batch.filter(F.col("txid").isNull()).withColumn("quarantine_key", F.concat_ws(
            ":", "block_hash", F.col("tx_pos").cast("string")))
        append_new(spark, bad, paths.quarantine, "quarantine_key")

        # Fix the batch result before writing: a write refreshes every plan that
        # reads the written path, so the rows must not depend on the stored tables.
        ingested = ingested_batch(batch, read_stored(spark, paths.transactions), read_stored(spark, paths.parents))
        ingested = stored(ingested, run_dir(spark, "stream-batch"))

        # Transactions go last: they are what the next attempt checks, so a
        # batch that dies half way is completed by its replay.
        append_new(spark, batch_parents(batch), paths.parents, "p_txid")
        append_new(spark, heuristics_table(ingested), paths.heuristics, "txid")
        append_new(spark, transaction_table(ingested), paths.transactions, "txid")
    finally:
        batch.unpersist()


def block_stream(spark: SparkSession, source: str, schema, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of block-row Parquet files from ``source``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_ingest_stream(spark: SparkSession, stream: DataFrame, paths: IngestPaths,
                      available_now: bool = True, processing_time: str | None = None):
    """Start the ingest query; with ``available_now`` it stops when the input is drained."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(spark, df, batch_id, paths)
    ).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stored_stream_result(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_ingested(spark, paths.transactions, paths.heuristics).select(*STREAM_COLUMNS)


def stored_block_status(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per delivered block over all batches: rows, rows without txid, outcome."""
    log = spark.read.parquet(paths.status)
    per = log.groupBy("block_hash", "height").agg(
        F.sum("tx_rows").cast("bigint").alias("tx_rows"),
        F.sum("bad_rows").cast("bigint").alias("bad_rows"),
    )
    failed = F.col("tx_rows") == F.col("bad_rows")
    return per.select(
        "block_hash", "height", "tx_rows", "bad_rows",
        F.when(failed, "failed").otherwise("completed").alias("status"),
        F.when(failed, "no transactions").alias("error"),
    )


# -- deduplication only -------------------------------------------------------

def dedup_batch(batch: DataFrame, path: str) -> None:
    """Store the first delivery of each txid within the batch.

    Nothing stored is read, so a batch costs the same however long the stream
    has run.  A batch that runs again adds equal rows, which count once.
    """
    first_delivery(batch.select("txid", "height", "tx_pos")).write.mode("append").parquet(path)


def stored_first_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Each txid once, with the smallest height and position over all batches, in whatever order they came."""
    first = F.min(F.struct("height", "tx_pos")).alias("first")
    return spark.read.parquet(path).groupBy("txid").agg(first).select("txid", "first.height", "first.tx_pos")


def run_dedup_stream(stream: DataFrame, path: str, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(lambda df, _: dedup_batch(df, path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- jobs ---------------------------------------------------------------------

def _ingest_folder(spark: SparkSession, folder: str) -> IngestPaths:
    paths = IngestPaths(run_dir(spark, "stream-ingest"))
    q = run_ingest_stream(spark, stream_table(spark, folder, CHAIN_TXS), paths)
    q.awaitTermination()
    return paths


def stream_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``chain_txs`` of ``folder`` through the stream; return the stored rows."""
    return stored_stream_result(spark, _ingest_folder(spark, folder))


def stream_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest through the stream; return the per-block outcome log."""
    return stored_block_status(spark, _ingest_folder(spark, folder))


def stream_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "stream-dedup")
    path = os.path.join(base, "first_delivery")
    q = run_dedup_stream(stream_table(spark, folder, CHAIN_TXS), path, os.path.join(base, "_checkpoint"))
    q.awaitTermination()
    return stored_first_delivery(spark, path)


STREAM_DEDUP_SQL = """
SELECT txid, height, tx_pos FROM chain_txs WHERE txid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY height, tx_pos) = 1
"""

STREAM_BLOCKS_SQL = INGESTED_CTES_SQL + """
SELECT txid, block_height, ts, fee, feerate, inputs_count, outputs_count, is_rbf, coinjoin_score,
       equal_output, likely_change_index FROM txs
"""
