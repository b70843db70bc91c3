"""Fee-market reports: fee-rate percentiles per block and pool residency.

* **Fee-rate percentiles per block** describe what it cost to get into each
  block: the 10th, 50th and 90th percentile (linear interpolation) and the
  range of the fee rates of its non-coinbase transactions with a known fee.
  The percentiles are exact; ``percentile`` keeps one count per distinct fee
  rate of one block, so its buffer is bounded by the block's size, never by
  the data.
* **Pool residency** follows each transaction seen in the unconfirmed pool:
  in how many distinct polls it appeared, when and at which tip height it was
  first and last seen, and, once it is in the ledger, its block and the
  blocks and seconds between first sighting and confirmation (negative
  values, from clock skew between the pool poller and block times, are kept).
  Pool entries are aggregated per txid before they meet the ledger, so the
  join moves one row per pooled transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.functions.heuristics import is_coinbase
from utxolake.operators.fees import with_fees
from utxolake.operators.ingest import INGESTED_CTES_SQL, ingested_from
from utxolake.operators.joins import latest_before
from utxolake.plans.pool import stored_snapshots
from utxolake.plans.temporal import POOL_ENTRIES_CTE_SQL
from utxolake.plans.transactions import ledger_from
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.pool import pool_entries, snapshot_entries
from utxolake.sources.tables import POOL_POLLS, read_table

FEE_PERCENTILES = (0.1, 0.5, 0.9)
TARGET_BLOCKS = (1, 3, 6, 12, 24, 144, 1008)
#: Transactions that are compared with the entries of one snapshot in one task.
TRANSACTIONS_PER_SWEEP = 100_000


def fee_percentiles_by_block(ledger_rows: DataFrame) -> DataFrame:
    """Per block height: fee-rate count, 10/50/90th percentiles, minimum and maximum."""
    rated = with_fees(ledger_rows).filter(~is_coinbase("vin") & F.col("feerate").isNotNull())
    pct = F.percentile("feerate", F.array(*[F.lit(p) for p in FEE_PERCENTILES]))
    return (
        rated.groupBy(F.col("height").alias("block_height"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            pct.alias("p"),
            F.min("feerate").alias("min_feerate"),
            F.max("feerate").alias("max_feerate"),
        )
        .select(
            "block_height", "tx_count",
            F.col("p")[0].alias("p10_feerate"),
            F.col("p")[1].alias("p50_feerate"),
            F.col("p")[2].alias("p90_feerate"),
            "min_feerate", "max_feerate",
        )
    )


def pool_at_confirmation(txs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The pool just before each transaction's block: its size, and how much of it offered a higher fee rate.

    ``snapshots`` is the stored snapshot table.  Block times, a few per block,
    find their snapshot; the transactions follow by their time.  Those of one
    snapshot and its entries are put in order of fee rate once, and the running
    total of the entries' size is what outbids a transaction.  A snapshot that
    very many transactions look back to is swept in several tasks, each with all
    of its entries.
    """
    path = run_dir(txs.sparkSession, "pool-at-confirmation")
    own = stored(txs.select("txid", "block_height", "ts", "feerate"), f"{path}/own")
    seen = stored(latest_before(own, snapshots, event="snapshot_ts"), f"{path}/times")
    judged = stored(own.join(seen, "ts").drop("ts"), f"{path}/transactions")
    parts = judged.groupBy("snapshot_ts").agg(F.ceil(F.count("feerate") / TRANSACTIONS_PER_SWEEP).alias("parts"))
    parts = stored(parts, f"{path}/parts")

    rated = judged.filter("feerate IS NOT NULL").join(parts, "snapshot_ts").select(
        "snapshot_ts", F.pmod(F.xxhash64("txid"), F.col("parts")).alias("part"), F.col("feerate").alias("rate"), "txid", F.lit(0).alias("vsize")
    )
    used = snapshots.join(parts.withColumnRenamed("snapshot_ts", "ts"), "ts").filter("parts > 0")
    offers = snapshot_entries(used, "parts").filter("fee_sat IS NOT NULL AND vsize > 0").select(
        F.col("ts").alias("snapshot_ts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        (F.col("fee_sat") / F.col("vsize")).alias("rate"), F.lit(None).cast("string").alias("txid"), "vsize",
    )
    # at equal rates, transactions come before entries: these don't outbid them
    higher = Window.partitionBy("snapshot_ts", "part").orderBy(F.desc("rate"), F.desc_nulls_last("txid")).rowsBetween(Window.unboundedPreceding, 0)
    outbid = rated.unionByName(offers).withColumn("outbid_vsize", F.sum("vsize").over(higher)).filter("txid IS NOT NULL")
    facts = snapshots.select(F.col("ts").alias("snapshot_ts"), "total_tx", "total_size")
    return judged.join(facts, "snapshot_ts").join(outbid.select("txid", "outbid_vsize"), "txid", "left").select(
        "txid", "block_height", "feerate", "snapshot_ts", "total_tx", "total_size", F.col("outbid_vsize").cast("bigint")
    )


def pool_at_confirmation_job(spark: SparkSession, folder: str) -> DataFrame:
    return pool_at_confirmation(ingested_from(spark, folder), stored_snapshots(spark, folder))


def fee_by_target(txs: DataFrame, entries: DataFrame, targets: tuple[int, ...] = TARGET_BLOCKS) -> DataFrame:
    """(target_blocks, transactions, feerate): lower median of what was paid to confirm within each target.

    A transaction's rate is that of its first poll with a fee and a size.
    Equal rates are counted before anything is put in order.  The counts per
    hundredth of a satoshi show where each median lies, and only the rates in
    that hundredth are then ordered.
    """
    rated = F.col("fee_sat").isNotNull() & (F.col("vsize") > 0)
    first = F.min_by(F.when(rated, F.col("fee_sat") / F.col("vsize")), F.when(rated, F.struct("polled_at", "poll_id")))
    pooled = entries.groupBy("txid").agg(F.min("height").alias("seen"), first.alias("rate")).filter("rate IS NOT NULL")
    waited = txs.join(pooled, "txid").select((F.col("block_height") - F.col("seen")).alias("blocks"), "rate")
    wanted = F.array(*map(F.lit, targets))
    soonest = F.array_min(F.filter(wanted, lambda t: t >= F.col("blocks")))
    counts = (
        waited.groupBy(soonest.alias("soonest"), "rate")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(F.filter(wanted, lambda t: t >= F.col("soonest"))).alias("target_blocks"), "rate", "n")
        .withColumn("step", F.floor(F.col("rate") * 100))
    )
    so_far = Window.partitionBy("target_blocks").rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.groupBy("target_blocks", "step").agg(F.sum("n").alias("n")).select(
        "target_blocks", "step",
        (F.sum("n").over(so_far.orderBy("step")) - F.col("n")).alias("below"),
        "n",
        F.sum("n").over(Window.partitionBy("target_blocks")).alias("transactions"),
    )
    middle = steps.filter("2 * below < transactions AND 2 * (below + n) >= transactions").drop("n")  # a row per target
    ranked = counts.join(F.broadcast(middle), ["target_blocks", "step"]).withColumn(
        "upto", F.col("below") + F.sum("n").over(so_far.orderBy("rate"))
    )
    medians = ranked.filter("2 * upto >= transactions").groupBy("target_blocks").agg(
        F.first("transactions").alias("transactions"), F.min("rate").alias("feerate")
    )
    every = txs.sparkSession.range(1).select(F.explode(wanted).alias("target_blocks"))
    return every.join(medians, "target_blocks", "left").select(
        "target_blocks", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"), "feerate"
    )


def fee_by_target_job(spark: SparkSession, folder: str) -> DataFrame:
    txs = ledger_from(spark, folder).select("txid", F.col("height").alias("block_height"))
    return fee_by_target(txs, pool_entries(read_table(spark, folder, POOL_POLLS)))


def pool_residency(txs: DataFrame, entries: DataFrame) -> DataFrame:
    """Per pooled txid: polls seen, first/last sighting, and confirmation when in the ledger."""
    seen = entries.groupBy("txid").agg(
        F.countDistinct("polled_at").alias("polls"),
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.min("height").alias("first_seen_height"),
    )
    confirmed = txs.select("txid", "block_height", F.col("ts").alias("confirmed_at"))
    return seen.join(confirmed, "txid", "left").select(
        "txid",
        F.col("polls").cast("bigint").alias("polls"),
        "first_seen_at",
        "last_seen_at",
        F.col("first_seen_height").cast("int").alias("first_seen_height"),
        "block_height",
        "confirmed_at",
        (F.col("block_height") - F.col("first_seen_height")).cast("int").alias("confirm_blocks"),
        (F.unix_timestamp("confirmed_at") - F.unix_timestamp("first_seen_at")).alias("confirm_seconds"),
    )


def fee_percentiles_by_block_job(spark: SparkSession, folder: str) -> DataFrame:
    return fee_percentiles_by_block(ledger_from(spark, folder))


def pool_residency_job(spark: SparkSession, folder: str) -> DataFrame:
    return pool_residency(ingested_from(spark, folder), pool_entries(read_table(spark, folder, POOL_POLLS)))


# -- DuckDB statements --------------------------------------------------------

FEE_PERCENTILES_BY_BLOCK_SQL = INGESTED_CTES_SQL + """
SELECT block_height, count(*) AS tx_count,
       quantile_cont(feerate, 0.1) AS p10_feerate, quantile_cont(feerate, 0.5) AS p50_feerate,
       quantile_cont(feerate, 0.9) AS p90_feerate, min(feerate) AS min_feerate, max(feerate) AS max_feerate
FROM txs WHERE NOT is_coinbase AND feerate IS NOT NULL
GROUP BY block_height
"""

POOL_RESIDENCY_SQL = INGESTED_CTES_SQL + POOL_ENTRIES_CTE_SQL + """
, seen AS (SELECT txid, count(DISTINCT polled_at) AS polls, min(polled_at) AS first_seen_at,
                  max(polled_at) AS last_seen_at, min(height) AS first_seen_height
           FROM pool_entries GROUP BY txid)
SELECT s.txid, s.polls, s.first_seen_at, s.last_seen_at, CAST(s.first_seen_height AS INTEGER) AS first_seen_height,
       t.block_height, t.ts AS confirmed_at,
       CAST(t.block_height - s.first_seen_height AS INTEGER) AS confirm_blocks,
       epoch(t.ts) - epoch(s.first_seen_at) AS confirm_seconds
FROM seen s LEFT JOIN txs t ON t.txid = s.txid
"""

FEE_BY_TARGET_SQL = INGESTED_CTES_SQL + POOL_ENTRIES_CTE_SQL + """
, seen AS (SELECT txid, min(height) AS height FROM pool_entries GROUP BY txid),
rates AS (
  SELECT txid, fee_sat / vsize AS rate FROM pool_entries WHERE fee_sat IS NOT NULL AND vsize > 0
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY polled_at, poll_id) = 1),
waited AS (
  SELECT l.height - s.height AS blocks, r.rate
  FROM ledger l JOIN seen s ON s.txid = l.txid JOIN rates r ON r.txid = l.txid)
SELECT t AS target_blocks, count(rate) AS transactions, quantile_disc(rate, 0.5) AS feerate
FROM (SELECT unnest([1, 3, 6, 12, 24, 144, 1008]) AS t) LEFT JOIN waited ON blocks <= t
GROUP BY t
"""

POOL_AT_CONFIRMATION_SQL = INGESTED_CTES_SQL + """
, polls_ok AS (
  SELECT *, polled_at::TIMESTAMPTZ AS polled FROM pool_polls WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY polled_at ORDER BY received_at, poll_id) = 1),
offers AS (
  SELECT p.polled, CAST(CAST(json_extract_string(p.payload, '$."' || k.key || '".fee') AS DECIMAL(38,8)) * 100000000 AS BIGINT) AS fee,
         CAST(json_extract(p.payload, '$."' || k.key || '".vsize') AS INTEGER) AS vsize
  FROM polls_ok p, LATERAL (SELECT unnest(json_keys(p.payload)) AS key) k),
judged AS (
  SELECT t.txid, t.block_height, t.feerate, p.polled, p.size, p.bytes FROM txs t ASOF JOIN polls_ok p ON t.ts > p.polled),
rates AS (SELECT DISTINCT polled, feerate FROM judged WHERE feerate IS NOT NULL),
outbid AS (
  SELECT r.polled, r.feerate, coalesce(sum(o.vsize), 0) AS vsize
  FROM rates r LEFT JOIN offers o ON o.polled = r.polled AND o.vsize > 0 AND o.fee / o.vsize > r.feerate GROUP BY 1, 2)
SELECT j.txid, j.block_height, j.feerate, j.polled AS snapshot_ts, CAST(j.size AS INTEGER) AS total_tx,
       CAST(j.bytes AS INTEGER) AS total_size, CAST(b.vsize AS BIGINT) AS outbid_vsize
FROM judged j LEFT JOIN outbid b ON b.polled = j.polled AND b.feerate = j.feerate
"""
