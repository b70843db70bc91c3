"""Active addresses and fee rates of any period, answered from a stored daily summary.

The summary has a row per day with the number of transactions and two sketches:
one for distinct addresses, one for fee rates.  Sketches of a fixed size merge
without losing accuracy, so months, years and any other span of days are
answered from a few kilobytes per day, and an address active on several days
counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.timeparts import epoch_seconds, utc_date
from utxolake.operators.graph import spend_edges
from utxolake.operators.ingest import ingest_transactions
from utxolake.plans.transactions import ledger_from
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.blocks import explode_outputs

#: 2^14 registers: distinct counts are off by 0.8 % on average.
ADDRESS_SKETCH_BITS = 14
#: Items kept per level of a fee-rate sketch: ranks are off by less than half a percent.
FEERATE_SKETCH_SIZE = 800
PERCENTILES = (10, 50, 90)


def daily_summary(txs: DataFrame) -> DataFrame:
    """(day, transactions, feerates, addresses) of ledger rows; an address is active when it is paid or spends."""
    day = utc_date(F.col("block_time")).alias("day")
    rated = ingest_transactions(txs).groupBy(utc_date(epoch_seconds(F.col("ts"))).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.kll_sketch_agg_double("feerate", FEERATE_SKETCH_SIZE).alias("feerates")
    )
    days = txs.select("txid", day)
    paid = explode_outputs(txs).select("txid", "address")
    spending = spend_edges(txs).select(F.col("to_txid").alias("txid"), "address")
    active = paid.unionByName(spending).filter("address IS NOT NULL").join(days, "txid").groupBy("day").agg(
        F.hll_sketch_agg("address", ADDRESS_SKETCH_BITS).alias("addresses")
    )
    return rated.join(active, "day", "left")


def period_metrics(summary: DataFrame) -> DataFrame:
    """(period, start, transactions, active_addresses, feerate_p10, feerate_p50, feerate_p90) per day, month and year."""
    periods = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("start") if period != "day" else F.col("day").alias("start"))
        for period in ("day", "month", "year")
    ])
    merged = summary.select(F.explode(periods).alias("p"), "transactions", "feerates", "addresses").groupBy("p.period", "p.start").agg(
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("addresses")), F.lit(0)).alias("active_addresses"),
        F.kll_merge_agg_double("feerates", FEERATE_SKETCH_SIZE).alias("feerates"),
    )

    def percentile(p: int) -> Column:
        known = F.kll_sketch_get_n_double("feerates") > 0
        return F.when(known, F.kll_sketch_get_quantile_double("feerates", F.lit(p / 100))).alias(f"feerate_p{p}")

    return merged.select("period", "start", "transactions", "active_addresses", *map(percentile, PERCENTILES))


def period_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily summary of all transactions and answer every day, month and year from it."""
    return period_metrics(stored(daily_summary(ledger_from(spark, folder)), run_dir(spark, "daily-summary")))
