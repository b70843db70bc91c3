"""Unconfirmed-pool polls: payload parsing, entries and snapshots.

A poll stores the node's pool as one JSON object ``txid -> {fee, vsize,
time, height}`` (fee in coins with 8 decimals, or null).  Payloads are parsed
with ``from_json`` into a typed map; truncated or otherwise invalid payloads
come back null and are routed to a quarantine frame instead of failing the
job, and so is a payload with anything after its object.  Fees are parsed as
decimals with 16 places, summed exactly, and only then cut to whole satoshi.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxolake.functions.jsontext import whole_object
from utxolake.functions.money import SATOSHI_PER_COIN

POOL_ENTRY = T.StructType(
    [
        T.StructField("fee", T.DecimalType(28, 16)),
        T.StructField("vsize", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("height", T.IntegerType()),
    ]
)
POOL_DOCUMENT = T.MapType(T.StringType(), POOL_ENTRY)

#: SQL of satoshi per coin as a decimal that keeps all places of a fee in a product.
_SATOSHI = f"CAST({SATOSHI_PER_COIN} AS DECIMAL(9,0))"


def parsed_payload(payload: Column) -> Column:
    """The payload as ``map<txid, entry>``; null when it is not one valid JSON object."""
    return whole_object(payload, POOL_DOCUMENT)


def with_parsed(polls: DataFrame) -> DataFrame:
    return polls.withColumn("entries_map", parsed_payload(F.col("payload")))


def split_valid(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid polls with ``entries_map``, quarantined polls with a reason)."""
    parsed = with_parsed(polls)
    valid = parsed.filter(F.col("entries_map").isNotNull())
    quarantine = parsed.filter(F.col("entries_map").isNull()).select(
        *polls.columns, F.lit("payload is not a valid JSON object").alias("reason")
    )
    return valid, quarantine


def _entry_columns() -> list[Column]:
    return [
        F.expr(f"CAST(e.fee * {_SATOSHI} AS BIGINT)").alias("fee_sat"),
        F.col("e.vsize").alias("vsize"),
        F.col("e.time").alias("time"),
        F.col("e.height").alias("height"),
    ]


def snapshot_entries(snapshots: DataFrame, *keep: str) -> DataFrame:
    """One row per stored snapshot and pool entry, with the columns ``keep`` of the snapshot."""
    entries = snapshots.select("ts", *keep, F.explode(parsed_payload(F.col("payload"))).alias("txid", "e"))
    return entries.select("ts", *keep, "txid", *_entry_columns())


def pool_entries(polls: DataFrame) -> DataFrame:
    """One row per valid poll and pool entry (txid)."""
    valid, _ = split_valid(polls)
    return valid.select(
        "poll_id", "polled_at", F.explode("entries_map").alias("txid", "e")
    ).select(
        "poll_id",
        "polled_at",
        "txid",
        *_entry_columns(),
    )


def snapshot_row(valid: DataFrame) -> DataFrame:
    """Snapshot columns of each valid poll (no dedup)."""
    total_fee = F.expr(
        "aggregate(map_values(entries_map), CAST(0 AS DECIMAL(28,16)), "
        "(acc, e) -> CAST(acc + coalesce(e.fee, 0) AS DECIMAL(28,16)), "
        f"total -> CAST(total * {_SATOSHI} AS BIGINT))"
    )
    return valid.select(
        "poll_id",
        "received_at",
        F.col("polled_at").alias("ts"),
        F.col("size").cast("int").alias("total_tx"),
        F.col("bytes").cast("int").alias("total_size"),
        total_fee.alias("total_fee"),
        F.size("entries_map").cast("int").alias("entries"),
        "payload",
    )


def pool_snapshots(polls: DataFrame) -> DataFrame:
    """One snapshot per distinct poll time among valid polls."""
    valid, _ = split_valid(polls)
    return first_snapshots(snapshot_row(valid))


def first_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per poll time.

    Of several with the same time (a poll stored twice) the earliest received,
    then smallest ``poll_id``, is kept.
    """
    w = Window.partitionBy("ts").orderBy("received_at", "poll_id")
    return (
        snapshots.withColumn("_first", F.row_number().over(w))
        .filter(F.col("_first") == 1)
        .select("ts", "total_tx", "total_size", "total_fee", "entries", "payload")
    )


def pool_turnover(snapshots: DataFrame, confirmed: DataFrame) -> DataFrame:
    """(ts, entries, entered, stayed, gone, confirmed, dropped) per snapshot against the one before.

    ``snapshots`` has (ts, payload), ``confirmed`` the distinct txids of the
    ledger.  Every pooled transaction is counted for its own snapshot and for
    the next one, so one aggregation by snapshot and txid compares all
    neighbours.  Only the times of the snapshots, eight bytes a poll, are put
    in order as a whole.
    """
    following = snapshots.select("ts", F.lead("ts").over(Window.orderBy("ts")).alias("next_ts"))
    txids = F.array_distinct(F.map_keys(parsed_payload(F.col("payload"))))
    pooled = snapshots.select("ts", F.explode(txids).alias("txid"))
    here = pooled.select("ts", "txid", F.lit(True).alias("here"))
    before = pooled.join(following.filter("next_ts IS NOT NULL"), "ts").select(F.col("next_ts").alias("ts"), "txid", F.lit(False).alias("here"))
    seen = here.unionByName(before).groupBy("ts", "txid").agg(F.bool_or("here").alias("here"), F.bool_or(~F.col("here")).alias("before"))
    found = seen.join(confirmed.select("txid", F.lit(True).alias("mined")), "txid", "left")
    gone = ~F.col("here")
    counts = found.groupBy("ts").agg(
        F.count_if("here").alias("entries"),
        F.count_if(~F.col("before")).alias("entered"),
        F.count_if(F.col("here") & F.col("before")).alias("stayed"),
        F.count_if(gone).alias("gone"),
        F.count_if(gone & F.col("mined").isNotNull()).alias("confirmed"),
        F.count_if(gone & F.col("mined").isNull()).alias("dropped"),
    )
    return snapshots.select("ts").join(counts, "ts", "left").fillna(0)


def latest_snapshots(snapshots: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest snapshots, newest first (top-k, not a full sort)."""
    return snapshots.orderBy(F.col("ts").desc()).limit(n).select(
        "ts", "total_tx", "total_size", "total_fee"
    )


def first_seen(entries: DataFrame) -> DataFrame:
    """Per txid: smallest pool tip height at entry over all polls."""
    return entries.groupBy("txid").agg(F.min("height").alias("first_seen_height"))


def confirmation_blocks(txs: DataFrame, entries: DataFrame) -> DataFrame:
    """Blocks between first pool sighting and confirmation, for confirmed pool txids."""
    seen = first_seen(entries)
    return txs.select("txid", "block_height").join(seen, "txid", "inner").select(
        "txid",
        "block_height",
        F.col("first_seen_height").cast("int").alias("first_seen_height"),
        (F.col("block_height") - F.col("first_seen_height")).cast("int").alias("confirm_blocks"),
    )
