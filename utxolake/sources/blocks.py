"""Block documents and the ledger of transactions.

``chain_txs`` holds one row per transaction as delivered inside a block
document; whole blocks are sometimes delivered twice and rows without a txid
occur.  The *ledger* keeps one row per txid: the delivery with the smallest
``(height, tx_pos)``.

At scale the dedup is a ``row_number() = 1`` filter over ``txid``: Catalyst
turns it into a window group limit that already keeps only the first row per
txid inside each map task before the shuffle, so redelivered copies cost
almost nothing on the wire, and the ledger comes out hash-partitioned by txid,
which the per-transaction joins downstream reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxolake.functions.jsontext import whole_object
from utxolake.functions.money import to_sat

INPUT = T.StructType(
    [
        T.StructField("coinbase", T.StringType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vout", T.IntegerType()),
        T.StructField("sequence", T.LongType()),
    ]
)
OUTPUT = T.StructType(
    [
        T.StructField("value", T.DecimalType(16, 8)),
        T.StructField("n", T.IntegerType()),
        T.StructField(
            "scriptPubKey",
            T.StructType(
                [T.StructField("type", T.StringType()), T.StructField("address", T.StringType())]
            ),
        ),
    ]
)
TRANSACTION_FIELDS = [
    T.StructField("txid", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("vsize", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("vin", T.ArrayType(INPUT)),
    T.StructField("vout", T.ArrayType(OUTPUT)),
]
# A block document as the node returns it (verbosity 2), plus its height and hash.
BLOCK_DOCUMENT = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("tx", T.ArrayType(T.StructType(TRANSACTION_FIELDS))),
    ]
)

CHAIN_TX_COLUMNS = [
    "txid", "block_hash", "height", "block_time", "tx_pos",
    "size", "vsize", "weight", "vin", "vout",
]


def parsed_documents(documents: DataFrame, text_col: str = "document") -> DataFrame:
    """``documents`` with a column ``block``; null when the text is not one whole JSON object."""
    return documents.withColumn("block", whole_object(F.col(text_col), BLOCK_DOCUMENT))


def block_transactions(parsed: DataFrame) -> DataFrame:
    """``chain_txs``-shaped rows of parsed documents; ``tx_pos`` is the position in the block.

    Pruned blocks (no ``tx`` array) give no rows.
    """
    return parsed.select("block.*").select(
        F.col("hash").alias("block_hash"), "height", F.col("time").alias("block_time"), F.posexplode("tx").alias("tx_pos", "t")
    ).select("block_hash", "height", "block_time", "tx_pos", "t.*").select(*CHAIN_TX_COLUMNS)


def first_delivery(rows: DataFrame, key: str = "txid") -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``(height, tx_pos)``; drop null keys."""
    w = Window.partitionBy(key).orderBy(F.col("height").asc(), F.col("tx_pos").asc())
    return (
        rows.filter(F.col(key).isNotNull())
        .withColumn("_first", F.row_number().over(w))
        .filter(F.col("_first") == 1)
        .drop("_first")
    )


def ledger(chain_txs: DataFrame) -> DataFrame:
    """One row per distinct non-null txid: the first delivery, columns as stored."""
    return first_delivery(chain_txs.select(*CHAIN_TX_COLUMNS))


def explode_inputs(txs: DataFrame) -> DataFrame:
    """One row per input: spent outpoint, sequence and coinbase flag.

    ``txs`` needs ``txid``, ``height`` (or ``block_height``) and ``vin``.
    """
    height = "height" if "height" in txs.columns else "block_height"
    return txs.select(
        "txid",
        F.col(height).alias("block_height"),
        F.posexplode("vin").alias("i", "input"),
    ).select(
        "txid",
        "block_height",
        F.col("i").cast("int").alias("i"),
        F.col("input.txid").alias("prev_txid"),
        F.col("input.vout").alias("prev_vout"),
        F.col("input.sequence").alias("sequence"),
        F.col("input.coinbase").alias("coinbase"),
        F.col("input.coinbase").isNotNull().alias("is_coinbase"),
    )


def explode_outputs(txs: DataFrame) -> DataFrame:
    """One row per output: array position, stored ``n``, satoshi value, script type, address."""
    height = "height" if "height" in txs.columns else "block_height"
    return txs.select(
        "txid",
        F.col(height).alias("block_height"),
        F.posexplode("vout").alias("pos", "output"),
    ).select(
        "txid",
        "block_height",
        F.col("pos").cast("int").alias("pos"),
        F.col("output.n").alias("n"),
        to_sat(F.col("output.value")).alias("value_sat"),
        F.col("output.scriptPubKey.type").alias("script_type"),
        F.col("output.scriptPubKey.address").alias("address"),
    )


def script_type_counts(txs: DataFrame) -> DataFrame:
    """Long form of the script-type histogram: (txid, script_type, count)."""
    from utxolake.functions.heuristics import script_types

    return txs.select("txid", F.explode(script_types("vout")).alias("script_type", "count"))


def parent_outputs(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored outputs spent by ``batch``, fetched once per distinct parent txid.

    The distinct parent ids are a semi-join filter on ``stored``; Spark adds a
    runtime bloom filter or broadcasts the id set when it is small, and falls
    back to a shuffle join otherwise.
    """
    parents = (
        batch.select(F.explode("vin").alias("input"))
        .select(F.col("input.txid").alias("txid"))
        .filter(F.col("txid").isNotNull())
        .distinct()
    )
    return explode_outputs(stored.join(parents, "txid", "left_semi")).select(
        "txid", "pos", "value_sat", "address"
    )
