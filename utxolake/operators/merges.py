"""Wallets kept up to date as blocks are added, with the block that revealed each merger.

A wallet is a cluster of addresses that pay together.  Adding blocks reads the
stored wallets and the inputs that became known since the last run: those of new
transactions, and those of older ones whose parent has only now been loaded.
These inputs link wallets and new addresses, and each link bears the height at
which it became known.

Which wallets merged at which height follows from the links in order of height.
Wallets that end up connected form a *part*, and parts don't depend on each
other, so tasks replay whole parts, many small ones together.  A part with too
many links for one task is cut at its median height: the links up to there form
parts of their own, and for the links after it each of those is a single wallet.
Both halves go through the same steps again.  A part whose links all have one
height needs no order and is summed up directly.  No task ever holds more than a
bounded number of links, even if one service pays for a third of all transactions.

Runs write to folders of their own and count once the progress table names them,
so a run that dies leaves nothing behind that would be read.
"""

from __future__ import annotations

import itertools
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import heuristic_columns, mixing_label
from utxolake.operators.graph import connected_components
from utxolake.session import run_dir
from utxolake.sinks.tables import read_stored, stored
from utxolake.sources.blocks import explode_inputs, explode_outputs

#: Links that one task replays at a time.
TASK_LINKS = 1_000_000
#: Height of everything that was stored before a run.
BEFORE = -1

MERGES = "height int, wallet string, merged_wallets long, new_addresses long, size long"


def known_inputs(txs: DataFrame, last: int) -> DataFrame:
    """(txid, address, height) of the transactions with an input that became known after the height ``last``.

    ``height`` is where both the transaction and the output it spends are
    loaded.  Mixing transactions are left out.
    """
    touched = txs.filter(F.col("height") > last)
    if last > BEFORE:
        older = txs.filter(F.col("height") <= last)
        parents = touched.select(F.col("txid").alias("prev_txid"))
        late = explode_inputs(older).join(parents, "prev_txid", "left_semi").select("txid").distinct()
        touched = touched.unionByName(older.join(late, "txid", "left_semi"))
    marks = heuristic_columns()
    mixing = mixing_label(marks["equal_output"], marks["coinjoin_score"])
    inputs = explode_inputs(touched.filter(~F.coalesce(mixing, F.lit(False)))).select(
        "txid", "prev_txid", F.col("prev_vout").alias("pos"), F.col("block_height").alias("paid_at")
    )
    outputs = explode_outputs(txs).filter("address IS NOT NULL").select(
        F.col("txid").alias("prev_txid"), "pos", "address", F.col("block_height").alias("made_at")
    )
    return inputs.join(outputs, ["prev_txid", "pos"]).groupBy("txid", "address").agg(
        F.min(F.greatest("paid_at", "made_at")).alias("height")
    )


def _replay(links: pd.DataFrame) -> pd.DataFrame:
    """Mergers of whole parts, found by joining wallets in order of height."""
    rows = []
    for _, part in links.groupby("part"):
        parent, wallets = {}, {}  # root -> [smallest address, height of the first address, size, height of the counts, earlier wallets, new addresses]

        def root(x):
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        def counted(node, born, size, height):
            if node not in parent:
                parent[node], wallets[node] = node, [node, born, size, None, 0, 0]
            node = root(node)
            wallet = wallets[node]
            if wallet[3] != height:
                wallet[3:] = [height, int(wallet[1] < height), int(wallet[1] == height)]
            return node

        for height, step in part.groupby("height"):
            touched = set()
            for a, b, a_born, b_born, a_size, b_size in step[["a", "b", "a_born", "b_born", "a_size", "b_size"]].itertuples(index=False):
                a, b = counted(a, a_born, a_size, height), counted(b, b_born, b_size, height)
                if a != b:
                    one, other = wallets[a], wallets.pop(b)
                    parent[b] = a
                    wallets[a] = [min(one[0], other[0]), min(one[1], other[1]), one[2] + other[2], height, one[4] + other[4], one[5] + other[5]]
                touched.add(a)
            for wallet in (wallets[x] for x in {root(x) for x in touched}):
                if wallet[4] > 1:
                    rows.append((height, wallet[0], wallet[4], wallet[5], wallet[2]))
    return pd.DataFrame(rows, columns=["height", "wallet", "merged_wallets", "new_addresses", "size"])


def merge_history(nodes: DataFrame, links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Mergers by height, as in ``MERGES``.

    ``nodes`` (part, node, born, size) are wallets and new addresses, ``links``
    (part, a, b, height) connect all nodes of a part.
    """
    base = run_dir(links.sparkSession, "merge-history")
    found = []
    for i in itertools.count():
        sizes = links.groupBy("part").agg(
            F.count(F.lit(1)).alias("links"), F.min("height").alias("low"), F.max("height").alias("high"),
            F.percentile_approx("height", 0.5).alias("middle"),
        )
        large = stored(sizes.filter(F.col("links") > task_links), f"{base}/{i}-large")
        some_large = not large.isEmpty()
        small = links.join(large, "part", "left_anti") if some_large else links
        ends = [nodes.select("part", F.col("node").alias(x), F.col("born").alias(f"{x}_born"), F.col("size").alias(f"{x}_size")) for x in "ab"]
        tasks = 1 + 2 * small.count() // task_links
        found.append(
            small.join(ends[0], ["part", "a"]).join(ends[1], ["part", "b"])
            .groupBy(F.pmod(F.xxhash64("part"), F.lit(tasks))).applyInPandas(_replay, MERGES)
        )
        if not some_large:
            return stored(_all(found), f"{base}/merges")
        at_once = nodes.join(large.filter("low = high"), "part")
        found.append(
            at_once.groupBy("part", F.col("low").alias("height")).agg(
                F.min("node").alias("wallet"), F.count_if(F.col("born") < F.col("low")).alias("merged_wallets"),
                F.count_if(F.col("born") == F.col("low")).alias("new_addresses"), F.sum("size").alias("size"),
            ).filter("merged_wallets > 1").drop("part")
        )
        cuts = large.filter("low < high").select("part", F.least("middle", F.col("high") - 1).alias("cut"))
        nodes, links = _cut_parts(nodes.join(cuts, "part"), links.join(cuts, "part"), f"{base}/{i}")


def _all(tables: list[DataFrame]) -> DataFrame:
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


def _cut_parts(nodes: DataFrame, links: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and links of both halves of each part, cut at its height ``cut``."""
    early = links.filter(F.col("height") <= F.col("cut"))
    ends = early.select(F.struct("part", F.col("a").alias("node")).alias("a"), F.struct("part", F.col("b").alias("node")).alias("b"))
    places = ends.select(F.explode(F.array("a", "b")).alias("node"))
    joined = stored(
        connected_components(places, ends).select("node.part", "node.node", F.col("component.node").alias("wallet")), f"{path}-joined"
    )
    early_part = F.md5(F.concat_ws(" ", "part", "cut", "wallet"))  # the late half keeps its name and may be cut again
    early_nodes = nodes.join(joined, ["part", "node"]).select(early_part.alias("part"), "node", "born", "size")
    early_links = early.join(joined.withColumnRenamed("node", "a"), ["part", "a"]).select(early_part.alias("part"), "a", "b", "height")

    late_nodes = nodes.join(joined, ["part", "node"], "left").groupBy("part", F.coalesce("wallet", "node").alias("node")).agg(
        F.min("born").alias("born"), F.sum("size").alias("size")
    )
    late_links = links.filter(F.col("height") > F.col("cut")).select("part", "a", "b", "height")
    for end in "ab":
        names = joined.select("part", F.col("node").alias(end), "wallet")
        late_links = late_links.join(names, ["part", end], "left").withColumn(end, F.coalesce("wallet", end)).drop("wallet")
    late_links = late_links.filter("a != b")
    return (
        stored(early_nodes.unionByName(late_nodes), f"{path}-nodes"),
        stored(early_links.unionByName(late_links), f"{path}-links"),
    )


def add_blocks(txs: DataFrame, base: str, task_links: int = TASK_LINKS) -> None:
    """Bring the wallets stored in the folder ``base`` up to the ledger ``txs``, whose blocks come in ascending height."""
    spark = txs.sparkSession
    progress = read_stored(spark, os.path.join(base, "progress"))
    last, before = progress.orderBy(F.desc("height")).select("height", "run").first() if progress is not None else (BEFORE, None)
    newest = txs.agg(F.max("height")).first()[0]
    if newest is None or newest <= last:
        return
    work, run = run_dir(spark, "wallet-merges"), f"run-{uuid.uuid4().hex}"
    empty = spark.createDataFrame([], "address string, wallet string, size long")
    wallets = stored_wallets(spark, base, before) if before else empty

    known = stored(known_inputs(txs, last), f"{work}/known")
    first = known.groupBy("txid").agg(F.min(F.struct("height", "address"))["address"].alias("first"))
    pairs = stored(known.join(first, "txid").filter(F.col("height") > last).select("address", "first", "height"), f"{work}/pairs")
    # an address that is first in its transaction is either stored already or has a pair with itself
    met = pairs.select("address", "height").unionByName(pairs.select(F.col("first").alias("address"), "height"))
    places = stored(
        met.groupBy("address").agg(F.min("height").alias("height")).join(wallets, "address", "left").select(
            "address", F.coalesce("wallet", "address").alias("node"),
            F.when(F.col("wallet").isNull(), F.col("height")).otherwise(BEFORE).alias("born"), F.coalesce("size", F.lit(1)).alias("size"),
        ),
        f"{work}/places",
    )
    nodes = places.select("node", "born", "size").distinct()
    links = stored(
        pairs.join(places.select("address", F.col("node").alias("a")), "address")
        .join(places.select(F.col("address").alias("first"), F.col("node").alias("b")), "first")
        .filter("a != b").groupBy("a", "b").agg(F.min("height").alias("height")),
        f"{work}/links",
    )
    parts = connected_components(nodes, links).withColumnRenamed("component", "part")
    nodes = stored(nodes.join(parts, "node"), f"{work}/nodes")
    links = links.join(nodes.select(F.col("node").alias("a"), "part"), "a")
    merge_history(nodes, stored(links, f"{work}/part-links"), task_links).write.parquet(os.path.join(base, "merges", f"run={run}"))

    sizes = nodes.groupBy("part").agg(F.sum("size").alias("now"))
    renamed = stored(nodes.select(F.col("node").alias("wallet"), "part").join(sizes, "part"), f"{work}/renamed")
    added = places.filter(F.col("born") > BEFORE).select("address", F.col("node").alias("wallet"), "size")
    wallets.unionByName(added).join(renamed, "wallet", "left").select(
        "address", F.coalesce("part", "wallet").alias("wallet"), F.coalesce("now", "size").alias("size")
    ).write.parquet(os.path.join(base, "wallets", f"run={run}"))
    spark.createDataFrame([(newest, run)], "height int, run string").write.mode("append").parquet(os.path.join(base, "progress"))


def stored_wallets(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """(address, wallet, size) after the last run, or after ``run``."""
    if run is None:
        run = spark.read.parquet(os.path.join(base, "progress")).orderBy(F.desc("height")).first()["run"]
    return spark.read.parquet(os.path.join(base, "wallets", f"run={run}"))


def stored_merges(spark: SparkSession, base: str) -> DataFrame:
    """(height, wallet, merged_wallets, new_addresses, size): wallets that joined earlier ones, over all runs."""
    done = read_stored(spark, os.path.join(base, "progress"))
    if done is None:
        return spark.createDataFrame([], MERGES)
    rows = spark.read.schema(f"{MERGES}, run string").parquet(os.path.join(base, "merges"))
    return rows.join(F.broadcast(done.select("run")), "run", "left_semi").drop("run")
