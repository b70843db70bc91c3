"""Spend-graph forensics: spend edges, taint tracing and address clustering.

* **Spend edges** link each resolved output to the transaction spending it:
  inputs are joined to their parent's output array (one row per parent, as in
  the fee join) and the spent element is picked by index.
* **Taint hops**: breadth-first search from seed transactions along spend
  edges, one join per hop; each hop joins only the new frontier and
  anti-joins the visited set.  The spend links are stored once and the
  frontier and visited set every hop (Parquet in the shared folder), so no
  hop recomputes the ledger and the plan does not grow with the hops.
* **Taint haircut**: the share of a transaction's resolved input value that
  comes from tainted parents, propagated in block order.  Edges only lead from
  an earlier (height, tx_pos) to a later one, so the reached subgraph has no
  cycles, and a transaction's share is final once those of all its parents
  are.  A round passes on the shares that became final in the round before; it
  writes those that are complete now and the sums of those still waiting for a
  parent, nothing else.
* **Address clusters** (common-input ownership): all input addresses of one
  transaction belong to one owner, mixing transactions excluded.  Each
  transaction contributes a *star* (every input address linked to the
  transaction's smallest input address), never all pairs, and connected
  components are found by contraction: each round merges every node with the
  neighbour that comes first in a random order, and goes on with the links that
  still join different nodes.  These become fewer by a constant factor a round, so all
  rounds together move a few times the links, however many rounds it takes.
  What a round leaves is written as Parquet to the shared folder and read back:
  that cuts the lineage like a checkpoint, but computes the round once.  A hot
  address (an exchange spending in a large share of transactions) is one group
  key in a min-aggregation, combined within each task first.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.functions.heuristics import is_coinbase, mixing_label
from utxolake.functions.money import to_sat_expr
from utxolake.session import run_dir
from utxolake.sinks.tables import stored


def spend_edges(txs: DataFrame) -> DataFrame:
    """(from_txid, pos, value_sat, address, to_txid, to_height) per resolved input."""
    height = "height" if "height" in txs.columns else "block_height"
    inputs = txs.select(
        F.col("txid").alias("to_txid"),
        F.col(height).alias("to_height"),
        F.explode("vin").alias("input"),
    ).select(
        "to_txid", "to_height",
        F.col("input.txid").alias("from_txid"),
        F.col("input.vout").alias("pos"),
    ).filter(F.col("from_txid").isNotNull() & F.col("pos").isNotNull() & (F.col("pos") >= 0))
    parents = txs.select(
        F.col("txid").alias("p_txid"),
        F.expr(
            f"transform(vout, o -> named_struct('value_sat', {to_sat_expr('o.value')}, "
            "'address', o.scriptPubKey.address))"
        ).alias("outs"),
    )
    joined = inputs.join(parents, inputs["from_txid"] == F.col("p_txid"), "inner").filter(
        F.col("pos") < F.size("outs")
    )
    spent = F.element_at(F.col("outs"), F.col("pos") + 1)
    return joined.select(
        "from_txid", F.col("pos").cast("int").alias("pos"),
        spent["value_sat"].alias("value_sat"), spent["address"].alias("address"),
        "to_txid", F.col("to_height").cast("int").alias("to_height"),
    )


def even_last_hex(txid: Column) -> Column:
    """True when the txid, read as hexadecimal, is even (last hex digit 0,2,4,6,8,a,c,e)."""
    return F.lower(F.substring(txid, -1, 1)).isin(list("02468ace"))


def coinbase_seeds(txs: DataFrame) -> DataFrame:
    """Sample seed rule: coinbase transactions whose txid is even."""
    return txs.filter(is_coinbase("vin") & even_last_hex(F.col("txid"))).select("txid")


def taint_hops(edges: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """(txid, hop): transactions within ``k`` spend hops of a seed, with the shortest hop."""
    base = run_dir(edges.sparkSession, "taint-hops")
    links = stored(edges.select("from_txid", "to_txid").distinct(), f"{base}/links")
    visited = stored(seeds.select("txid").distinct().withColumn("hop", F.lit(0)), f"{base}/visited-0")
    frontier = visited
    for hop in range(1, k + 1):
        nxt = stored(
            links.join(frontier.select(F.col("txid").alias("from_txid")), "from_txid", "left_semi")
            .select(F.col("to_txid").alias("txid"))
            .distinct()
            .join(visited.select("txid"), "txid", "left_anti")
            .withColumn("hop", F.lit(hop)),
            f"{base}/frontier-{hop}",
        )
        if nxt.isEmpty():
            break
        visited = stored(visited.unionByName(nxt), f"{base}/visited-{hop}")
        frontier = nxt
    return visited


def taint_haircut(txs: DataFrame, edges: DataFrame, hops: DataFrame) -> DataFrame:
    """(txid, hop, taint) for every reached transaction; seeds have taint 1.0."""
    base = run_dir(txs.sparkSession, "taint-haircut")
    order = txs.select("txid", F.struct("height", "tx_pos").alias("ord"))
    reached = stored(hops.select("txid", "hop"), f"{base}/reached")
    # every resolved input of a reached transaction that is not a seed, with its value (null as 0)
    ins = edges.join(
        reached.filter("hop > 0").select(F.col("txid").alias("to_txid")), "to_txid", "left_semi"
    ).select("to_txid", "from_txid", F.coalesce(F.col("value_sat"), F.lit(0)).alias("v"))
    total = ins.groupBy("to_txid").agg(F.sum("v").alias("total"))
    # what a transaction gets from each reached parent earlier in block order
    parent_order = order.withColumnRenamed("txid", "from_txid").withColumnRenamed("ord", "p_ord")
    child_order = order.withColumnRenamed("txid", "to_txid").withColumnRenamed("ord", "c_ord")
    paid = stored(
        ins.join(reached.select(F.col("txid").alias("from_txid")), "from_txid", "left_semi")
        .join(parent_order, "from_txid").join(child_order, "to_txid")
        .filter(F.col("p_ord") < F.col("c_ord"))
        .groupBy("to_txid", "from_txid").agg(F.sum("v").alias("v")),
        f"{base}/paid",
    )
    parents = paid.groupBy("to_txid").agg(F.count(F.lit(1)).alias("parents"))
    shares = stored(paid.join(parents.join(total, "to_txid").filter("total > 0"), "to_txid"), f"{base}/shares")
    # seeds, and transactions whose value comes from nothing reached, are known from the start
    start = reached.join(shares.select(F.col("to_txid").alias("txid")), "txid", "left_anti")
    rounds = [f"{base}/round-0"]
    known = stored(start.select("txid", F.when(F.col("hop") == 0, 1.0).otherwise(0.0).alias("taint"), F.lit(0).cast("long").alias("missing")), rounds[0])
    waiting = None
    for i in itertools.count(1):
        got = shares.join(known.select(F.col("txid").alias("from_txid"), "taint"), "from_txid").select(
            F.col("to_txid").alias("txid"), (F.col("v") * F.col("taint")).alias("tainted"), "total", F.col("parents").alias("missing"), F.lit(1).alias("met")
        )
        if waiting is not None:
            got = got.unionByName(waiting.withColumn("met", F.lit(0)))
        rounds.append(f"{base}/round-{i}")
        sums = got.groupBy("txid").agg(
            F.sum("tainted").alias("tainted"), F.first("total").alias("total"), (F.min("missing") - F.sum("met")).alias("missing")
        )
        reckoned = stored(sums.withColumn("taint", F.col("tainted") / F.col("total")), rounds[-1])
        known, waiting = reckoned.filter("missing = 0"), reckoned.filter("missing > 0").drop("taint")
        if known.isEmpty():
            break
    taint = txs.sparkSession.read.schema("txid string, taint double, missing long").parquet(*rounds).filter("missing = 0")
    return reached.join(taint, "txid").select("txid", "hop", F.least(F.greatest("taint", F.lit(0.0)), F.lit(1.0)).alias("taint"))


# -- peeling chains -----------------------------------------------------------------

def peel_chains(txs: DataFrame) -> DataFrame:
    """(start_txid, length, peeled_sat, start_height, end_height) per peeling chain.

    A link of a chain has two outputs of different value and passes the larger
    one on to the next link, whose only input it is.  A transaction therefore
    continues at most one other, and its chain's start is found by jumping:
    each round doubles the distance over which a transaction knows its
    ancestor, so a chain of a million links takes twenty rounds.
    """
    base = run_dir(txs.sparkSession, "peel-chains")
    sats = F.expr(f"transform(vout, o -> {to_sat_expr('o.value')})")
    splits = stored(
        txs.select("txid", "height", "tx_pos", "vin", sats.alias("sats"))
        .filter((F.size("sats") == 2) & (F.col("sats")[0] != F.col("sats")[1]))
        .select(
            "txid", "height", "tx_pos",
            F.array_min("sats").alias("peeled"),
            F.when(F.col("sats")[0] > F.col("sats")[1], 0).otherwise(1).alias("rest_pos"),
            F.when(F.size("vin") == 1, F.col("vin")[0]).alias("input"),
        ),
        f"{base}/splits",
    )
    child = splits.select(
        "txid", F.struct("height", "tx_pos").alias("at"), F.col("input.txid").alias("prev"), F.col("input.vout").alias("pos")
    ).filter("prev IS NOT NULL")
    parent = splits.select(F.col("txid").alias("prev"), F.col("rest_pos").alias("pos"), F.struct("height", "tx_pos").alias("p_at"))
    reached = stored(
        child.join(parent, ["prev", "pos"]).filter("at > p_at").select("txid", F.col("prev").alias("start")), f"{base}/start-0"
    )
    for i in itertools.count(1):
        jump = reached.select(F.col("txid").alias("start"), F.col("start").alias("further"))
        nxt = stored(
            reached.join(jump, "start", "left").select(
                "txid", F.coalesce("further", "start").alias("start"), F.col("further").isNotNull().alias("moved")
            ),
            f"{base}/start-{i}",
        )
        reached = nxt.select("txid", "start")
        if nxt.filter("moved").isEmpty():
            break
    members = reached.unionByName(reached.select(F.col("start").alias("txid"), "start").distinct())
    return members.join(splits.select("txid", "height", "peeled"), "txid").groupBy(F.col("start").alias("start_txid")).agg(
        F.count(F.lit(1)).alias("length"),
        F.sum("peeled").cast("bigint").alias("peeled_sat"),
        F.max(F.when(F.col("txid") == F.col("start"), F.col("height"))).alias("start_height"),
        F.max("height").alias("end_height"),
    )


# -- address clustering -------------------------------------------------------------

def input_addresses(txs_with_heuristics: DataFrame, edges: DataFrame) -> DataFrame:
    """(txid, address): non-null input addresses of transactions without the mixing label."""
    mixing = txs_with_heuristics.filter(mixing_label(F.col("equal_output"), F.col("coinjoin_score"))).select(
        F.col("txid").alias("to_txid")
    )
    return (
        edges.filter(F.col("address").isNotNull())
        .join(mixing, "to_txid", "left_anti")
        .select(F.col("to_txid").alias("txid"), "address")
        .distinct()
    )


def _links(a: str, b: str, links: DataFrame) -> DataFrame:
    """Each pair of different nodes once."""
    return links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component = the smallest node of each connected component.

    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b``.
    A node and the neighbour that it merges with are stored before they are
    joined back to the edges, so both sides of that join are plain exchanges and
    adaptive execution can split the edges of a hot node over several tasks.
    """
    base = run_dir(edges.sparkSession, "components")
    e = stored(_links("a", "b", edges), f"{base}/round-0")
    merged = []
    for i in itertools.count(1):
        if e.isEmpty():
            break
        place = lambda c: F.struct(F.xxhash64(F.lit(i), c).alias("order"), F.col(c).alias("into"))
        ends = e.select(F.col("a").alias("node"), "b").unionByName(e.select(F.col("b").alias("node"), F.col("a").alias("b")))
        first = ends.groupBy("node").agg(F.min(place("b")).alias("first"))
        into = stored(first.select("node", F.least("first", place("node"))["into"].alias("into")), f"{base}/round-{i}-merged")
        merged.append(into)
        moved = e.join(into.select(F.col("node").alias("a"), F.col("into").alias("a_into")), "a").join(
            into.select(F.col("node").alias("b"), F.col("into").alias("b_into")), "b"
        )
        e = stored(_links("a_into", "b_into", moved), f"{base}/round-{i}")
    if not merged:
        return nodes.select("node", F.col("node").alias("component")).distinct()
    # where a node ended up, from the last round back to the first
    last = merged.pop()
    while merged:
        further = last.select(F.col("node").alias("into"), F.col("into").alias("last"))
        last = merged.pop().join(further, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    last = stored(last, f"{base}/ends")
    smallest = stored(last.groupBy("into").agg(F.min("node").alias("component")), f"{base}/smallest")
    named = last.join(smallest, "into").select("node", "component")
    return nodes.select("node").distinct().join(named, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def address_clusters(addrs: DataFrame) -> DataFrame:
    """(address, cluster, size) from (txid, address) input-address rows."""
    tx_min = addrs.groupBy("txid").agg(F.min("address").alias("b"))  # a transaction's inputs are one stored row
    star = addrs.join(tx_min, "txid").select(F.col("address").alias("a"), "b")
    comps = connected_components(addrs.select(F.col("address").alias("node")), star)
    base = run_dir(addrs.sparkSession, "address-clusters")
    comps = stored(comps, f"{base}/components")
    sizes = stored(comps.groupBy("component").agg(F.count(F.lit(1)).alias("size")), f"{base}/sizes")
    return comps.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("cluster"), F.col("size").cast("bigint")
    )
