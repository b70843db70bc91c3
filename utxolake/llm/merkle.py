"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

A row's leaf is the SHA-256 of its fields.  Within each group (a source, say)
the leaves stand in key order, and runs of ``FAN_OUT`` digests are hashed
together, level by level, until one digest is left.  The groups' digests are
hashed in the same way into the root.  All digests are lower-case hex text.

A proof lists, for every level from the leaf to the root, the digests to the
left and to the right of the path.  Proofs are put together by pointer jumping:
every inner node first knows the siblings on its step to its parent, and each
round joins the nodes with the nodes they point to, appends the steps found
there and so doubles the distance, until all of them reach the root.  The
leaves take the steps of their run last, in the join that returns them, so the
proofs of all rows are never stored: what is written is a ``FAN_OUT``-th of them.

Texts are read once, for the leaves; everything after works on digests.  A
large group spreads over many tasks, as its rows are numbered by range and meet
in runs alone.

Defined results: a null field counts as missing, which differs from an empty
one.  Rows with equal keys stand in the order of their leaves, rows without a
key first, and rows without a group form a group of their own, the first.  An
empty table gives no rows.  Other columns than the named fields play no part.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.llm.ordering import numbered, with_row_number
from utxolake.session import run_dir
from utxolake.sinks.tables import stored

FAN_OUT = 16
#: Fields of a document that its leaf covers, in this order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The tree over the groups; the groups' own trees are numbered from 0.
TOP = -1


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the length in bytes, a colon and the value."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings to those below the root."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _parent(groups: int) -> tuple[Column, Column]:
    """(id of the parent, place among its children) of a node with columns tree, level, place and width of its level."""
    inside = F.col("width") > 1
    of_group = (F.col("tree") != TOP) & F.lit(groups > 1)
    place = F.when(inside, F.col("place")).when(of_group, F.col("tree"))
    up = F.floor(place / FAN_OUT)
    node = F.when(inside, _node(F.col("tree"), F.col("level") + 1, up)).when(of_group, _node(F.lit(TOP), F.lit(1), up))
    return node, F.pmod(place, F.lit(FAN_OUT)).cast("int")


def _step(children: Column, index: Column) -> Column:
    """The siblings to the left and to the right of one child."""
    return F.struct(
        F.concat_ws("", F.slice(children, F.lit(1), index)).alias("left"),
        F.concat_ws("", F.slice(children, index + 2, F.lit(FAN_OUT))).alias("right"),
    )


def _inner_nodes(nodes: DataFrame, path: str) -> list[DataFrame]:
    """A table per level above ``nodes``: tree, level, place, width, digest, children.

    ``width`` is the number of nodes that the tree has on the level.
    """
    levels = []
    for level in itertools.count(1):
        runs = nodes.filter("width > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("run"), "width")
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda child: child["digest"])
        nodes = stored(
            runs.agg(children.alias("children")).select(
                "tree", F.lit(level).alias("level"), F.col("run").alias("place"), F.ceil(F.col("width") / FAN_OUT).alias("width"),
                F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children",
            ),
            f"{path}/level-{level}",
        )
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


def _all_of(tables: list[DataFrame]) -> DataFrame:
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union


def _paths_to_root(nodes: DataFrame, groups: int, path: str) -> DataFrame:
    """(node, children, steps): every inner node with the steps from it to the root."""
    parent, index = _parent(groups)
    inner = nodes.select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), parent.alias("up"), index.alias("index"))
    above = nodes.select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("up"), "children")
    first = F.when(F.col("up").isNull(), F.array()).otherwise(F.array(_step(F.col("children"), F.col("index"))))
    pointers = stored(inner.join(above, "up", "left").select("node", "up", first.alias("steps")), f"{path}/steps-0")
    for i in itertools.count(1):
        if pointers.filter("up IS NOT NULL").isEmpty():
            break
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        pointers = stored(
            pointers.join(further, "up", "left").select(
                "node", F.col("next").alias("up"), F.concat("steps", F.coalesce("more", F.array())).alias("steps")
            ),
            f"{path}/steps-{i}",
        )
    own = nodes.select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), "children")
    return pointers.drop("up").join(own, "node")


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "source",
    key: str = "doc_id",
    received: Mapping[str, Column] | None = None,
) -> DataFrame:
    """(key, leaf, received_leaf, subroot, root, proof) for every row of ``docs``.

    ``received`` names the fields whose values in a copy of the row, which is to
    be checked, differ from the row's own; ``received_leaf`` is the copy's leaf.
    """
    path = run_dir(docs.sparkSession, "manifest")
    copy = {name: F.col(name) for name in fields} | dict(received or {})
    leaves = docs.select(
        F.col(key).alias("key"), F.col(group).alias("group"), record_digest([F.col(name) for name in fields]).alias("leaf"),
        record_digest([copy[name] for name in fields]).alias("received_leaf"),
    )
    leaves = numbered(stored(with_row_number(leaves), f"{path}/leaves"), ["key", "leaf", "row"], f"{path}/order", group="group", name="place")
    leaves = stored(leaves.drop("row"), f"{path}/placed")

    sizes = stored(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("width")), f"{path}/groups")
    groups = sizes.count()
    trees = stored(numbered(sizes, ["group"], f"{path}/group-order", name="tree"), f"{path}/trees")
    trees = trees.withColumnRenamed("group", "tree_group")
    leaves = leaves.join(trees, F.col("group").eqNullSafe(F.col("tree_group"))).drop("group", "tree_group")

    leaf_nodes = leaves.select("tree", "place", "width", F.col("leaf").alias("digest"))
    levels = _inner_nodes(leaf_nodes, f"{path}/groups-inner")
    tops = _all_of([leaf_nodes, *[level.select("tree", "place", "width", "digest") for level in levels]]).filter("width = 1")
    subroots = stored(tops.select("tree", F.col("digest").alias("subroot")), f"{path}/subroots")
    top_nodes = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups).cast("long").alias("width"), F.col("subroot").alias("digest")
    )
    top_levels = _inner_nodes(top_nodes, f"{path}/top-inner")
    last = (top_levels[-1] if top_levels else top_nodes).first()
    root = F.lit(last["digest"] if last else None).cast("string")

    parent, index = _parent(groups)
    leaves = leaves.join(subroots, "tree").withColumn("level", F.lit(0)).withColumns({"node": parent, "index": index})
    if levels or top_levels:
        leaves = leaves.join(_paths_to_root(_all_of(levels + top_levels), groups, path), "node", "left")
        proof = F.concat(F.array(_step(F.col("children"), F.col("index"))), F.col("steps"))
        proof = F.when(F.col("children").isNotNull(), proof).otherwise(F.array())
    else:
        proof = F.array().cast("array<struct<left:string,right:string>>")
    return leaves.select(F.col("key").alias(key), "leaf", "received_leaf", "subroot", root.alias("root"), proof.alias("proof"))


def verified_documents(docs: DataFrame, received: Mapping[str, Column]) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): checks the received copy of each document."""
    checked = manifest(docs, received=received).withColumn("folded_root", folded_root(F.col("received_leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
