"""Near-duplicate documents by word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least ``threshold`` percent; a group of near duplicates is a connected
component of these links, named by its smallest document id.

1. One pass over the texts makes a SuperMinHash signature per document and
   hashes it in bands.  Documents with equal shingle sets are one *set* from
   here on, so exact copies never form pairs.
2. Sets that agree in a band share a bucket.  With 31 bands of 4 registers, a
   pair at similarity 0.8 misses every bucket with a probability below 1e-7.
   Sets connected by shared buckets are a *family*.
3. Families are packed into blocks of about ``BLOCK_SHINGLES`` shingles, and
   the texts go to their blocks once.  Within a block, sets that share a bucket
   are compared on their full shingle sets, with union-find over the links: a
   pair that is connected already needs no comparison, so a group of n near
   copies costs about n comparisons instead of n^2.
4. A family too large for a block is cut into several.  Its blocks are joined by
   comparing one set per component and bucket with the bucket's smallest set,
   as long as that finds links.  Then every set outside a bucket's largest
   component is compared with all sets of other components, so that no link
   between components is lost.

Union-find runs within each partition and leaves one edge per set; the edges
of all partitions meet in star contraction rounds.  Every intermediate table is
Parquet in the shared folder.

Defined results: a null or empty text, or one without words, has no shingles
and is linked with nothing.  A text with fewer words than a shingle is one
shingle.  Rows are judged by their own text, also when an id repeats.  Rows
with a null id take part; a group without any id has a null component and
keeps its rows.  Only the id and the text column are read, whatever other
columns are called.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm.superminhash import SuperMinHash, band_hashes
from utxolake.llm.words import WordHasher, mix, shingle_set, utf8_views
from utxolake.operators.graph import connected_components
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

REGISTERS, BANDS, BAND_ROWS = 127, 31, 4

#: Shingles in a block of texts that are compared in one task.
BLOCK_SHINGLES = 1 << 20
#: Wanted sets up to this number (16 bytes each) are sent to all tasks that read texts; more are joined by a shuffle.
BROADCAST_SETS = 2_000_000


def set_key(shingles: np.ndarray) -> int:
    """64-bit key of a whole shingle set, as a signed integer."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _sketcher(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, signer = WordHasher(), SuperMinHash(REGISTERS)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in utf8_views(batch.column(1)):
                shingles = shingle_set(hasher(text), shingle_words)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                bands.append(band_hashes(signer(shingles), BANDS, BAND_ROWS).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def _reaches(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    """Whether two sorted shingle sets have the similarity ``threshold``, in percent."""
    if 100 * min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= threshold * (len(a) + len(b) - common)


def _linked_pairs(sets: list[np.ndarray], bands: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Linked pairs that connect all sets which links between bucket mates connect.

    In each bucket, the sets outside its largest group so far are compared, one
    at a time, with all that belong to another group: one pass over the
    shingles of the bucket counts what a set shares with each of the others.
    """
    if not sets:
        return []
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [numbers[end - size : end] for end, size in zip(ends, sizes)]
    wanted = np.zeros(numbers.max() + 1, dtype=bool)
    group, links = np.arange(len(sets)), []
    for band in bands.T:
        order = np.argsort(band, kind="stable")
        edges = np.flatnonzero(np.concatenate(([True], np.diff(band[order]) != 0, [True])))
        for k in np.flatnonzero(np.diff(edges) > 1):
            bucket = order[edges[k] : edges[k + 1]]
            if (group[bucket] == group[bucket[0]]).all():
                continue
            shingles, size = np.concatenate([own[i] for i in bucket]), sizes[bucket]
            starts = np.cumsum(size) - size
            waiting = np.ones(len(bucket), dtype=bool)
            while True:
                groups = group[bucket]
                outside = np.flatnonzero(waiting & (groups != np.bincount(groups[waiting]).argmax()))
                if not len(outside):
                    break
                place = outside[0]
                i, others = bucket[place], waiting & (groups != groups[place])
                waiting[place] = False
                wanted[own[i]] = True
                common = np.add.reduceat(wanted[shingles], starts, dtype=np.int64)
                wanted[own[i]] = False
                for j in bucket[others & (100 * common >= threshold * (size + sizes[i] - common))]:
                    if group[i] != group[j]:
                        links.append((i, j))
                        group[group == group[j]] = group[i]
    return links


def _block_linker(shingle_words: int, threshold: int):
    def link(block: pa.Table) -> pa.Table:
        hasher, signer, sets = WordHasher(), SuperMinHash(REGISTERS), {}
        for chunk in block.to_batches():
            for key, text in zip(chunk.column("set_key").to_pylist(), utf8_views(chunk.column("text"))):
                if key not in sets and set_key(shingles := shingle_set(hasher(text), shingle_words)) == key:
                    sets[key] = shingles
        bands = np.array([band_hashes(signer(x), BANDS, BAND_ROWS) for x in sets.values()]).reshape(-1, BANDS)
        pairs = _linked_pairs(list(sets.values()), bands, threshold)
        keys = np.array(list(sets), dtype=np.int64)
        return pa.table({side: pa.array(keys[[pair[k] for pair in pairs]], pa.int64()) for k, side in enumerate("ab")})

    return link


def _set_packer(shingle_words: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, text in enumerate(utf8_views(batch.column(1))):
                shingles = shingle_set(hasher(text), shingle_words)
                if set_key(shingles) == batch.column(0)[i].as_py():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i, 1), pa.array([shingles.tobytes()], pa.binary())], ["set_key", "shingles"]
                    )

    return pack


def _similar(threshold: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(k)] for k in (2, 3))
            passed = [_reaches(a, b, threshold) for a, b in zip(*sides)]
            yield batch.select([0, 1]).filter(pa.array(passed, pa.bool_()))

    return keep


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's links; gives one edge from each node to its root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["a", "b"])


class _Search:
    """The tables of one run: texts, distinct sets, bucket members, and the links found so far."""

    def __init__(self, rows: DataFrame, shingle_words: int, threshold: int):
        self.rows, self.shingle_words, self.threshold = rows, shingle_words, threshold
        self.base = run_dir(rows.sparkSession, "near-dedup")
        id_type = rows.schema["doc_id"].dataType.simpleString()
        self.sketches = stored(
            rows.mapInArrow(
                _sketcher(shingle_words), f"doc_id {id_type}, n_shingles long, set_key long, bands array<long>"
            ),
            f"{self.base}/sketches",
        )
        self.sets = stored(
            self.sketches.filter("set_key IS NOT NULL")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
            f"{self.base}/sets",
        )
        slots = self.sets.select("set_key", "n", F.explode("bands").alias("bucket"))
        shared = stored(
            slots.groupBy("bucket")
            .agg(F.min("set_key").alias("leader"), F.count(F.lit(1)).alias("size"))
            .filter("size > 1"),
            f"{self.base}/buckets",
        )
        self.members = stored(slots.join(shared, "bucket"), f"{self.base}/members")

    def texts_of(self, wanted: DataFrame) -> DataFrame:
        """``wanted`` (set_key and further columns, stored) with the text of each set."""
        wanted = wanted.join(self.sets.select("set_key", "first_id"), "set_key")
        if wanted.count() <= BROADCAST_SETS:
            wanted = F.broadcast(wanted)
        return self.rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id")

    def blocks(self) -> DataFrame:
        """(set_key, family, parts, block) of every set that shares a bucket; ``parts`` counts the blocks of its family."""
        edges = self.members.filter("set_key != leader").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).distinct()
        family = connected_components(self.members.select(F.col("set_key").alias("node")), edges)
        family = stored(
            family.select(F.col("node").alias("set_key"), F.col("component").alias("family")).join(self.sets.select("set_key", "n"), "set_key"),
            f"{self.base}/families",
        )
        sizes = stored(
            family.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"), F.sum("n").alias("shingles")),
            f"{self.base}/family-sizes",
        )
        shared = 1 + (sizes.filter("parts = 1").agg(F.sum("shingles")).first()[0] or 0) * 2 // BLOCK_SHINGLES
        own = F.xxhash64("family", F.pmod(F.xxhash64("set_key"), F.col("parts")))
        return stored(
            family.join(sizes.drop("shingles"), "family").select(
                "set_key", "family", "parts", F.when(F.col("parts") > 1, own).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared))).alias("block")
            ),
            f"{self.base}/blocks",
        )

    def components(self) -> DataFrame:
        """(set_key, component) of every linked set."""
        blocks = self.blocks()
        texts = self.texts_of(blocks.select("set_key", "block"))
        links = stored(
            texts.groupBy("block").applyInArrow(_block_linker(self.shingle_words, self.threshold), "a long, b long"),
            f"{self.base}/links",
        )
        components = self.grouped(links, "first")
        cut = blocks.filter("parts > 1").select("set_key", "block")
        return components if cut.isEmpty() else self.join_blocks(self.members.join(cut, "set_key"), links, components)

    def join_blocks(self, members: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
        """Find the links between the blocks of families that were cut."""
        for i in itertools.count():
            left = self.unsettled(members, components, f"left-{i}")
            first = left.groupBy("bucket", "component").agg(F.min("set_key").alias("a"), F.first("leader").alias("b"))
            found = self.compare(first.filter("a != b"), f"first-{i}")
            if found.isEmpty():
                break
            links = links.unionByName(found)
            components = self.grouped(links, f"first-{i}")
        one, other = left.filter("outside").alias("one"), left.alias("other")
        pairs = one.join(other, "bucket").filter(
            (F.col("one.component") != F.col("other.component")) & (F.col("one.block") != F.col("other.block"))
            & (F.least("one.n", "other.n") * 100 >= F.greatest("one.n", "other.n") * self.threshold)
        )
        found = self.compare(pairs.select(F.col("one.set_key").alias("a"), F.col("other.set_key").alias("b")), "rest")
        return self.grouped(links.unionByName(found), "rest")

    def compare(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) that are linked."""
        pairs = stored(
            pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{self.base}/{name}-pairs"
        )
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), f"{self.base}/{name}-wanted")
        sets = stored(
            self.texts_of(wanted).select("set_key", "text").mapInArrow(_set_packer(self.shingle_words), "set_key long, shingles binary"),
            f"{self.base}/{name}-sets",
        )
        links = (
            pairs.join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left")), "a")
            .select("a", "b", "left", "right")
            .mapInArrow(_similar(self.threshold), "a long, b long")
        )
        return stored(links, f"{self.base}/{name}-links")

    def grouped(self, links: DataFrame, name: str) -> DataFrame:
        edges = stored(links.mapInArrow(_forest, "a long, b long"), f"{self.base}/{name}-forest")
        return stored(
            connected_components(edges.select(F.col("a").alias("node")), edges).withColumnRenamed("node", "set_key"),
            f"{self.base}/{name}-components",
        )

    def unsettled(self, members: DataFrame, components: DataFrame, name: str) -> DataFrame:
        """Members of the buckets that hold several components; ``outside`` marks those outside the largest."""
        labelled = stored(
            members.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")),
            f"{self.base}/{name}-labelled",
        )
        parts = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("part"))
        several = stored(
            parts.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("part", "component"))["component"].alias("largest"))
            .filter("parts > 1"),
            f"{self.base}/{name}-several",
        )
        return stored(
            labelled.join(several, "bucket").withColumn("outside", F.col("component") != F.col("largest")),
            f"{self.base}/{name}-unsettled",
        )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document that bears it.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    search = _Search(rows, shingle_words, threshold)
    linked = search.components().join(search.sets.select("set_key", "first_id"), "set_key")
    smallest = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), f"{search.base}/smallest")
    names = stored(
        search.sets.select("set_key", "first_id")
        .join(linked.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
        .select("set_key", F.coalesce("component_id", "first_id").alias("component_id")),
        f"{search.base}/names",
    )
    in_group = F.col("set_key").isNotNull()
    return search.sketches.select("doc_id", "n_shingles", "set_key").join(names, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(in_group, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
