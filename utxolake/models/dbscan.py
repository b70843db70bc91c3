"""Exact density clustering (DBSCAN) of scaled feature vectors as Spark joins.

DBSCAN with radius ``eps`` and ``min_points`` (the point itself included):
a point is *core* when at least ``min_points`` rows lie within ``eps`` of it;
core points within ``eps`` of each other share a cluster; a non-core point
within ``eps`` of a core point is a *border* point of that cluster (of the
smallest such cluster label when it touches several); the rest is noise,
labelled -1.  The clusters of core points and the noise set are exactly
those of the textbook algorithm; only the choice among several clusters for a
border point, which the textbook algorithm leaves to visiting order, is fixed
here.

The plan never builds all pairs of a group:

1. **Weighted points.**  Rows with identical scaled vectors are one point
   with a weight (their count).  A value shared by a third of all rows is a
   single point, combined map-side by the aggregation.
2. **Fine cells** of side ``eps / sqrt(d)``: any two points in one cell are
   closer than ``eps``.  A cell holding ``min_points`` rows or more is
   therefore made of core points only, and its points form one connected
   piece; such cells need no distance computation at all.
3. **Neighbour cells from the data.**  Cells whose boxes lie within ``eps``
   are found one dimension at a time: each round extends a cell's candidate
   prefixes by the reachable offsets of the next coordinate, keeps the sum of
   squared box gaps within ``eps^2``, and semi-joins with the prefixes that
   actually occur.  Only occupied neighbours are ever produced; the grid's
   full neighbourhood (hundreds of thousands of offsets in eight dimensions)
   is never enumerated.
4. **Box bounds before points.**  The points of a cell are grouped in boxes of
   an eighth of its side, with the bounds of what they really span.  Where the
   farthest distance between two boxes is within ``eps``, the whole box counts;
   where the nearest exceeds ``eps``, it is skipped.  Points are compared only
   between boxes on the edge of the ``eps`` sphere, and only where the bounds
   left a question open: whether a point of a sparse cell is core, or whether
   two cells that no other cells connect belong together.
5. **Clusters** are connected components over cells holding core points,
   numbered 0, 1, ... in the order of their smallest cell.

Exact DBSCAN has no sub-quadratic bound in three or more dimensions, so
adversarial inputs (two huge, nearly touching sparse regions) still cost
point comparisons; these are spread over the cluster by the joins above.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.operators.graph import connected_components
from utxolake.session import run_dir
from utxolake.sinks.tables import stored

EPS = 0.5
MIN_POINTS = 5
#: Boxes along each side of a cell.
BOXES = 8


def standardize(df: DataFrame, columns: list[str], out: str = "x") -> DataFrame:
    """Add ``out``: the columns as one vector, centred and divided by the population std.

    A constant column (std 0) is only centred.  The means and deviations are
    one aggregate row (two numbers per column) brought to the driver.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    stats = df.agg(*aggs).first()
    parts = []
    for i, c in enumerate(columns):
        mean = stats[2 * i] or 0.0
        std = stats[2 * i + 1] or 0.0
        scale = std if std > 0 else 1.0
        parts.append((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale))
    return df.withColumn(out, F.array(*parts))


def _sum(terms: list[F.Column]) -> F.Column:
    return functools.reduce(operator.add, terms)


def _dist2(a: str, b: str, dims: int) -> F.Column:
    gaps = [F.col(a)[i] - F.col(b)[i] for i in range(dims)]
    return _sum([gap * gap for gap in gaps])


def _bounds(a: tuple[str, str], b: tuple[str, str], dims: int) -> tuple[F.Column, F.Column]:
    """Squared nearest and farthest distance between two boxes, each given by its lowest and highest corner."""
    over = [F.col(a[0])[i] - F.col(b[1])[i] for i in range(dims)]
    under = [F.col(b[0])[i] - F.col(a[1])[i] for i in range(dims)]
    near = [F.greatest(o, u, F.lit(0.0)) for o, u in zip(over, under)]
    far = [F.greatest(-o, -u) for o, u in zip(over, under)]
    return _sum([gap * gap for gap in near]), _sum([gap * gap for gap in far])


def _boxes(points: DataFrame, dims: int) -> DataFrame:
    """(other, box, lo, hi, box_w): what the points in each box of a cell span, and their number."""
    corner = lambda end: F.array(*[end(F.col("x")[i]) for i in range(dims)])
    return points.groupBy(F.col("cell").alias("other"), "box").agg(
        corner(F.min).alias("lo"), corner(F.max).alias("hi"), F.sum("w").alias("box_w")
    )


def neighbour_cells(query: DataFrame, targets: DataFrame, dims: int) -> DataFrame:
    """(cell, other): every occupied target cell whose box lies within eps of the query cell's box.

    Cells have side eps / sqrt(dims), so two boxes are within eps exactly when
    the sum over coordinates of max(|offset| - 1, 0)^2 is at most ``dims``;
    each offset therefore lies in [-reach, reach].  Includes the cell itself
    when it is a target.
    """
    reach = 1 + math.isqrt(dims)
    offsets = F.array(*[F.lit(i) for i in range(-reach, reach + 1)])
    cur = query.select("cell").distinct().select(
        "cell", F.lit(0).alias("gap2"), F.array().cast("array<bigint>").alias("prefix")
    )
    for k in range(dims):
        prefixes = targets.select(F.slice("cell", 1, k + 1).alias("prefix")).distinct()
        step = cur.select("cell", "gap2", "prefix", F.explode(offsets).alias("off"))
        gap = F.greatest(F.abs(F.col("off")) - 1, F.lit(0))
        cur = (
            step.withColumn("gap2", F.col("gap2") + gap * gap)
            .filter(F.col("gap2") <= dims)
            .select(
                "cell", "gap2",
                F.concat("prefix", F.array(F.element_at("cell", k + 1) + F.col("off"))).alias("prefix"),
            )
            .join(prefixes, "prefix", "left_semi")
        )
    return cur.select("cell", F.col("prefix").alias("other"))


def _within(probes: DataFrame, targets: DataFrame, dims: int, eps2: float) -> DataFrame:
    """The probes (x, other, box) with a target point (other, box, y) near enough in that box."""
    p, q = probes.alias("p"), targets.alias("q")
    same_box = (F.col("p.other") == F.col("q.other")) & (F.col("p.box") == F.col("q.box"))
    return p.join(q, same_box & (_dist2("p.x", "q.y", dims) <= eps2), "left_semi")


def dbscan(rows: DataFrame, key: str, vector: str, eps: float = EPS, min_points: int = MIN_POINTS) -> DataFrame:
    """(key, cluster, is_core) for every row of ``rows``; ``vector`` is an array<double> column.

    Rows with a null vector are noise.
    """
    spark = rows.sparkSession
    base = run_dir(spark, "dbscan")
    dims = len(rows.select(vector).filter(F.col(vector).isNotNull()).first()[0]) if not rows.isEmpty() else 1
    side = eps / math.sqrt(dims)
    eps2 = eps * eps
    s, small = repr(side), repr(side / BOXES)

    points = stored(
        rows.filter(F.col(vector).isNotNull())
        .groupBy(F.col(vector).alias("x"))
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("cell", F.expr(f"transform(x, v -> cast(floor(v / {s}) AS bigint))"))
        .withColumn("box", F.expr(f"transform(x, v -> cast(floor(v / {small}) AS bigint))")),
        f"{base}/points",
    )
    cells = stored(points.groupBy("cell").agg(F.sum("w").alias("cell_w")), f"{base}/cells")
    # one walk over all occupied cells serves the neighbour counts and the cell graph
    around = stored(neighbour_cells(cells, cells, dims), f"{base}/around")

    # core points: dense cells wholesale, sparse cells by counting neighbours
    sparse = points.join(cells.filter(F.col("cell_w") < min_points), "cell")
    near, far = _bounds(("x", "x"), ("lo", "hi"), dims)
    probes = stored(
        sparse.select("cell", "x")
        .join(around.filter(F.col("other") != F.col("cell")), "cell")
        .join(_boxes(points, dims), "other")
        .filter(near <= eps2)
        .select("x", "other", "box", "box_w", (far <= eps2).alias("whole")),
        f"{base}/probes",
    )
    known = stored(
        sparse.select("x", F.col("cell_w").alias("n"))
        .unionByName(probes.filter("whole").select("x", F.col("box_w").alias("n")))
        .groupBy("x").agg(F.sum("n").alias("n")),
        f"{base}/known",
    )
    others = points.select(F.col("cell").alias("other"), "box", F.col("x").alias("y"), F.col("w").alias("n"))
    partial = (
        probes.filter(~F.col("whole")).select("x", "other", "box")
        .join(known.filter(F.col("n") < min_points).select("x"), "x", "left_semi")
        .join(others, ["other", "box"])
        .filter(_dist2("x", "y", dims) <= eps2)
        .select("x", "n")
    )
    counts = known.unionByName(partial).groupBy("x").agg(F.sum("n").alias("n"))
    sparse_core = counts.filter(F.col("n") >= min_points).select("x")
    dense_core = points.join(cells.filter(F.col("cell_w") >= min_points), "cell").select("x")
    core = stored(
        points.join(sparse_core.unionByName(dense_core), "x", "left_semi").select("cell", "box", "x", "w"),
        f"{base}/core",
    )
    core_cells = core.select("cell").distinct()
    core_boxes = stored(_boxes(core, dims).drop("box_w"), f"{base}/core_boxes")
    core_y = core.select(F.col("cell").alias("other"), "box", F.col("x").alias("y"))

    # cells holding core points are linked by box bounds first
    pairs = (
        around.filter(F.col("cell") < F.col("other"))
        .join(core_cells, "cell", "left_semi")
        .join(core_cells.withColumnRenamed("cell", "other"), "other", "left_semi")
    )
    own_boxes = core_boxes.select(F.col("other").alias("cell"), F.col("box").alias("own_box"), F.col("lo").alias("own_lo"), F.col("hi").alias("own_hi"))
    near, far = _bounds(("own_lo", "own_hi"), ("lo", "hi"), dims)
    sure = pairs.join(own_boxes, "cell").join(core_boxes, "other").filter(far <= eps2).select("cell", "other").distinct()
    groups = stored(
        connected_components(
            core_cells.select(F.col("cell").alias("node")), sure.select(F.col("cell").alias("a"), F.col("other").alias("b"))
        ),
        f"{base}/groups",
    )
    # points decide only between cells that are still apart
    apart = (
        pairs.join(groups.select(F.col("node").alias("cell"), F.col("component").alias("a")), "cell")
        .join(groups.select(F.col("node").alias("other"), F.col("component").alias("b")), "other")
        .filter("a != b")
    )
    tested = (
        apart.join(own_boxes, "cell").join(core_boxes, "other").filter(near <= eps2)
        .select("a", "b", "cell", "own_box", "other", "box", "lo", "hi")
        .join(core.select("cell", F.col("box").alias("own_box"), "x"), ["cell", "own_box"])
        .filter(_bounds(("x", "x"), ("lo", "hi"), dims)[0] <= eps2)
        .select("a", "b", "x", "other", "box")
    )
    edges = _within(tested, core_y, dims, eps2).select("a", "b").distinct()
    merged = connected_components(groups.select(F.col("component").alias("node")), edges)
    comps = stored(
        groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component")
        .select("node", F.col("whole").alias("component")),
        f"{base}/components",
    )
    numbers = (
        comps.select("component").distinct().orderBy("component").rdd.zipWithIndex()
        .map(lambda t: (t[0][0], int(t[1])))
        .toDF("component array<bigint>, cluster int")
    )
    cell_cluster = stored(
        comps.join(numbers, "component").select(F.col("node").alias("cell"), "cluster"), f"{base}/cell_cluster"
    )

    # border points: non-core points of sparse cells within eps of a core point
    non_core = stored(sparse.join(core, "x", "left_anti").select("cell", "x"), f"{base}/non_core")
    own = non_core.join(cell_cluster, "cell").select("x", "cluster")
    near, far = _bounds(("x", "x"), ("lo", "hi"), dims)
    met = stored(
        non_core.join(around.filter(F.col("other") != F.col("cell")), "cell")
        .join(core_boxes, "other")
        .filter(near <= eps2)
        .join(cell_cluster.withColumnRenamed("cell", "other"), "other")
        .select("x", "other", "box", "cluster", (far <= eps2).alias("whole")),
        f"{base}/met",
    )
    by_box = met.filter("whole").select("x", "cluster")
    by_point = _within(met.filter(~F.col("whole")), core_y, dims, eps2).select("x", "cluster")
    border = own.unionByName(by_box).unionByName(by_point).groupBy("x").agg(F.min("cluster").alias("cluster"))

    labels = (
        core.join(cell_cluster, "cell").select("x", "cluster", F.lit(True).alias("is_core"))
        .unionByName(border.select("x", "cluster", F.lit(False).alias("is_core")))
    )
    return rows.select(key, F.col(vector).alias("x")).join(labels, "x", "left").select(
        key,
        F.coalesce(F.col("cluster"), F.lit(-1)).alias("cluster"),
        F.coalesce(F.col("is_core"), F.lit(False)).alias("is_core"),
    )
