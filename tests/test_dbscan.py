"""Density clustering against a brute-force all-pairs DBSCAN."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from utxolake.models import dbscan as D
from utxolake.models import jobs as J
from utxolake.models.dbscan import EPS, MIN_POINTS, dbscan, neighbour_cells, standardize
from utxolake.models.features import CLUSTER_FEATURES


def brute_dbscan(X: np.ndarray, eps: float, m: int):
    """(core flags, core component per row or -1, adjacent core components per row)."""
    n = len(X)
    adj = np.zeros((n, n), dtype=bool)
    for i in range(0, n, 512):
        d = X[i:i + 512, None, :] - X[None, :, :]
        adj[i:i + 512] = (d * d).sum(-1) <= eps * eps
    core = adj.sum(1) >= m
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    idx = np.flatnonzero(core)
    for i in idx:
        for j in np.flatnonzero(adj[i] & core):
            ri, rj = find(i), find(int(j))
            if ri != rj:
                parent[max(ri, rj)] = min(ri, rj)
    comp = np.full(n, -1)
    for i in idx:
        comp[i] = find(i)
    near = [set(comp[np.flatnonzero(adj[i] & core)]) for i in range(n)]
    return core, comp, near


def check_against_brute(got: dict, X: np.ndarray, keys: list, eps=EPS, m=MIN_POINTS):
    core, comp, near = brute_dbscan(X, eps, m)
    to_spark = {}
    for i, k in enumerate(keys):
        cluster, is_core = got[k]
        assert is_core == bool(core[i]), f"core flag of {k}"
        if core[i]:
            assert to_spark.setdefault(comp[i], cluster) == cluster, f"core partition at {k}"
    assert len(set(to_spark.values())) == len(to_spark), "two brute clusters share one label"
    assert sorted(to_spark.values()) == list(range(len(to_spark))), "labels are 0..k-1"
    for i, k in enumerate(keys):
        cluster, _ = got[k]
        if core[i]:
            continue
        if near[i]:
            assert cluster == min(to_spark[c] for c in near[i]), f"border {k}"
        else:
            assert cluster == -1, f"noise {k}"


def _rows(spark, X):
    data = [(f"r{i:05d}", [float(v) for v in row]) for i, row in enumerate(X)]
    return spark.createDataFrame(data, "key string, x array<double>")


def test_synthetic_shapes(spark):
    rng = np.random.default_rng(7)
    d = 8
    blob = rng.normal(0, 0.08, (60, d))                      # one dense blob
    hot = np.tile(np.full(d, 3.0), (40, 1))                  # one value repeated by many rows
    chain = np.array([[5.0 + 0.3 * i] + [0.0] * (d - 1) for i in range(12)])  # thin chain, sparse cells
    pair = np.array([[10.0] * d, [10.1] * d])                # too few to be core
    bridge = np.array([[-4.0] * d] * 4 + [[-4.0 + 0.45 / np.sqrt(d)] * d] + [[-4.0 + 0.9 / np.sqrt(d)] * d] * 4)
    lonely = rng.uniform(-30, 30, (15, d))                   # noise
    X = np.vstack([blob, hot, chain, pair, bridge, lonely])
    got = {r["key"]: (r["cluster"], r["is_core"]) for r in dbscan(_rows(spark, X), "key", "x").collect()}
    assert len(got) == len(X)
    check_against_brute(got, X, [f"r{i:05d}" for i in range(len(X))])


def test_border_between_two_clusters(spark):
    # two groups of four identical points, a middle point within eps of both but core to neither side
    d = 2
    a = np.array([[0.0, 0.0]] * 4)
    b = np.array([[0.8, 0.0]] * 4)
    mid = np.array([[0.4, 0.0]])
    X = np.vstack([a, b, mid])
    got = {r["key"]: (r["cluster"], r["is_core"]) for r in dbscan(_rows(spark, X), "key", "x").collect()}
    # the middle point sees 9 points: it is core and joins both groups
    check_against_brute(got, X, [f"r{i:05d}" for i in range(len(X))])
    X2 = np.vstack([a[:3], b[:3], mid])
    got2 = {r["key"]: (r["cluster"], r["is_core"]) for r in dbscan(_rows(spark, X2), "key", "x").collect()}
    check_against_brute(got2, X2, [f"r{i:05d}" for i in range(len(X2))])


def test_null_vectors_are_noise(spark):
    df = spark.createDataFrame([("a", None), ("b", [0.0, 0.0])], "key string, x array<double>")
    got = {r["key"]: (r["cluster"], r["is_core"]) for r in dbscan(df, "key", "x").collect()}
    assert got == {"a": (-1, False), "b": (-1, False)}


def test_neighbour_cells_match_enumeration(spark):
    rng = np.random.default_rng(3)
    d = 3
    cells = {tuple(int(v) for v in rng.integers(-4, 5, d)) for _ in range(120)}
    df = spark.createDataFrame([(list(c),) for c in cells], "cell array<bigint>")
    got = {(tuple(r["cell"]), tuple(r["other"])) for r in neighbour_cells(df, df, d).collect()}
    want = set()
    for a in cells:
        for b in cells:
            gap = sum(max(abs(x - y) - 1, 0) ** 2 for x, y in zip(a, b))
            if gap <= d:
                want.add((a, b))
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ml_dbscan_matches_brute_force(spark, data_root, name):
    folder = f"{data_root}/{name}"
    feats = J._features(spark, folder)
    scaled = standardize(feats.select("txid", *CLUSTER_FEATURES), CLUSTER_FEATURES)
    rows = scaled.select("txid", "x").collect()
    keys = [r["txid"] for r in rows]
    X = np.array([r["x"] for r in rows], dtype=float)
    got = {r["txid"]: (r["cluster"], r["is_core"]) for r in J.ml_dbscan_job(spark, folder).collect()}
    assert set(got) == set(keys)
    check_against_brute(got, X, keys)
    sizes = defaultdict(int)
    for c, _ in got.values():
        sizes[c] += 1
    assert len(sizes) > 1


def test_dbscan_plan_has_no_python_in_distance_work(spark, sf001):
    out = J.ml_dbscan_job(spark, sf001)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert out.filter(F.col("cluster") < -1).isEmpty()


def test_points_are_not_compared_where_boxes_are_enough(spark, monkeypatch):
    compared, within = [], D._within

    def counted(probes, *rest):
        compared.append(probes.count())
        return within(probes, *rest)

    monkeypatch.setattr(D, "_within", counted)
    X = np.random.default_rng(5).uniform(0, 4, (4000, 2))
    assert {r["cluster"] for r in dbscan(_rows(spark, X), "key", "x").collect()} == {0}
    assert compared == [0, 0]
