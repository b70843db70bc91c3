"""Spend-graph jobs against DuckDB statements and brute-force Python versions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows, spark_rows
from rows import coinbase, frame, outs, spend, tx
from utxolake.operators import graph
from utxolake.operators.graph import connected_components, spend_edges, taint_haircut, taint_hops
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.plans import forensics as G

EDGE_SQL = INGESTED_CTES_SQL + """
SELECT i.txid AS to_txid, i.prev_txid AS from_txid, coalesce(o.sat, 0) AS v, o.address,
       t.equal_output AND t.coinjoin_score > 0.5 AS mixing
FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout JOIN txs t ON t.txid = i.txid
"""
ORDER_SQL = "SELECT txid, min(height) AS h, min(tx_pos) AS p FROM (" + \
    "SELECT * FROM chain_txs WHERE txid IS NOT NULL QUALIFY row_number() OVER " + \
    "(PARTITION BY txid ORDER BY height, tx_pos) = 1) GROUP BY txid"


def test_spend_edges(spark, sf001):
    assert_same(G.spend_edges_job(spark, sf001), sf001, G.SPEND_EDGES_SQL)


def test_taint_hops(spark, sf001):
    assert_same(G.taint_hops_job(spark, sf001), sf001, G.TAINT_HOPS_SQL)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {n: (c, size[c]) for n, c in comp.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_address_clusters_brute_force(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, rows = duck_rows(folder, EDGE_SQL)
    by_tx = defaultdict(set)
    for r in rows:
        if r["address"] is not None and not r["mixing"]:
            by_tx[r["to_txid"]].add(r["address"])
    nodes = set().union(*by_tx.values()) if by_tx else set()
    pairs = [(a, b) for addrs in by_tx.values() for a in addrs for b in addrs if a < b]
    want = _union_find(pairs, nodes)
    got = {r["address"]: (r["cluster"], r["size"]) for r in spark_rows(G.addr_clusters_job(spark, folder))}
    assert got == want


def test_connected_components_long_chain(spark):
    # a path graph needs many rounds of plain label propagation
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "a string, b string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"n0000", "lonely"}
    assert sum(1 for v in got.values() if v == "n0000") == n


def test_taint_haircut_brute_force(spark, sf001):
    _, hop_rows = duck_rows(sf001, G.TAINT_HOPS_SQL)
    hop = {r["txid"]: r["hop"] for r in hop_rows}
    _, rows = duck_rows(sf001, EDGE_SQL)
    _, order_rows = duck_rows(sf001, ORDER_SQL)
    order = {r["txid"]: (r["h"], r["p"]) for r in order_rows}
    ins = defaultdict(list)
    for r in rows:
        ins[r["to_txid"]].append((r["from_txid"], r["v"]))
    taint = {}
    for tx in sorted(hop, key=lambda t: order[t]):
        if hop[tx] == 0:
            taint[tx] = 1.0
            continue
        total = sum(v for _, v in ins[tx])
        num = sum(v * taint.get(p, 0.0) for p, v in ins[tx] if p in hop and order[p] < order[tx])
        taint[tx] = num / total if total else 0.0
    got = {r.txid: (r.hop, r.taint) for r in G.taint_haircut_job(spark, sf001).collect()}
    assert set(got) == set(hop)
    for tx, (h, t) in got.items():
        assert h == hop[tx]
        assert t == pytest.approx(taint[tx], abs=1e-9)


def test_taint_waits_for_the_last_parent(spark):
    """Made-up transactions: the last one is paid by a seed directly and over two others."""
    rows = [
        tx("seed", [coinbase()], outs(100, 100), pos=0),
        tx("clean", [coinbase()], outs(100, 300), pos=1),
        tx("half", [spend("seed", 0), spend("clean", 0)], outs(200), pos=2),
        tx("quarter", [spend("half", 0), spend("clean", 1)], outs(300), pos=3),
        tx("last", [spend("seed", 1), spend("quarter", 0)], outs(400), pos=4),
    ]
    txs = frame(spark, rows)
    edges = spend_edges(txs)
    hops = taint_hops(edges, txs.filter("txid = 'seed'"), 3)
    taint = {r["txid"]: r["taint"] for r in taint_haircut(txs, edges, hops).collect()}
    assert taint == pytest.approx({"seed": 1.0, "half": 0.5, "quarter": 0.2, "last": (100 + 300 * 0.2) / 400})


def test_components_have_fewer_links_each_round(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "run_dir", lambda _, purpose: str(tmp_path / purpose))
    links = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(spark.range(2001).withColumnRenamed("id", "node"), links)
    assert found.filter("component = 0").count() == 2001
    written = [spark.read.parquet(str(path)).count() for path in (tmp_path / "components").glob("round-*")]
    assert sum(written) < 6 * 2000
