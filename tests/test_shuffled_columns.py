"""What is shuffled: measures and keys, not whole transactions, documents or ids (all rows are made up for the tests)."""

import re

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from rows import coinbase, frame, outs, spend, tx
from utxolake.models import pipelines
from utxolake.operators import layering
from utxolake.plans import transactions
from utxolake.sinks import tables
from utxolake.streaming import blocks


def shuffled(df):
    """Names of the columns that the exchanges of a plan take in."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return {name for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan) for name in re.findall(r"(\w+)#", columns)}


def test_block_batches_shuffle_no_inputs_and_outputs(spark):
    rows = [tx("a", [coinbase()], outs(50, 30)), tx("b", [spend("a", 0)], outs(40), pos=1), tx("a", [coinbase()], outs(1), pos=2)]
    ingested = blocks.ingested_batch(frame(spark, rows), None, None)
    assert {"vin", "vout"}.isdisjoint(shuffled(ingested)) and "txid" in shuffled(ingested)
    assert {(r.txid, r.fee, r.outputs_count) for r in ingested.collect()} == {("a", 0, 2), ("b", 10, 1)}


def test_missing_heuristics_shuffle_no_inputs_and_outputs(spark):
    rows = [tx("a", [spend("x", 0, 1)], outs(5, 5)), tx("a", [spend("x", 0)], outs(5), pos=1), tx("b", [coinbase()], outs(5), pos=2)]
    found = transactions.heuristics_of(frame(spark, rows), spark.createDataFrame([("a",), ("a",), ("c",)], "txid string"))
    assert {"vin", "vout"}.isdisjoint(shuffled(found)) and "txid" in shuffled(found)
    assert [(r.txid, r.is_rbf, r.equal_output, r.notes) for r in found.collect()] == [("a", True, True, "")]


def test_texts_are_shuffled_only_for_repeated_keys(spark, tmp_path):
    texts = spark.createDataFrame([(1, "one"), (2, "two"), (None, "none")], "key int, text string")
    assert "text" not in shuffled(tables.once_per_key(texts, "key"))
    path = str(tmp_path / "texts")
    for rows in (texts, texts.unionByName(texts).unionByName(spark.createDataFrame([(3, "three")] * 2, texts.schema))):
        tables.append_new_large(spark, rows, path, "key")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "one"), (2, "two"), (3, "three")]


def test_ways_of_money_are_kept_as_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layering, "run_dir", lambda _, purpose: str(tmp_path / purpose))
    rows = [
        tx("s", [coinbase()], outs(5, 6), height=1), tx("a", [spend("s", 0)], outs(5), height=2),
        tx("b", [spend("s", 1)], outs(6), height=3), tx("t", [spend("a", 0), spend("b", 0)], outs(11), height=4),
    ]
    assert [tuple(r) for r in layering.layering(frame(spark, rows)).collect()] == [("s", "t", 2, 11, 1, 4)]
    assert {kind for _, kind in spark.read.parquet(f"{tmp_path}/layering/links").dtypes} == {"bigint"}


def test_restarts_of_clustering_share_the_scaled_rows(spark, monkeypatch):
    kept = []

    class Counted(KMeans):
        def _fit(self, dataset):
            kept.append(dataset.storageLevel.useMemory)
            return super()._fit(dataset)

    spec = pipelines.ModelSpec("groups", ["x"], lambda: Counted(k=2, seed=1))
    monkeypatch.setattr(pipelines, "kmeans_spec", lambda seed=0: spec)
    rows = spark.range(40).select((F.col("id") % 2 * 100 + F.col("id") / 40).alias("x"))
    pipelines.fit_kmeans(rows, restarts=3)
    assert kept == [True] * 3
