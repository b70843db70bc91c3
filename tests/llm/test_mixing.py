"""Mixing to target weights on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

from utxolake.llm.mixing import mixed_documents, rake, sampled_to_targets


def test_raking_meets_all_marginals(spark, tmp_path):
    rng = random.Random(1)
    cells = spark.createDataFrame([(a, b, float(rng.randrange(1, 1000))) for a in "pqr" for b in "xyz"], "a string, b string, tokens double")
    targets = {"a": {"p": 0.5, "q": 0.3, "r": 0.2}, "b": {"x": 0.1, "y": 0.1, "z": 0.8}}
    tables = {k: spark.createDataFrame(list(t.items()), f"{k} string, target double") for k, t in targets.items()}
    raked = rake(cells, tables, str(tmp_path / "rounds")).collect()
    for k, target in targets.items():
        for value, share in target.items():
            assert sum(r.weight for r in raked if r[k] == value) == pytest.approx(share, rel=0.002)
    # raking keeps the odds ratios of the cells
    tokens, weight = ({(r.a, r.b): r[c] for r in rows} for c, rows in (("tokens", cells.collect()), ("weight", raked)))
    odds = lambda t: t["p", "x"] * t["q", "y"] / t["p", "y"] / t["q", "x"]
    assert odds(weight) == pytest.approx(odds(tokens), rel=1e-6)


def test_sample_follows_the_targets(spark):
    docs = spark.range(40000).selectExpr("id AS doc_id", "if(id % 10 = 0, 'small', 'large') AS source", "'text' AS text")
    target = spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, target double")
    mixed = sampled_to_targets(docs, {"source": F.col("source")}, F.lit(1.0), F.col("doc_id"), {"source": target})
    got = {r.source: r["count"] for r in mixed.filter("mixing.sampled").groupBy("source").count().collect()}
    assert got["small"] == 4000 and abs(got["large"] - 4000) < 300


def test_a_tiny_category_hardly_changes_the_sample(spark):
    docs = spark.range(20000).selectExpr(
        "id AS doc_id", "repeat('text ', 20) AS text", "if(id % 4 = 0, 'de', 'en') AS lang", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    odd = spark.createDataFrame([(-1, "a rare text", None, None)], "doc_id long, text string, lang string, source string")
    drawn = [{r.doc_id for r in mixed_documents(d).filter("mixing.sampled").collect()} for d in (docs, docs.union(odd))]
    assert len(drawn[0]) > 10000 and -1 in drawn[1]
    assert len(drawn[0] ^ drawn[1]) < 0.01 * len(drawn[0])


def test_small_cells_are_taken_whole_and_the_others_meet_the_targets(spark):
    docs = spark.range(60000).selectExpr("id AS doc_id", "if(id < 50, 'rare', if(id % 3 = 0, 'a', 'b')) AS source", "if(id % 5 = 0, 'x', 'y') AS lang")
    targets = {
        "source": spark.createDataFrame([("rare", 0.002), ("a", 0.499), ("b", 0.499)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "lang string, target double"),
    }
    mixed = sampled_to_targets(docs, {k: F.col(k) for k in targets}, F.lit(1.0), F.col("doc_id"), targets)
    got = {(r.source, r.lang): r.p for r in mixed.groupBy("source", "lang").agg(F.sum("mixing.probability").alias("p")).collect()}
    size = sum(got.values())
    assert size > 50 / 0.002 and sum(p for (source, _), p in got.items() if source == "rare") == pytest.approx(50)
    assert sum(p for (source, _), p in got.items() if source == "a") == pytest.approx((size - 50) / 2, rel=0.003)
    assert sum(p for (_, lang), p in got.items() if lang == "x") == pytest.approx(0.3 * size, rel=0.003)


def test_odd_rows(spark):
    rows = [(1, "some text", None, "a", 1), (1, "some text", None, "a", 1), (None, "some text", "", None, 1), (2, None, "en", "a", 1), (3, "", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "mixing"]
    got = mixed.select("doc_id", "mixing.*").collect()
    assert len(got) == 5 and all(0 <= r.probability <= 1 for r in got)
    assert not any(r.sampled for r in got if r.tokens == 0)
    assert mixed_documents(docs.limit(0)).count() == 0
