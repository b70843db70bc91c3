"""The corpus pipeline over stored sample tables."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from utxolake.llm.language_id import is_held_out


def test_stages_keep_columns_and_only_remove_rows(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf0001)
        out.write.parquet(str(tmp_path / str(i)))
        out = spark.read.parquet(str(tmp_path / str(i)))
        assert 0 < out.count() <= docs.count(), name
        if i < 4:
            assert out.columns == docs.columns and out.subtract(docs).isEmpty()
        else:
            assert {r.doc_id for r in out.collect()} == {r.doc_id for r in docs.collect()}
        docs = out


def test_stages_accept_empty_tables(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name


def test_near_duplicates_with_missing_and_repeated_ids(spark, tmp_path):
    text = {name: " ".join(f"{name}{k}" for k in range(60)) for name in "abcdef"}
    rows = [
        (1, text["a"]), (None, text["a"]), (None, text["b"]),  # a copy without an id, and a clean text without one
        (2, text["c"]), (3, text["c"]), (3, text["d"]),  # one id, a copy and a clean text
        (4, text["e"]), (4, text["e"]), (None, text["f"]), (None, text["f"]), (None, text["f"] + " more"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[0]) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(1, "a"), (None, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]


def test_texts_in_no_known_language_are_dropped(spark, sf001):
    """The rows without a language are made up: random letters, digits and markup."""
    rng = random.Random(5)
    letters = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(20)]
    digits = [" ".join(str(rng.randrange(10**6)) for _ in range(80)) + " x" for _ in range(20)]
    markup = ["".join(rng.choices(["<td class='c'>", "</td>", "a[i] = 0;", "} "], k=60)) for _ in range(20)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").filter(r"text RLIKE '\\p{L}'")
    junk = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(letters + digits + markup)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(junk), sf001).select("doc_id").collect()
    assert sum(r.doc_id < 0 for r in kept) <= 3
    assert sum(r.doc_id >= 0 for r in kept) >= 0.98 * docs.count()


def test_language_limit_comes_from_all_unseen_documents(spark):
    """Made-up scores: one in 80 of the unseen documents scores 0.6, the others 0.9."""
    unseen = [r.id for r in spark.range(20_000).filter(is_held_out(F.col("id"))).collect()]
    scores = {i: 0.9 if k % 80 else 0.6 for k, i in enumerate(unseen)}
    rows = [((i, "en"), ("en", scores.get(i, 0.1))) for i in range(20_000)]
    predicted = spark.createDataFrame(rows, "document struct<doc_id long, lang string>, prediction struct<lang_pred string, score double>")
    assert corpus_pipeline.lowest_language_score(predicted, 2) == pytest.approx(0.5 + corpus_pipeline.LANGUAGE_LIMIT * 0.1)


def test_stages_keep_columns_with_clashing_names(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "*", "1 AS row", "2 AS _cell", "3 AS _tokens", "4 AS mixing", "5 AS key", "6 AS listed", "7 AS special", "8 AS document"
    )
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        assert out.select("row", "_cell", "_tokens", "mixing", "key", "listed", "special", "document").distinct().count() == 1
