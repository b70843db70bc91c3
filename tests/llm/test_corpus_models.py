"""Language, quality and benchmark-leak operators on texts made up for the test; models are judged on held-out rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from utxolake.llm.boosted_trees import BoostedTrees
from utxolake.llm.decontaminate import MIN_SIMILARITY, PassageIndex, align, benchmark_leaks
from utxolake.llm.language_id import fit_language_model, identify_languages, is_held_out
from utxolake.llm.quality import STATISTICS, fit_quality_model, quality_rules
from utxolake.llm.words import WordHasher

SYLLABLES = {"de": ["sch", "ung", "ein", "ü", "keit"], "fr": ["eau", "oi", "é", "tion", "que"], "en": ["th", "ing", "er", "ly", "wh"]}


def prose(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.choice([12, 60, 900])), lang) for i in range(450) for lang in [list(SYLLABLES)[i % 3]]]
    rows += [(1000, None, "de"), (1001, "", "de"), (1002, "12 34 !?", "fr"), (1003, prose(rng, "de"), None), (None, prose(rng, "fr"), "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = fit_language_model(docs.filter(~is_held_out(F.col("doc_id"))))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held_out = [(got[i].lang_pred, lang) for i, _, lang in rows[:450] if got[i].held_out]
    assert len(held_out) > 100 and np.mean([a == b for a, b in held_out]) > 0.97
    assert {(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)} == {("und", 0.0)}
    assert got[None].lang_pred == "fr" and got[None].held_out is False
    assert fit_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_trees_obey_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((np.sin(9 * x[:, 0]) - x[:, 1] + rng.normal(0, 0.3, 4000)) > 0).astype(int)
    model = BoostedTrees([-1, -1, 0]).fit(x[:3000], y[:3000])
    free = BoostedTrees([0, -1, 0]).fit(x[:3000], y[:3000])
    assert np.mean((free.score(x[3000:]) > 0.5) == y[3000:]) > 0.8
    for feature, falls in ((0, True), (1, True)):
        line = np.repeat(rng.random((50, 1, 3)), 200, axis=1)
        line[:, :, feature] = np.linspace(0, 1, 200)
        scores = model.score(line.reshape(-1, 3)).reshape(50, 200)
        assert (np.diff(scores, axis=1) <= 1e-12).all() == falls


def test_quality_statistics_and_verdict(spark):
    rng = random.Random(3)
    good = [prose(rng, "en", 50) for _ in range(200)]
    poor = [" ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in prose(rng, "en", 50).split()) for _ in range(200)]
    passage = "one two three four five six"
    special = [None, "", f"{passage}\n{passage}\n\n\n end of it", "Ünï cödé\x0bx", "a b c d e " * 20]
    docs = spark.createDataFrame(list(enumerate([*good, *poor, *special])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 2] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    got = {r.doc_id: r for r in quality_rules(docs, model).collect()}
    assert np.mean([got[i].kept == (i < 200) for i in range(0, 400, 2)]) > 0.97  # the ungraded half
    counts = [tuple(got[400 + k][s] for s in STATISTICS) for k in range(5)]
    assert counts == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (15, 51, 0, 1, 12), (3, 8, 0, 0, 0), (100, 100, 0, 0, 100)]
    assert all(got[400 + k].base_failed and not got[400 + k].kept for k in (0, 1, 2, 3, 4))
    assert fit_quality_model(docs, labels.limit(0)) is None
    assert quality_rules(docs.limit(0), None).count() == 0 and quality_rules(docs, None).filter("kept").count() > 300


def smith_waterman(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(4)
    a, b = rng.integers(2, 6, (80, 14)).astype(np.uint64), rng.integers(2, 6, (80, 21)).astype(np.uint64)
    scores, _ = align(a, b)
    assert scores.tolist() == [smith_waterman(x, y) for x, y in zip(a, b)]


def test_edited_leaks_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    items = [prose(rng, "en", n) for n in (10, 40, 40, 300)]
    docs = []
    for i in range(120):
        text, item = prose(rng, "en", rng.choice([5, 300])), i % 4
        if i < 80:
            words = items[item].split()
            for k in rng.sample(range(len(words)), len(words) // 8):  # one word in eight replaced, dropped or doubled
                words[k] = rng.choice(["edited", "", words[k] + " " + words[k]])
            text = f"{text} {' '.join(words).upper()} {text}"
        docs.append((i, text))
    docs += [(200, None), (201, ""), (202, "too short")]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark).collect()}
    assert got == {(i, i % 4) for i in range(80)}
    assert benchmark_leaks(table, benchmark.limit(0)).count() == 0 == benchmark_leaks(table.limit(0), benchmark).count()


@pytest.mark.parametrize("edit", ["every 5th replaced", "every 4th replaced", "word put in after every 2nd"])
def test_evenly_edited_leaks_are_found(spark, edit):
    """Made-up items; other documents hold them verbatim, so that no run of their words is rare."""
    rng = random.Random(7)
    items = [prose(rng, "en", n) for n in (20, 30, 40, 60)]

    def edited(text):
        words = text.split()
        if edit.startswith("every"):
            step = int(edit[6])
            return " ".join("edited" if k % step == step - 1 else w for k, w in enumerate(words))
        return " ".join(w + " edited" * (k % 2) for k, w in enumerate(words))

    docs = [(i, f"{prose(rng, 'en', 100)} {edited(items[i % 4]) if i < 40 else items[i % 4]} {prose(rng, 'en', 100)}") for i in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i % 4) for i in range(60)}


def test_long_documents_in_stretches_give_the_same_leaks():
    """Copies of made-up items lie at every distance from the borders of the stretches."""
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(400)]
    items = [" ".join(rng.choice(words, n)) for n in (12, 40, 64, 200)]
    index = PassageIndex(pa.table({"item_id": [0, 1, 2, 3], "text": items}))
    text = " ".join(" ".join(rng.choice(words, rng.integers(40, 90))) + " " + items[k % 4] for k in range(120))
    hashed = WordHasher()(np.frombuffer(text.encode(), dtype=np.uint8))
    whole = index.leaks(hashed, MIN_SIMILARITY, stretch=len(hashed))
    assert [similarity for _, similarity, _ in whole] == [1.0] * 4
    for stretch in (300, 1000, 4096):
        assert [leak[:2] for leak in index.leaks(hashed, MIN_SIMILARITY, stretch)] == [leak[:2] for leak in whole]
    for offset in range(0, 700, 37):  # a single copy, near a border or across it
        one = np.concatenate([hashed[:60].repeat(offset)[:offset] * np.uint64(3), index.passages[1], np.full(900, 5, dtype=np.uint64)])
        assert (1, 1.0) in [leak[:2] for leak in index.leaks(one, MIN_SIMILARITY, 300)]
