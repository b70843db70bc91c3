"""Near-duplicate groups against all-pairs brute force on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from utxolake.llm import near_dedup
from utxolake.llm.near_dedup import near_duplicates
from utxolake.llm.superminhash import SuperMinHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows, n):
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group[root(i)] = root(j)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        smallest[root(i)] = min(d, smallest.get(root(i), d))
    return {(d, len(sets[i]), smallest[root(i)], d == smallest[root(i)]) for i, (d, _) in enumerate(rows)}


def groups_of(n, links):
    group = list(range(n))
    for i, j in links:
        group = [group[i] if g == group[j] else g for g in group]
    return [group.index(g) for g in group]


def made_up_corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 3, 15])):  # near copies on both sides of the threshold
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), "", None, " \n\t", "one", "ONE", "one two", "x" * 3000, "ä b c", "ä b c"]
    texts.append(" ".join(word() for _ in range(30000)))
    return list(enumerate(texts))


def result(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(spark, n):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs, shingle_words=n)) == brute_force(rows, n)


@pytest.mark.parametrize("broadcast_sets", [0, 1000])
def test_families_cut_into_blocks_lose_no_link(spark, monkeypatch, broadcast_sets):
    """Chains of texts in which only neighbours are similar, with blocks too small for any of them."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 250)
    monkeypatch.setattr(near_dedup, "BROADCAST_SETS", broadcast_sets)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(40)]
    rows += [(100 + i, text) for i, text in made_up_corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs, shingle_words=2)) == brute_force(rows, 2)


def test_block_links_connect_like_all_pairs():
    rng = np.random.default_rng(8)
    for _ in range(300):
        pool = rng.integers(0, 1 << 63, 14, dtype=np.uint64)
        sets = [np.unique(rng.choice(pool, rng.integers(5, 12), replace=False)) for _ in range(rng.integers(0, 12))]
        bands = rng.integers(0, 2, (len(sets), 3), dtype=np.uint64)
        mates = [(i, j) for i in range(len(sets)) for j in range(i) if (bands[i] == bands[j]).any()]
        shared = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i, j in mates}
        links = [(i, j) for (i, j), k in shared.items() if 100 * k >= 60 * (len(sets[i]) + len(sets[j]) - k)]
        found = near_dedup._linked_pairs(sets, bands, 60)
        assert {tuple(sorted(p, reverse=True)) for p in found} <= set(links)
        assert groups_of(len(sets), found) == groups_of(len(sets), links)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(1, text, 7), (1, text, 7), (None, text, 7), (None, "only null ids here", 7), (2, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(1, 1, True), (1, 1, True), (2, 2, True)]
    assert {(r.component_id, r.kept) for r in got if r.doc_id is None} == {(1, False), (None, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    sign = SuperMinHash()
    for size, shared in ((30, 24), (2000, 1000)):
        estimates = []
        for _ in range(60):
            items = rng.integers(0, 1 << 63, 2 * size - shared, dtype=np.uint64)
            estimates.append(np.mean(sign(items[:size]) == sign(items[size - shared :])))
        assert abs(np.mean(estimates) - shared / (2 * size - shared)) < 0.03
