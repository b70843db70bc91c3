"""The shuffle into shards: exact sizes, whole rows, and every outcome equally likely."""

from collections import Counter
from itertools import permutations
from math import comb

import numpy as np
import pytest

from utxolake.llm.sharding import hypergeometric, part_counts, shuffled_into_shards


@pytest.mark.parametrize("n, shards, parts", [(1000, 8, 7), (1001, 3, 2), (5, 8, 3), (1, 2, 1), (0, 4, 1)])
def test_sizes_slots_and_rows(spark, n, shards, parts):
    rows = [(i % 50, None if i % 9 == 0 else "text", i) for i in range(n)]
    docs = spark.createDataFrame(rows, "row long, shard string, slot long").repartition(parts)
    got = shuffled_into_shards(docs, shards).collect()
    assert Counter(tuple(r.document) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(shard, [])) for shard in range(shards)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hypergeometric_has_its_distribution():
    rng, n = np.random.default_rng(1), 20_000
    for good, bad, draws in [(5, 7, 4), (40, 3, 20), (1, 1, 1), (30, 200, 100)]:
        seen = Counter(hypergeometric(rng, good, bad, draws) for _ in range(n))
        for k in range(draws + 1):
            p = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
            assert abs(seen[k] / n - p) < 5 * (p * (1 - p) / n) ** 0.5 + 1e-4
    huge = [hypergeometric(rng, 3 * 10**10, 10**11, 10**9) for _ in range(200)]
    assert abs(np.mean(huge) / (10**9 * 3 / 13) - 1) < 1e-4


def test_counts_of_all_partitions_fit_together():
    part_rows, shard_rows = np.array([100, 0, 37, 1, 962]), [370, 365, 365]
    matrix = np.array([part_counts(part_rows, shard_rows, part, seed=3) for part in range(5)])
    assert (matrix >= 0).all()
    assert matrix.sum(axis=0).tolist() == shard_rows and matrix.sum(axis=1).tolist() == part_rows.tolist()


def test_every_split_of_rows_is_equally_likely():
    """Four rows in partitions of three and one go to two shards of two."""
    seen = Counter()
    for seed in range(6000):
        counts = [part_counts(np.array([3, 1]), [2, 2], part, seed) for part in range(2)]
        shards = []
        for part, own in enumerate(counts):
            dealt = np.repeat([0, 1], own)
            np.random.default_rng([seed, part]).shuffle(dealt)
            shards += dealt.tolist()
        seen[tuple(shards)] += 1
    assert set(seen) == set(permutations([0, 0, 1, 1]))
    assert all(abs(n - 1000) < 150 for n in seen.values())


def test_order_does_not_keep_neighbours_together(spark):
    got = shuffled_into_shards(spark.range(8000).coalesce(2), 4).collect()
    ids = [r.document.id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(ids, range(8000))[0, 1]) < 0.05
    assert np.mean(np.abs(np.diff(ids)) < 80) < 0.04
