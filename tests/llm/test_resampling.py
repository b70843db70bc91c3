"""Importance resampling against a plain calculation on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
from texts import odd_texts

from utxolake.llm import resampling
from utxolake.llm.resampling import resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets_of(text, buckets):
    return [zlib.crc32(word.encode()) % buckets for word in words(text)]


def plain(docs, target, percent, least, buckets=10_000):
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for bucket in buckets_of(text, buckets):
                out[bucket] += 1
        return out

    s, t = counts(text for _, text in docs), counts(target)
    S, T = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        own = buckets_of(text, buckets)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1]))
    drawn = able[: len(able) * percent // 100]
    rest = list(rows)
    for row in drawn:
        rest.remove(row)
    return sorted([(*row, i + 1) for i, row in enumerate(drawn)] + [(*row, None) for row in rest], key=str)


def assert_equal_to_plain(spark, docs, target, percent, least):
    frame = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, row string").repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampled(frame, wanted, percent=percent, least_words=least)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(docs, target, percent, least)


def test_odd_texts_repeated_rows_and_missing_ids(spark):
    texts = odd_texts()
    docs = list(enumerate(texts)) + [(5, texts[5]), (7, texts[9]), (None, texts[20]), (None, texts[6])] + [(3000, texts[30])] * 40
    assert_equal_to_plain(spark, docs, texts[40:60], 30, 5)


def test_draws_in_every_size(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(["sun", "moon", "tide", "rock", "x" * 70], k=rng.randrange(8)))) for i in range(200)]
    for percent in (0, 1, 100):
        assert_equal_to_plain(spark, docs, ["moon tide", None], percent, 2)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(empty, empty).count() == 0
    docs = [(1, "a b c " * 10), (2, None)]
    assert_equal_to_plain(spark, docs, [], 100, 20)


def test_long_texts_are_hashed_like_short_ones():
    text = ("Ab1 é日本 " + "w" * 90 + " . ") * 30_000 + "last"
    packed = resampling._bucket_lists(pa.array([None, text, "", "x"]), 10_000)
    assert [len(item) // 2 for item in packed] == [0, 90_001, 0, 1]
    own = [int.from_bytes(packed[1][i : i + 2], "little") for i in range(0, len(packed[1]), 2)]
    assert own == buckets_of(text, 10_000)


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(4)
    sea, land = ["tide", "wave", "salt", "harbour"], ["rock", "field", "tree", "hill"]
    docs = [(i, " ".join(rng.choices(sea if i % 10 == 0 else land, k=50))) for i in range(400)]
    drawn = resampled(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(" ".join(sea * 20),)], "text string"))
    assert {r.doc_id % 10 for r in drawn.filter("rank IS NOT NULL").collect()} == {0}
