"""The filter of hashes, and samples that don't depend on partitioning."""

from pyspark.sql import functions as F

from utxolake.llm.bitmap import marked_members
from utxolake.llm.samples import labelled_sample


def test_no_member_is_missed_and_few_others_pass(spark, tmp_path):
    rows = spark.range(20_000)
    members = rows.filter("id < 5000").select(F.xxhash64("id").alias("hash"))
    marked = marked_members(rows, F.xxhash64("id"), members, str(tmp_path / "some"), bits=1 << 20)
    passed = {r.id for r in marked.filter("listed").collect()}
    assert marked.count() == 20_000 and set(range(5000)) <= passed and len(passed) < 5400
    assert marked_members(rows, F.xxhash64("id"), members.limit(0), str(tmp_path / "none")).filter("listed").count() == 0


def test_sample_is_the_same_under_any_partitioning(spark):
    rows = spark.range(30_000).selectExpr("id", "CASE WHEN id % 10 = 0 THEN 'rare' WHEN id % 10 < 9 THEN 'usual' END AS label", "id * 2 AS first")
    samples = [labelled_sample(rows.repartition(n), "label", "id", 500).collect() for n in (3, 7)]
    assert sorted(samples[0]) == sorted(samples[1]) and len(samples[0]) == 1000
    assert labelled_sample(rows.filter("label = 'rare'"), "label", "id", 5000).count() == 3000
    assert labelled_sample(rows.limit(0), "label", "id", 5).count() == 0
