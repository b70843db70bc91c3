"""Append-if-absent table writes.

A stored table keyed by ``key`` only ever grows: a load first keeps one row
per key within itself (the first by ``order_by``), then drops keys already
stored (left anti join against the stored table) and appends the rest as new
Parquet files.  Rerunning a load adds nothing and never rewrites stored rows.
The anti join shuffles the load and the stored keys only (a narrow
projection of the stored table), and Spark adds a runtime bloom filter on the
stored side when the load is selective.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from utxolake.session import run_dir


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing has been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def first_per_key(df: DataFrame, key: str, order_by: list[str] | None) -> DataFrame:
    if not order_by:
        return df.dropDuplicates([key])
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def absent_rows(df: DataFrame, stored: DataFrame | None, key: str, order_by=None) -> DataFrame:
    """Rows of ``df`` (one per key) whose key is not in ``stored``."""
    rows = first_per_key(df.filter(F.col(key).isNotNull()), key, order_by)
    if stored is None:
        return rows
    return rows.join(stored.select(key), key, "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str,
               order_by: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet."""
    stored = read_stored(spark, path)
    new = absent_rows(df, stored, key, order_by)
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new_large(spark: SparkSession, df: DataFrame, path: str, key: str) -> None:
    """Like :func:`append_new`, for rows that are much larger than their keys."""
    once_per_key(df, key, read_stored(spark, path)).write.mode("append").option("compression", "zstd").parquet(path)


def once_per_key(df: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """One row per key of ``df`` that is not in ``known``; rows whose key comes once are not shuffled for it.

    Keys that come more than once or are known are looked up first, from the keys alone.
    """
    base = run_dir(df.sparkSession, "keys")
    rows = df.filter(F.col(key).isNotNull())
    keys = rows.groupBy(key).count()
    if known is not None:
        old = stored(keys.select(key).join(known.select(key), key, "left_semi"), f"{base}/known")
        rows, keys = rows.join(old, key, "left_anti"), keys.join(old, key, "left_anti")
    repeated = stored(keys.filter("count > 1").select(key), f"{base}/repeated")
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a fresh folder in the shared folder) and read it back.

    Iterative jobs use this to cut the lineage between rounds: unlike an eager
    ``checkpoint()``, the result is computed once and read back as columnar
    files, so later steps read only the columns they use.  Hashes written as
    hexadecimal text take half the space with Zstandard, but don't shrink with
    Parquet's default compression.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_by(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``keys``: joins on exactly these keys don't shuffle the table again."""
    spark = df.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"stored_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    return spark.table(name)
