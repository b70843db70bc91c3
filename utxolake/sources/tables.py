"""Reading the ledger's stored tables.

The campaign lands each table as Parquet named ``<table>.parquet`` in one
folder.  Reads never infer anything beyond the Parquet schema; column pruning
and filter pushdown reach the scan because every job selects and filters
declaratively on top of these readers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHAIN_TXS = "chain_txs"
BLOCK_HEADERS = "block_headers"
POOL_POLLS = "pool_polls"
INGEST_LOG = "ingest_log"
SAMPLING_RANGES = "sampling_ranges"
ERAS = "eras"
FEE_SCENARIOS = "fee_scenarios"

#: Files that a stream takes in one micro-batch.
FILES_PER_BATCH = 100

LEDGER_TABLES = (
    CHAIN_TXS,
    BLOCK_HEADERS,
    POOL_POLLS,
    INGEST_LOG,
    SAMPLING_RANGES,
    ERAS,
    FEE_SCENARIOS,
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a stored table, be it a single file or a folder of files."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may name a file, a plain path only a folder


def register_tables(spark: SparkSession, folder: str, names=LEDGER_TABLES) -> list[str]:
    """Register the stored tables as temporary views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
