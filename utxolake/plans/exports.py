"""Exports and ad-hoc SQL over the ledger tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from utxolake.operators.ingest import INGESTED_CTES_SQL, ingested_from
from utxolake.plans.reports import heuristic_table
from utxolake.plans.temporal import temporal_analysis
from utxolake.session import run_dir
from utxolake.sinks.delimited import REPORT_SEP, TABLE_SEP, read_delimited, write_delimited
from utxolake.sources.tables import register_tables

HEURISTIC_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("heuristic", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("pct", T.DoubleType()),
    ]
)


def csv_export(spark: SparkSession, txs: DataFrame, out_dir: str) -> DataFrame:
    """Export the temporal bins (',') and the heuristic table (';'); re-read the latter.

    Columns requested but absent are skipped (``avg_fee_rate`` below is not a
    column of the bins and is left out of the file).
    """
    temporal_path = os.path.join(out_dir, "temporal_analysis")
    heur_path = os.path.join(out_dir, "heuristic_table")
    write_delimited(
        temporal_analysis(txs), temporal_path, TABLE_SEP,
        columns=["bin_start", "label", "tx_count", "avg_fee", "avg_fee_rate", "avg_size",
                 "avg_inputs", "avg_outputs", "coinjoin_pct", "rbf_pct"],
    )
    write_delimited(heuristic_table(txs), heur_path, REPORT_SEP, columns=["heuristic", "count", "pct"])
    return read_delimited(spark, heur_path, HEURISTIC_TABLE_SCHEMA, REPORT_SEP)


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_export(spark, ingested_from(spark, folder), run_dir(spark, "export"))


def run_sql(spark: SparkSession, folder: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL with named parameters (``:name``) over the registered ledger tables.

    The stored tables are registered as views under their own names, plus
    ``transactions``: the ingested table.  Parameters are bound by Spark, never
    spliced into the text.
    """
    register_tables(spark, folder)
    ingested_from(spark, folder).createOrReplaceTempView("transactions")
    return spark.sql(sql, args=args or {})


# Sample caller query: fee totals per block in a height range, above a minimum fee.
SAMPLE_PARAM_SQL = """
SELECT t.block_height, count(*) AS txs, sum(t.fee) AS fees
FROM transactions t
WHERE t.block_height BETWEEN :lo AND :hi AND t.fee >= :min_fee
GROUP BY t.block_height
"""


def sql_params_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql(spark, folder, SAMPLE_PARAM_SQL, {"lo": 0, "hi": 1_000_000, "min_fee": 1})


CSV_EXPORT_SQL = INGESTED_CTES_SQL + """
, c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE is_rbf) AS c1, count(*) FILTER (WHERE equal_output) AS c2,
        count(*) FILTER (WHERE coinjoin_score > 0.7) AS c3,
        count(*) FILTER (WHERE coinjoin_score = 1.0) AS c4 FROM txs)
SELECT 'RBF Enabled' AS heuristic, c1 AS count, round(100.0 * c1 / n, 2) AS pct FROM c
UNION ALL SELECT 'Equal Output', c2, round(100.0 * c2 / n, 2) FROM c
UNION ALL SELECT 'CoinJoin Score > 0.7', c3, round(100.0 * c3 / n, 2) FROM c
UNION ALL SELECT 'CoinJoin Score = 1.0', c4, round(100.0 * c4 / n, 2) FROM c
"""

SQL_PARAMS_SQL = INGESTED_CTES_SQL + """
SELECT block_height, count(*) AS txs, CAST(sum(fee) AS BIGINT) AS fees FROM txs
WHERE block_height BETWEEN 0 AND 1000000 AND fee >= 1 GROUP BY block_height
"""
