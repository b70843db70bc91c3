"""Model feature table, train/test split and scaling statistics.

Features are column expressions over the ingested transactions, computed in
one ``select``: six ratios (0 when the divisor is 0 or a side is missing),
UTC time parts from epoch seconds, flags as 0/1, ``has_change`` computed
before missing fee, fee rate and change index are read as 0.

The split is a hash of the txid, not a random draw: a row is in the test
split when ``md5(txid || '42') < '33333333'`` (one fifth of the hash space).
It is repeatable under any partitioning and applies the same rule to every
class, so both classes are split 80/20.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import MIXING_SCORE_THRESHOLD
from utxolake.functions.timeparts import epoch_seconds, is_weekend, utc_hour, utc_weekday
from utxolake.operators.ingest import INGESTED_CTES_SQL, ingested_from
from utxolake.sources.tables import FEE_SCENARIOS, read_table

SPLIT_SALT = "42"
TEST_HASH_BOUND = "33333333"

# Feature columns of each model.
COINJOIN_FEATURES = [
    "vsize", "inputs_count", "outputs_count", "feerate", "io_ratio",
    "fee_per_input", "fee_per_output", "weight_to_size_ratio",
]
FEERATE_FEATURES = [
    "inputs_count", "outputs_count", "vsize", "hour", "day_of_week", "is_weekend",
    "is_rbf_int", "io_ratio", "weight_to_size_ratio",
]
CLUSTER_FEATURES = [
    "vsize", "inputs_count", "outputs_count", "feerate", "coinjoin_score", "io_ratio",
    "fee_per_input", "weight_to_size_ratio",
]
ANOMALY_FEATURES = [
    "vsize", "inputs_count", "outputs_count", "feerate", "fee", "io_ratio",
    "fee_per_input", "fee_per_output",
]

FEATURE_COLUMNS = [
    "txid", "vsize", "inputs_count", "outputs_count", "fee", "feerate", "coinjoin_score",
    "likely_change_index", "fee_per_input", "fee_per_output", "io_ratio", "size_per_input",
    "size_per_output", "weight_to_size_ratio", "hour", "day_of_week", "is_weekend",
    "is_rbf_int", "equal_output_int", "has_change",
]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0 or either side is null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def feerate_readback(df: DataFrame) -> Column:
    """Stored fee rate, else fee / vsize when computable."""
    return F.coalesce(
        F.col("feerate"),
        F.when(F.col("fee").isNotNull() & (F.col("vsize") > 0), F.col("fee").cast("double") / F.col("vsize")),
    )


def engineer_features(txs: DataFrame, *more: Column) -> DataFrame:
    """One feature row per ingested transaction, with the columns ``more`` at its end."""
    secs = epoch_seconds(F.col("ts"))
    dow = utc_weekday(secs)
    fee, ins, outs = F.col("fee"), F.col("inputs_count"), F.col("outputs_count")
    return txs.select(
        "txid",
        "vsize",
        "inputs_count",
        "outputs_count",
        F.coalesce(fee, F.lit(0)).cast("bigint").alias("fee"),
        F.coalesce(feerate_readback(txs), F.lit(0.0)).alias("feerate"),
        "coinjoin_score",
        F.coalesce(F.col("likely_change_index"), F.lit(0)).cast("int").alias("likely_change_index"),
        safe_ratio(fee, ins).alias("fee_per_input"),
        safe_ratio(fee, outs).alias("fee_per_output"),
        safe_ratio(ins, outs).alias("io_ratio"),
        safe_ratio(F.col("vsize"), ins).alias("size_per_input"),
        safe_ratio(F.col("vsize"), outs).alias("size_per_output"),
        safe_ratio(F.col("weight"), F.col("size")).alias("weight_to_size_ratio"),
        utc_hour(secs).alias("hour"),
        dow.alias("day_of_week"),
        is_weekend(dow).cast("int").alias("is_weekend"),
        F.coalesce(F.col("is_rbf").cast("int"), F.lit(0)).alias("is_rbf_int"),
        F.coalesce(F.col("equal_output").cast("int"), F.lit(0)).alias("equal_output_int"),
        F.col("likely_change_index").isNotNull().cast("int").alias("has_change"),
        *more,
    )


def mixing_label_col() -> Column:
    return (F.col("equal_output_int") == 1) & (F.col("coinjoin_score") > MIXING_SCORE_THRESHOLD)


def is_test_row(txid: Column | None = None) -> Column:
    """True for rows of the test split (one fifth of the md5 space of txid || salt)."""
    txid = F.col("txid") if txid is None else txid
    return F.md5(F.concat(txid, F.lit(SPLIT_SALT))) < F.lit(TEST_HASH_BOUND)


def with_split(features: DataFrame) -> DataFrame:
    """Add ``split`` ('train' / 'test') and ``label`` (mixing label)."""
    return features.withColumn("split", F.when(is_test_row(), "test").otherwise("train")).withColumn(
        "label", mixing_label_col()
    )


def split_counts(features: DataFrame) -> DataFrame:
    return with_split(features).groupBy("split", "label").agg(F.count(F.lit(1)).alias("count"))


def scaler_stats(features: DataFrame, columns: list[str] = COINJOIN_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature over the train rows."""
    train = with_split(features).filter(F.col("split") == "train")
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {pairs}) AS (feature, mean, std)"))


def scenario_features(scenarios: DataFrame) -> DataFrame:
    """Feature rows for hypothetical transactions (inputs, outputs, vsize, time)."""
    secs = epoch_seconds(F.col("at"))
    dow = utc_weekday(secs)
    return scenarios.select(
        "scenario_id", "inputs", "outputs", "vsize",
        F.floor(F.col("vsize") * 1.1).cast("int").alias("size"),
        (F.col("vsize") * 4).cast("int").alias("weight"),
        F.lit(4.0).alias("weight_to_size_ratio"),
        safe_ratio(F.col("inputs"), F.col("outputs")).alias("io_ratio"),
        F.lit(1).alias("is_rbf_int"),
        utc_hour(secs).alias("hour"),
        dow.alias("day_of_week"),
        is_weekend(dow).cast("int").alias("is_weekend"),
    )


def log_target(features: DataFrame) -> DataFrame:
    """ln(1 + feerate) for positive fee rates, and its inverse."""
    return features.filter(F.col("feerate") > 0).select(
        "txid", F.log1p("feerate").alias("target"), F.expm1(F.log1p("feerate")).alias("back")
    )


# -- jobs ---------------------------------------------------------------------

def features_from(spark: SparkSession, folder: str) -> DataFrame:
    return engineer_features(ingested_from(spark, folder))


def features_job(spark: SparkSession, folder: str) -> DataFrame:
    return features_from(spark, folder).select(*FEATURE_COLUMNS)


def split_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_counts(features_from(spark, folder))


def scaler_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return scaler_stats(features_from(spark, folder))


def scenario_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_features(read_table(spark, folder, FEE_SCENARIOS))


def log_target_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_target(features_from(spark, folder))


# -- DuckDB statements --------------------------------------------------------

FEATURES_CTE_SQL = INGESTED_CTES_SQL + """
, feats AS (
  SELECT txid, vsize, inputs_count, outputs_count, CAST(coalesce(fee, 0) AS BIGINT) AS fee,
    coalesce(feerate, 0.0) AS feerate, coinjoin_score,
    CAST(coalesce(likely_change_index, 0) AS INTEGER) AS likely_change_index,
    coalesce(CAST(fee AS DOUBLE) / nullif(inputs_count, 0), 0.0) AS fee_per_input,
    coalesce(CAST(fee AS DOUBLE) / nullif(outputs_count, 0), 0.0) AS fee_per_output,
    coalesce(CAST(inputs_count AS DOUBLE) / nullif(outputs_count, 0), 0.0) AS io_ratio,
    coalesce(CAST(vsize AS DOUBLE) / nullif(inputs_count, 0), 0.0) AS size_per_input,
    coalesce(CAST(vsize AS DOUBLE) / nullif(outputs_count, 0), 0.0) AS size_per_output,
    coalesce(CAST(weight AS DOUBLE) / nullif(size, 0), 0.0) AS weight_to_size_ratio,
    CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
    CAST(isodow(ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS day_of_week,
    CAST(isodow(ts AT TIME ZONE 'UTC') >= 6 AS INTEGER) AS is_weekend,
    CAST(coalesce(is_rbf, false) AS INTEGER) AS is_rbf_int,
    CAST(coalesce(equal_output, false) AS INTEGER) AS equal_output_int,
    CAST(likely_change_index IS NOT NULL AS INTEGER) AS has_change
  FROM txs)
"""

FEATURES_SQL = FEATURES_CTE_SQL + "SELECT * FROM feats"

SPLIT_COUNTS_SQL = FEATURES_CTE_SQL + """
SELECT CASE WHEN md5(txid || '42') < '33333333' THEN 'test' ELSE 'train' END AS split,
       equal_output_int = 1 AND coinjoin_score > 0.5 AS label, count(*) AS count
FROM feats GROUP BY 1, 2
"""

SCALER_STATS_SQL = FEATURES_CTE_SQL + """
, tr AS (SELECT * FROM feats WHERE md5(txid || '42') >= '33333333')
SELECT 'vsize' AS feature, avg(vsize) AS mean, stddev_pop(vsize) AS std FROM tr
UNION ALL SELECT 'inputs_count', avg(inputs_count), stddev_pop(inputs_count) FROM tr
UNION ALL SELECT 'outputs_count', avg(outputs_count), stddev_pop(outputs_count) FROM tr
UNION ALL SELECT 'feerate', avg(feerate), stddev_pop(feerate) FROM tr
UNION ALL SELECT 'io_ratio', avg(io_ratio), stddev_pop(io_ratio) FROM tr
UNION ALL SELECT 'fee_per_input', avg(fee_per_input), stddev_pop(fee_per_input) FROM tr
UNION ALL SELECT 'fee_per_output', avg(fee_per_output), stddev_pop(fee_per_output) FROM tr
UNION ALL SELECT 'weight_to_size_ratio', avg(weight_to_size_ratio), stddev_pop(weight_to_size_ratio) FROM tr
"""

SCENARIO_FEATURES_SQL = """
SELECT scenario_id, inputs, outputs, vsize, CAST(floor(vsize * 1.1) AS INTEGER) AS size,
       CAST(vsize * 4 AS INTEGER) AS weight, 4.0 AS weight_to_size_ratio,
       coalesce(CAST(inputs AS DOUBLE) / nullif(outputs, 0), 0.0) AS io_ratio, 1 AS is_rbf_int,
       CAST(hour("at" AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(isodow("at" AT TIME ZONE 'UTC') - 1 AS INTEGER) AS day_of_week,
       CAST(isodow("at" AT TIME ZONE 'UTC') >= 6 AS INTEGER) AS is_weekend
FROM fee_scenarios
"""

LOG_TARGET_SQL = FEATURES_CTE_SQL + """
SELECT txid, ln(1 + feerate) AS target, exp(ln(1 + feerate)) - 1 AS back FROM feats WHERE feerate > 0
"""
