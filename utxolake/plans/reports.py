"""Descriptive reports over the ingested transactions.

Global figures are single aggregations (partial aggregates per task, one tiny
final merge).  Shares of the whole use the total as a scalar subquery instead
of an unpartitioned window, so no step gathers rows into one partition; where
a report already groups the rows, the total is summed from the groups, whose
shuffle the subquery reuses, instead of counting the transactions again.
Exact percentiles use Spark's ``percentile``, whose buffer holds a count per
distinct value, not the rows; histograms compute a bin index per row with
arithmetic and count per bin, never a range join against the bin table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.ingest import INGESTED_CTES_SQL, ingested_from
from utxolake.session import run_dir
from utxolake.sinks.delimited import REPORT_SEP, TABLE_SEP, write_delimited

SCORE_BINS = 50
SIZE_BINS = 100
HIGH_SCORE = 0.7
TOP_PATTERNS = 15


def flag(c: str) -> Column:
    """A boolean column with null read as false."""
    return F.coalesce(F.col(c), F.lit(False))


def overview(txs: DataFrame) -> DataFrame:
    return txs.agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("block_height").alias("min_height"),
        F.max("block_height").alias("max_height"),
        F.countDistinct("block_height").alias("blocks"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    ).withColumn("tx_per_block", F.try_divide(F.col("tx_count").cast("double"), F.col("blocks").cast("double")))


def io_patterns(txs: DataFrame, k: int = TOP_PATTERNS) -> DataFrame:
    """Top ``k`` (inputs_count, outputs_count) patterns with share of all rows and a label."""
    groups = txs.groupBy("inputs_count", "outputs_count").agg(F.count(F.lit(1)).alias("count"))
    top = groups.orderBy(F.col("count").desc(), "inputs_count", "outputs_count").limit(k)
    return top.select(
        "inputs_count",
        "outputs_count",
        F.concat(F.col("inputs_count").cast("string"), F.lit("→"), F.col("outputs_count").cast("string")).alias("label"),
        "count",
        (F.col("count") * 100.0 / groups.select(F.sum("count")).scalar()).alias("pct"),
    )


def heuristic_report(txs: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return txs.agg(
        F.count_if(flag("is_rbf")).alias("rbf_count"),
        F.try_divide(F.count_if(flag("is_rbf")) * 100.0, n).alias("rbf_pct"),
        F.count_if(flag("equal_output")).alias("equal_count"),
        F.try_divide(F.count_if(flag("equal_output")) * 100.0, n).alias("equal_pct"),
        F.avg("coinjoin_score").alias("score_mean"),
        F.percentile("coinjoin_score", 0.5).alias("score_median"),
        F.max("coinjoin_score").alias("score_max"),
        F.count_if(F.col("coinjoin_score") > HIGH_SCORE).alias("above_07"),
        F.count_if(F.col("coinjoin_score") == 1.0).alias("equal_1"),
    )


def heuristic_table(txs: DataFrame) -> DataFrame:
    """Four labelled rows (RBF, equal output, score > 0.7, score = 1.0) with count and share."""
    counts = txs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flag("is_rbf")).alias("c1"),
        F.count_if(flag("equal_output")).alias("c2"),
        F.count_if(F.col("coinjoin_score") > HIGH_SCORE).alias("c3"),
        F.count_if(F.col("coinjoin_score") == 1.0).alias("c4"),
    )
    rows = counts.select(
        "n",
        F.expr(
            "stack(4, 'RBF Enabled', c1, 'Equal Output', c2, "
            "'CoinJoin Score > 0.7', c3, 'CoinJoin Score = 1.0', c4) AS (heuristic, count)"
        ),
    )
    return rows.select(
        "heuristic",
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.col("count") * 100.0, F.col("n").cast("double")).alias("pct"),
    )


def general_table(txs: DataFrame) -> DataFrame:
    """Nine general statistics as (metric, value) rows, values unrounded."""
    s = txs.agg(
        F.count(F.lit(1)).cast("double").alias("total"),
        F.countDistinct("block_height").cast("double").alias("blocks"),
        F.min("block_height").cast("double").alias("lo"),
        F.max("block_height").cast("double").alias("hi"),
        F.avg("inputs_count").alias("ins"),
        F.avg("outputs_count").alias("outs"),
        F.avg("size").alias("size"),
        F.avg("vsize").alias("vsize"),
    )
    return s.select(
        F.expr(
            "stack(9, 'total_transactions', total, 'distinct_blocks', blocks, 'min_block', lo, "
            "'max_block', hi, 'tx_per_block', try_divide(total, blocks), 'inputs_per_tx', ins, "
            "'outputs_per_tx', outs, 'mean_size', size, 'mean_vsize', vsize) AS (metric, value)"
        )
    )


def flag_split(txs: DataFrame) -> DataFrame:
    """(flag, value, count) for RBF and equal output; always four rows."""
    c = txs.agg(
        F.count_if(flag("is_rbf")).alias("rt"),
        F.count_if(~flag("is_rbf")).alias("rf"),
        F.count_if(flag("equal_output")).alias("et"),
        F.count_if(~flag("equal_output")).alias("ef"),
    )
    return c.select(
        F.expr(
            "stack(4, 'is_rbf', true, rt, 'is_rbf', false, rf, "
            "'equal_output', true, et, 'equal_output', false, ef) AS (flag, value, count)"
        )
    ).select("flag", "value", F.col("count").cast("bigint").alias("count"))


def bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin of ``x`` in [lo, lo + bins*width]; the top edge falls in the last bin.

    The arithmetic guess is corrected by one against the same ``lo + b*width``
    edges the report prints, so a value on an edge lands where the printed
    bounds say.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    left = lo + guess * width
    nxt = lo + (guess + 1) * width
    fixed = (
        F.when(x < left, guess - 1)
        .when((x >= nxt) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return F.when(width > 0, fixed).otherwise(F.lit(0))


def equal_width_histogram(values: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins from min to max (per ``group``).

    ``group`` names a few measures, not a key of the data.  Returns
    (group?, bin, left, right, count) with every bin present.  Two
    passes: min/max per group (a tiny table joined back by broadcast - one
    row per group), then a count per (group, bin).
    """
    keys = [group] if group else []
    v = values.filter(F.col(value).isNotNull())
    if group:
        stats = v.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        binned = v.join(F.broadcast(stats), group)
    else:
        stats = v.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        binned = v.withColumn("lo", stats.select("lo").scalar()).withColumn("hi", stats.select("hi").scalar())
    lo = F.col("lo").cast("double")
    width = (F.col("hi").cast("double") - lo) / bins
    counts = binned.groupBy(*keys, bin_index(F.col(value).cast("double"), lo, width, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    frame = stats.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        frame.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (lo + F.col("bin") * width).alias("left"),
            (lo + F.col("bin") * width + width).alias("right"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def score_hist(txs: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Histogram of mixing scores, bins above 0.7 flagged, median on every row."""
    hist = equal_width_histogram(txs.select("coinjoin_score"), "coinjoin_score", bins)
    median = txs.select(F.percentile("coinjoin_score", 0.5)).scalar()
    return hist.select(
        "bin", "left", "right", "count", (F.col("left") > HIGH_SCORE).alias("high"), median.alias("median")
    )


def measures(txs: DataFrame) -> DataFrame:
    """(measure, value) rows for size and vsize."""
    return txs.select(F.expr("stack(2, 'size', size, 'vsize', vsize) AS (measure, value)"))


def size_p95(txs: DataFrame) -> DataFrame:
    return txs.agg(
        F.percentile("size", 0.95).alias("size_p95"),
        F.percentile("vsize", 0.95).alias("vsize_p95"),
    )


def size_hist(txs: DataFrame, bins: int = SIZE_BINS, cut: float = 0.95) -> DataFrame:
    """Histograms of size and vsize with values above the 95th percentile dropped."""
    m = measures(txs)
    p = m.groupBy("measure").agg(F.percentile("value", cut).alias("p"))
    kept = m.join(F.broadcast(p), "measure").filter(F.col("value") <= F.col("p")).select("measure", "value")
    return equal_width_histogram(kept, "value", bins, group="measure")


def block_timeline(txs: DataFrame) -> DataFrame:
    per_block = txs.groupBy("block_height").agg(F.count(F.lit(1)).alias("tx_count"))
    blocks = per_block.select(F.count(F.lit(1))).scalar()
    return per_block.select("block_height", "tx_count", blocks.alias("blocks"))


def thresholds(txs: DataFrame) -> DataFrame:
    return txs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("coinjoin_score") > 0.5).alias("above_05"),
        F.count_if(F.col("coinjoin_score") > HIGH_SCORE).alias("above_07"),
        F.count_if(F.col("coinjoin_score") == 1.0).alias("equal_1"),
        F.count_if(flag("equal_output") & (F.col("coinjoin_score") > 0.5)).alias("coinjoin_label"),
    )


# Reports of the full descriptive analysis and the delimiter each is exported with.
DESCRIPTIVE_REPORTS = {
    "overview": (overview, TABLE_SEP),
    "io_patterns": (io_patterns, REPORT_SEP),
    "heuristic_report": (heuristic_report, TABLE_SEP),
    "heuristic_table": (heuristic_table, REPORT_SEP),
    "general_table": (general_table, REPORT_SEP),
    "flag_split": (flag_split, TABLE_SEP),
    "score_hist": (score_hist, TABLE_SEP),
    "size_hist": (size_hist, TABLE_SEP),
    "size_p95": (size_p95, TABLE_SEP),
    "block_timeline": (block_timeline, TABLE_SEP),
    "thresholds": (thresholds, TABLE_SEP),
}


def descriptive_report(spark: SparkSession, txs: DataFrame, out_dir: str) -> DataFrame:
    """Compute every descriptive report, export each as delimited text, list the files.

    The ingested table is persisted once so the reports share one scan.
    """
    txs = txs.persist()
    rows = []
    try:
        for name, (fn, sep) in DESCRIPTIVE_REPORTS.items():
            path = os.path.join(out_dir, name)
            result = fn(txs)
            write_delimited(result, path, sep)
            rows.append((name, path, sep, spark.read.option("header", True).option("sep", sep).csv(path).count()))
    finally:
        txs.unpersist()
    return spark.createDataFrame(rows, "report string, path string, sep string, rows bigint")


# -- jobs ---------------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(ingested_from(spark, folder))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the ingested chain_txs of a folder."
    return run


overview_job = _job(overview)
io_patterns_job = _job(io_patterns)
heuristic_report_job = _job(heuristic_report)
heuristic_table_job = _job(heuristic_table)
general_table_job = _job(general_table)
flag_split_job = _job(flag_split)
score_hist_job = _job(score_hist)
size_hist_job = _job(size_hist)
size_p95_job = _job(size_p95)
block_timeline_job = _job(block_timeline)
thresholds_job = _job(thresholds)


def descriptive_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive_report(spark, ingested_from(spark, folder), run_dir(spark, "descriptive"))


# -- DuckDB statements --------------------------------------------------------

OVERVIEW_SQL = INGESTED_CTES_SQL + """
SELECT count(*) AS tx_count, min(block_height) AS min_height, max(block_height) AS max_height,
       count(DISTINCT block_height) AS blocks, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) / count(DISTINCT block_height) AS tx_per_block
FROM txs
"""

IO_PATTERNS_SQL = INGESTED_CTES_SQL + """
SELECT inputs_count, outputs_count,
       CAST(inputs_count AS VARCHAR) || '→' || CAST(outputs_count AS VARCHAR) AS label,
       count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM txs) AS pct
FROM txs GROUP BY 1, 2 ORDER BY count DESC, inputs_count, outputs_count LIMIT 15
"""

HEURISTIC_REPORT_SQL = INGESTED_CTES_SQL + """
SELECT count(*) FILTER (WHERE is_rbf) AS rbf_count,
       100.0 * count(*) FILTER (WHERE is_rbf) / count(*) AS rbf_pct,
       count(*) FILTER (WHERE equal_output) AS equal_count,
       100.0 * count(*) FILTER (WHERE equal_output) / count(*) AS equal_pct,
       avg(coinjoin_score) AS score_mean, quantile_cont(coinjoin_score, 0.5) AS score_median,
       max(coinjoin_score) AS score_max,
       count(*) FILTER (WHERE coinjoin_score > 0.7) AS above_07,
       count(*) FILTER (WHERE coinjoin_score = 1.0) AS equal_1
FROM txs
"""

HEURISTIC_TABLE_SQL = INGESTED_CTES_SQL + """
, c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE is_rbf) AS c1, count(*) FILTER (WHERE equal_output) AS c2,
        count(*) FILTER (WHERE coinjoin_score > 0.7) AS c3,
        count(*) FILTER (WHERE coinjoin_score = 1.0) AS c4 FROM txs)
SELECT 'RBF Enabled' AS heuristic, c1 AS count, 100.0 * c1 / n AS pct FROM c
UNION ALL SELECT 'Equal Output', c2, 100.0 * c2 / n FROM c
UNION ALL SELECT 'CoinJoin Score > 0.7', c3, 100.0 * c3 / n FROM c
UNION ALL SELECT 'CoinJoin Score = 1.0', c4, 100.0 * c4 / n FROM c
"""

GENERAL_TABLE_SQL = INGESTED_CTES_SQL + """
, s AS (SELECT count(*) AS total, count(DISTINCT block_height) AS blocks, min(block_height) AS lo,
        max(block_height) AS hi, avg(inputs_count) AS ins, avg(outputs_count) AS outs,
        avg(size) AS sz, avg(vsize) AS vs FROM txs)
SELECT 'total_transactions' AS metric, CAST(total AS DOUBLE) AS value FROM s
UNION ALL SELECT 'distinct_blocks', blocks FROM s
UNION ALL SELECT 'min_block', lo FROM s
UNION ALL SELECT 'max_block', hi FROM s
UNION ALL SELECT 'tx_per_block', total / blocks FROM s
UNION ALL SELECT 'inputs_per_tx', ins FROM s
UNION ALL SELECT 'outputs_per_tx', outs FROM s
UNION ALL SELECT 'mean_size', sz FROM s
UNION ALL SELECT 'mean_vsize', vs FROM s
"""

FLAG_SPLIT_SQL = INGESTED_CTES_SQL + """
SELECT 'is_rbf' AS flag, true AS value, count(*) FILTER (WHERE is_rbf) AS count FROM txs
UNION ALL SELECT 'is_rbf', false, count(*) FILTER (WHERE NOT coalesce(is_rbf, false)) FROM txs
UNION ALL SELECT 'equal_output', true, count(*) FILTER (WHERE equal_output) FROM txs
UNION ALL SELECT 'equal_output', false, count(*) FILTER (WHERE NOT coalesce(equal_output, false)) FROM txs
"""

SCORE_HIST_SQL = INGESTED_CTES_SQL + """
, s AS (SELECT min(coinjoin_score) AS lo, max(coinjoin_score) AS hi,
        (max(coinjoin_score) - min(coinjoin_score)) / 50 AS w,
        quantile_cont(coinjoin_score, 0.5) AS med FROM txs WHERE coinjoin_score IS NOT NULL),
b AS (SELECT CAST(g.b AS INTEGER) AS bin, s.lo + g.b * s.w AS l, s.lo + g.b * s.w + s.w AS r, s.hi, s.w, s.med
      FROM s, range(50) g(b))
SELECT b.bin, b.l AS "left", b.r AS "right",
       (SELECT count(*) FROM txs t WHERE t.coinjoin_score IS NOT NULL AND (
          (b.w = 0 AND b.bin = 0) OR
          (b.w > 0 AND t.coinjoin_score >= b.l AND (t.coinjoin_score < b.r OR (b.bin = 49 AND t.coinjoin_score <= b.hi)))
       )) AS count,
       b.l > 0.7 AS high, b.med AS median
FROM b
"""

SIZE_P95_SQL = INGESTED_CTES_SQL + """
SELECT quantile_cont(size, 0.95) AS size_p95, quantile_cont(vsize, 0.95) AS vsize_p95 FROM txs
"""

SIZE_HIST_SQL = INGESTED_CTES_SQL + """
, m AS (SELECT 'size' AS measure, size AS value FROM txs UNION ALL SELECT 'vsize', vsize FROM txs),
p AS (SELECT measure, quantile_cont(value, 0.95) AS p FROM m GROUP BY measure),
k AS (SELECT m.measure, m.value FROM m JOIN p ON p.measure = m.measure WHERE m.value <= p.p),
s AS (SELECT measure, CAST(min(value) AS DOUBLE) AS lo, CAST(max(value) AS DOUBLE) AS hi,
      (CAST(max(value) AS DOUBLE) - min(value)) / 100 AS w FROM k GROUP BY measure),
b AS (SELECT s.measure, CAST(g.b AS INTEGER) AS bin, s.lo + g.b * s.w AS l, s.lo + g.b * s.w + s.w AS r,
      s.hi, s.w FROM s, range(100) g(b))
SELECT b.measure, b.bin, b.l AS "left", b.r AS "right",
       (SELECT count(*) FROM k WHERE k.measure = b.measure AND (
          (b.w = 0 AND b.bin = 0) OR
          (b.w > 0 AND k.value >= b.l AND (k.value < b.r OR (b.bin = 99 AND k.value <= b.hi)))
       )) AS count
FROM b
"""

BLOCK_TIMELINE_SQL = INGESTED_CTES_SQL + """
SELECT block_height, count(*) AS tx_count, (SELECT count(DISTINCT block_height) FROM txs) AS blocks
FROM txs GROUP BY block_height
"""

THRESHOLDS_SQL = INGESTED_CTES_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE coinjoin_score > 0.5) AS above_05,
       count(*) FILTER (WHERE coinjoin_score > 0.7) AS above_07,
       count(*) FILTER (WHERE coinjoin_score = 1.0) AS equal_1,
       count(*) FILTER (WHERE equal_output AND coinjoin_score > 0.5) AS coinjoin_label
FROM txs
"""
