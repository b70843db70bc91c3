"""How outputs are used over time.

Script types, change paid back to a spent address, the age of unspent value, and
mixed outputs that were given away by spending them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxolake.functions.heuristics import heuristic_columns, mixing_label, valued_sats
from utxolake.functions.money import to_sat
from utxolake.functions.timeparts import utc_month_start, utc_year
from utxolake.operators.graph import spend_edges
from utxolake.operators.ingest import INGESTED_CTES_SQL
from utxolake.plans.transactions import ledger_from


def script_type_trend(txs: DataFrame) -> DataFrame:
    """Per month and script type: outputs, their value, and their shares of the month."""
    outputs = txs.select(utc_month_start(F.col("block_time")).alias("month"), F.explode("vout").alias("o"))
    sums = outputs.groupBy("month", F.coalesce("o.scriptPubKey.type", F.lit("unknown")).alias("script_type")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum(F.coalesce(to_sat(F.col("o.value")), F.lit(0))).alias("value_sat")
    )
    month = Window.partitionBy("month")  # a row per script type

    def share(column: str):
        return F.try_divide(F.col(column) * 100.0, F.sum(column).over(month).cast("double"))

    return sums.withColumns({"output_pct": share("outputs"), "value_pct": share("value_sat")})


def change_address_reuse(txs: DataFrame) -> DataFrame:
    """Per year: likely change outputs, those with a known input address, and those paid back to one.

    Input addresses are first narrowed to one row per transaction, so the join
    gives each change output a single partner.
    """
    valued = F.filter("vout", lambda o: o["value"].isNotNull())
    index = heuristic_columns()["likely_change_index"]
    change = txs.select("txid", utc_year(F.col("block_time")).alias("year"), index.alias("i"), valued.alias("valued")).filter(
        "i IS NOT NULL"
    ).select("txid", "year", F.get("valued", F.col("i"))["scriptPubKey"]["address"].alias("address"))
    spent = spend_edges(txs).filter("address IS NOT NULL").groupBy(F.col("to_txid").alias("txid")).agg(
        F.collect_set("address").alias("spent")  # at most one entry per input of the transaction
    )
    joined = change.join(spent, "txid", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("change_outputs"),
        F.count("spent").alias("judged"),
        F.count_if(F.array_contains("spent", F.col("address"))).alias("reused"),
    ).withColumn("reused_pct", F.try_divide(F.col("reused") * 100.0, F.col("judged").cast("double")))


def utxo_age(txs: DataFrame) -> DataFrame:
    """(month, age_months, unspent_outputs, value_sat, value_pct): unspent value by age at the end of each month.

    A sweep over events: outputs add to their month's stock when they are
    created and leave it when they are first spent.  They are summed up per pair
    of these two months at once, so everything after works on months alone, and
    the running total of a stock is its unspent rest.
    """
    month = utc_month_start(F.col("block_time"))
    outputs = txs.select("txid", month.alias("created"), F.posexplode("vout").alias("pos", "o")).select(
        "txid", "pos", "created", F.coalesce(to_sat(F.col("o.value")), F.lit(0)).alias("sat")
    )
    spends = (
        txs.select(month.alias("spent"), F.explode("vin").alias("i"))
        .select(F.col("i.txid").alias("txid"), F.col("i.vout").alias("pos"), "spent")
        .filter("txid IS NOT NULL AND pos IS NOT NULL")
        .groupBy("txid", "pos").agg(F.min("spent").alias("spent"))
    )
    lives = outputs.join(spends, ["txid", "pos"], "left").groupBy("created", F.greatest("created", "spent").alias("left"), "spent").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sat").alias("sat")
    )
    created = lives.select("created", F.col("created").alias("month"), "n", "sat")
    spent = lives.filter("spent IS NOT NULL").select("created", F.col("left").alias("month"), -F.col("n"), -F.col("sat"))
    events = created.union(spent).groupBy("created", "month").agg(F.sum("n").alias("n"), F.sum("sat").alias("sat"))
    last = txs.agg(F.max(month)).first()[0]
    months = F.sequence("created", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = events.select("created").distinct().select("created", F.explode(months).alias("month"))  # a row per pair of months
    so_far = Window.partitionBy("created").orderBy("month")
    stock = grid.join(events, ["created", "month"], "left").select(
        "created", "month", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("unspent_outputs"),
        F.sum(F.coalesce("sat", F.lit(0))).over(so_far).alias("value_sat"),
    ).filter("unspent_outputs > 0")
    of_month = F.sum("value_sat").over(Window.partitionBy("month")).cast("double")
    return stock.select(
        "month", F.months_between("month", "created").cast("int").alias("age_months"), "unspent_outputs",
        F.col("value_sat").cast("bigint"), F.try_divide(F.col("value_sat") * 100.0, of_month).alias("value_pct"),
    )


def mixing_undone(txs: DataFrame) -> DataFrame:
    """(year, mixed_outputs, spent, remixed, undone, undone_pct) of mixing transactions.

    A mixed output is undone when a transaction that isn't mixing itself spends
    it together with another output of the same mixing transaction: both then
    have one owner.  More than half of a mixing transaction's values are equal,
    so the middle one in ascending order tells which outputs are mixed.
    """
    heuristics, values = heuristic_columns(), F.sort_array(valued_sats("vout"))
    mixers = txs.filter(mixing_label(heuristics["equal_output"], heuristics["coinjoin_score"])).select(
        "txid", utc_year(F.col("block_time")).alias("year"), F.get(values, F.floor(F.size(values) / 2).cast("int")).alias("usual"), "vout"
    )
    outputs = mixers.select("txid", "year", "usual", F.posexplode("vout").alias("pos", "o")).select(
        "txid", "year", "pos", F.coalesce(to_sat(F.col("o.value")) == F.col("usual"), F.lit(False)).alias("mixed")
    )
    spends = txs.select(F.col("txid").alias("spender"), F.explode("vin").alias("i")).select(
        "spender", F.col("i.txid").alias("txid"), F.col("i.vout").alias("pos")
    ).filter("txid IS NOT NULL").distinct()
    links = outputs.join(spends, ["txid", "pos"])
    together = links.groupBy("txid", "spender").agg(F.collect_list(F.when(F.col("mixed"), F.col("pos"))).alias("pos"), F.count(F.lit(1)).alias("n"))
    mixing = mixers.select(F.col("txid").alias("spender"), F.lit(True).alias("mixing"))
    fates = (
        together.join(mixing, "spender", "left")
        .select("txid", F.explode("pos").alias("pos"), F.col("mixing").isNotNull().alias("remixed"), (F.col("mixing").isNull() & (F.col("n") > 1)).alias("undone"))
        .groupBy("txid", "pos").agg(F.max("remixed").alias("remixed"), F.max("undone").alias("undone"))
        .groupBy("txid").agg(F.count(F.lit(1)).alias("spent"), F.count_if("remixed").alias("remixed"), F.count_if("undone").alias("undone"))
    )
    sizes = mixers.select("txid", "year", F.size(F.filter(valued_sats("vout"), lambda v: v == F.col("usual"))).alias("mixed_outputs"))
    counts = [F.sum(F.coalesce(name, F.lit(0))).cast("bigint").alias(name) for name in ("mixed_outputs", "spent", "remixed", "undone")]
    return sizes.join(fates, "txid", "left").groupBy("year").agg(*counts).withColumn(
        "undone_pct", F.try_divide(F.col("undone") * 100.0, F.col("spent").cast("double"))
    )


def utxo_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return utxo_age(ledger_from(spark, folder))


def mixing_undone_job(spark: SparkSession, folder: str) -> DataFrame:
    return mixing_undone(ledger_from(spark, folder))


def script_type_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return script_type_trend(ledger_from(spark, folder))


def change_address_reuse_job(spark: SparkSession, folder: str) -> DataFrame:
    return change_address_reuse(ledger_from(spark, folder))


# -- DuckDB statements --------------------------------------------------------

SCRIPT_TYPE_TREND_SQL = INGESTED_CTES_SQL + """
, by_type AS (
  SELECT CAST(date_trunc('month', to_timestamp(l.block_time)) AS DATE) AS month,
         coalesce(o.script_type, 'unknown') AS script_type, count(*) AS outputs,
         CAST(sum(coalesce(o.sat, 0)) AS BIGINT) AS value_sat
  FROM outs o JOIN ledger l ON l.txid = o.txid GROUP BY 1, 2)
SELECT month, script_type, outputs, value_sat,
       100.0 * outputs / sum(outputs) OVER (PARTITION BY month) AS output_pct,
       100.0 * value_sat / nullif(sum(value_sat) OVER (PARTITION BY month), 0) AS value_pct
FROM by_type
"""

CHANGE_ADDRESS_REUSE_SQL = INGESTED_CTES_SQL + """
, spent AS (
  SELECT DISTINCT i.txid, o.address FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout
  WHERE o.address IS NOT NULL),
change AS (
  SELECT t.txid, year(t.ts) AS year, o.address,
         row_number() OVER (PARTITION BY o.txid ORDER BY o.pos) - 1 AS vpos, t.likely_change_index
  FROM txs t JOIN outs o ON o.txid = t.txid WHERE o.sat IS NOT NULL),
marked AS (
  SELECT year, txid IN (SELECT txid FROM spent) AS judged,
         EXISTS (SELECT 1 FROM spent s WHERE s.txid = c.txid AND s.address = c.address) AS reused
  FROM change c WHERE vpos = likely_change_index)
SELECT year, count(*) AS change_outputs, count(*) FILTER (WHERE judged) AS judged,
       count(*) FILTER (WHERE reused) AS reused,
       100.0 * count(*) FILTER (WHERE reused) / nullif(count(*) FILTER (WHERE judged), 0) AS reused_pct
FROM marked GROUP BY year
"""

UTXO_AGE_SQL = INGESTED_CTES_SQL + """
, months AS (SELECT txid, CAST(date_trunc('month', to_timestamp(block_time)) AS DATE) AS month FROM ledger),
calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM months),
spent AS (
  SELECT i.prev_txid AS txid, i.prev_vout AS pos, min(m.month) AS month
  FROM ins i JOIN months m ON m.txid = i.txid GROUP BY 1, 2),
lives AS (
  SELECT c.month AS created, s.month AS spent, coalesce(o.sat, 0) AS sat
  FROM outs o JOIN months c ON c.txid = o.txid LEFT JOIN spent s ON s.txid = o.txid AND s.pos = o.pos),
held AS (
  SELECT k.month, datediff('month', l.created, k.month) AS age_months, count(*) AS unspent_outputs,
         CAST(sum(l.sat) AS BIGINT) AS value_sat
  FROM lives l JOIN calendar k ON k.month >= l.created AND (l.spent IS NULL OR k.month < l.spent) GROUP BY 1, 2)
SELECT month, CAST(age_months AS INTEGER) AS age_months, unspent_outputs, value_sat,
       100.0 * value_sat / nullif(sum(value_sat) OVER (PARTITION BY month), 0) AS value_pct
FROM held
"""

MIXING_UNDONE_SQL = INGESTED_CTES_SQL + """
, mixers AS (SELECT txid, year(ts) AS year FROM txs WHERE equal_output AND coinjoin_score > 0.5),
usual AS (SELECT txid, mode(sat) AS sat FROM outs WHERE txid IN (SELECT txid FROM mixers) AND sat IS NOT NULL GROUP BY txid),
mixed AS (SELECT o.txid, o.pos FROM outs o JOIN usual u ON u.txid = o.txid AND u.sat = o.sat),
edges AS (
  SELECT DISTINCT o.txid, o.pos, i.txid AS spender FROM ins i JOIN outs o ON o.txid = i.prev_txid AND o.pos = i.prev_vout
  WHERE o.txid IN (SELECT txid FROM mixers)),
fates AS (
  SELECT m.txid, m.pos, count(e.spender) > 0 AS spent, bool_or(e.spender IN (SELECT txid FROM mixers)) AS remixed,
         bool_or(e.spender NOT IN (SELECT txid FROM mixers) AND EXISTS (
           SELECT 1 FROM edges f WHERE f.txid = e.txid AND f.spender = e.spender AND f.pos <> e.pos)) AS undone
  FROM mixed m LEFT JOIN edges e ON e.txid = m.txid AND e.pos = m.pos GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, count(*) AS mixed_outputs, count(*) FILTER (WHERE spent) AS spent,
       count(*) FILTER (WHERE spent AND remixed) AS remixed, count(*) FILTER (WHERE spent AND undone) AS undone,
       100.0 * count(*) FILTER (WHERE spent AND undone) / nullif(count(*) FILTER (WHERE spent), 0) AS undone_pct
FROM fates JOIN mixers USING (txid) GROUP BY year
"""
