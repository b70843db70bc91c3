"""Training, scoring and model reports as jobs over a folder of stored tables.

* ``train_models`` fits the four models on the train split of the feature
  table with the sample guards (at least 100 rows to train at all, a warning
  under 1000, at least 1000 positive fee rates for the fee-rate model, both
  classes present for the classifier) and saves them;
* ``score_transactions`` loads saved models and adds mixing probability,
  predicted fee rate, cluster and anomaly flag to the most recent
  transactions, writing one scored table; a model that is missing leaves its
  column null;
* the report jobs (metrics, deviations, cluster tables, top lists, yearly
  report) read the model outputs as DataFrames.

Every fit makes several passes over the feature table, so a job stores it once
in the shared folder.  A pass then reads only the columns it needs, and no copy
of all columns stays in the executors' memory, where it would drive out what
the fits keep there.  Transactions that are also scored are persisted.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.heuristics import MIXING_SCORE_THRESHOLD
from utxolake.models import pipelines as P
from utxolake.models.dbscan import dbscan, standardize
from utxolake.models.features import (
    ANOMALY_FEATURES,
    CLUSTER_FEATURES,
    engineer_features,
    scenario_features,
    with_split,
)
from utxolake.models.iforest import IsolationForestModel, fit_isolation_forest
from utxolake.operators.ingest import ingested_from
from utxolake.plans.temporal import tx_year
from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.loaders import scan_recent
from utxolake.sources.tables import FEE_SCENARIOS, read_table

MIN_TRAIN_ROWS = 100
WARN_TRAIN_ROWS = 1000
MIN_POSITIVE_FEERATES = 1000
PROBABILITY_THRESHOLD = 0.7
TOP_N = 5


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return stored_features(ingested_from(spark, folder))


def stored_features(txs: DataFrame) -> DataFrame:
    """The feature table of ``txs`` with its split, stored for the many passes of the fits."""
    return stored(with_split(engineer_features(txs)), run_dir(txs.sparkSession, "features"))


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


# -- single models -------------------------------------------------------------

def coinjoin_predictions(feats: DataFrame) -> tuple[P.ModelSpec, PipelineModel, DataFrame]:
    spec = P.coinjoin_spec()
    model = P.fit(spec, _train(feats))
    scored = P.predict(spec, model, _test(feats)).select(
        "txid", F.col("coinjoin_probability").alias("probability"),
        (F.col("coinjoin_probability") > 0.5).alias("predicted"), "label",
    )
    return spec, model, scored


def ml_coinjoin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing probability for every test-split transaction."""
    _, _, scored = coinjoin_predictions(_features(spark, folder))
    return scored.select("txid", "probability", "predicted")


def class_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, from a confusion matrix."""
    cm = scored.groupBy(F.col("label").alias("actual"), F.col("predicted")).agg(F.count(F.lit(1)).alias("n"))
    per_class = []
    for cls in (False, True):
        tp = F.sum(F.when((F.col("actual") == cls) & (F.col("predicted") == cls), F.col("n")).otherwise(0))
        fp = F.sum(F.when((F.col("actual") != cls) & (F.col("predicted") == cls), F.col("n")).otherwise(0))
        fn = F.sum(F.when((F.col("actual") == cls) & (F.col("predicted") != cls), F.col("n")).otherwise(0))
        per_class += [tp.alias(f"tp{int(cls)}"), fp.alias(f"fp{int(cls)}"), fn.alias(f"fn{int(cls)}")]
    m = cm.agg(*per_class, F.sum("n").alias("total"))
    rows = []
    for cls in (0, 1):
        p = F.try_divide(F.col(f"tp{cls}").cast("double"), (F.col(f"tp{cls}") + F.col(f"fp{cls}")).cast("double"))
        r = F.try_divide(F.col(f"tp{cls}").cast("double"), (F.col(f"tp{cls}") + F.col(f"fn{cls}")).cast("double"))
        rows.append(
            m.select(
                F.lit(str(cls)).alias("class"),
                F.coalesce(p, F.lit(0.0)).alias("precision"),
                F.coalesce(r, F.lit(0.0)).alias("recall"),
                F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)).alias("f1"),
                (F.col(f"tp{cls}") + F.col(f"fn{cls}")).cast("bigint").alias("support"),
            )
        )
    acc = m.select(
        F.lit("accuracy").alias("class"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.try_divide((F.col("tp0") + F.col("tp1")).cast("double"), F.col("total").cast("double")).alias("f1"),
        F.col("total").cast("bigint").alias("support"),
    )
    return rows[0].unionByName(rows[1]).unionByName(acc)


def class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, scored = coinjoin_predictions(_features(spark, folder))
    return class_report(scored)


def feerate_predictions(feats: DataFrame) -> tuple[P.ModelSpec, PipelineModel, DataFrame]:
    spec = P.feerate_spec()
    model = P.fit(spec, _train(feats))
    test = _test(feats).filter(F.col("feerate") > 0)
    return spec, model, P.predict(spec, model, test)


def ml_feerate_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, scored = feerate_predictions(_features(spark, folder))
    return scored.select("txid", "feerate", "predicted_feerate")


def reg_metrics(scored: DataFrame) -> DataFrame:
    """MSE, RMSE and R-squared in log space (the space the model is fitted in)."""
    y = F.log1p("feerate")
    yhat = F.log1p("predicted_feerate")
    m = scored.agg(
        F.avg((y - yhat) * (y - yhat)).alias("mse"),
        F.var_pop(y).alias("var"),
        F.count(F.lit(1)).alias("rows"),
    )
    return m.select(
        "rows", "mse", F.sqrt("mse").alias("rmse"),
        (1.0 - F.try_divide(F.col("mse"), F.col("var"))).alias("r2"),
    )


def reg_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, scored = feerate_predictions(_features(spark, folder))
    return reg_metrics(scored)


def kmeans_assignments(feats: DataFrame) -> tuple[P.ModelSpec, PipelineModel, DataFrame, float]:
    spec, model = P.fit_kmeans(feats)
    sil = P.silhouette(model, feats)
    return spec, model, P.predict(spec, model, feats), sil


def ml_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every transaction; the silhouette of the fit on every row."""
    _, _, scored, sil = kmeans_assignments(_features(spark, folder))
    return scored.select("txid", "cluster", F.lit(sil).alias("silhouette"))


def dbscan_assignments(feats: DataFrame) -> DataFrame:
    """DBSCAN (eps 0.5, 5 points) over the clustering features scaled on the same rows."""
    scaled = standardize(feats.select("txid", *CLUSTER_FEATURES), CLUSTER_FEATURES)
    return dbscan(scaled, "txid", "x")


def ml_dbscan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Density cluster of every transaction (-1 for noise) and whether it is a core point."""
    return dbscan_assignments(_features(spark, folder))


def cluster_stats(scored: DataFrame) -> DataFrame:
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("feerate").alias("avg_feerate"),
        F.avg("inputs_count").alias("avg_inputs"),
        F.avg("outputs_count").alias("avg_outputs"),
        (F.avg("is_rbf_int") * 100.0).alias("rbf_pct"),
        (F.avg("equal_output_int") * 100.0).alias("equal_output_pct"),
    )


def cluster_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, scored, _ = kmeans_assignments(_features(spark, folder))
    return cluster_stats(scored)


def cluster_dist(scored: DataFrame, k: int = P.CLUSTERS) -> DataFrame:
    """Count and share per cluster 0..k-1 (zero-filled) and the number of clusters used."""
    counts = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))
    frame = scored.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster"))
    total = scored.select(F.count(F.lit(1))).scalar()
    used = scored.select(F.countDistinct("cluster")).scalar()
    return frame.join(counts, "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) * 100.0 / total).alias("pct"),
        used.alias("clusters_used"),
    )


def cluster_dist_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, scored, _ = kmeans_assignments(_features(spark, folder))
    return cluster_dist(scored)


def ml_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    feats = _features(spark, folder)
    model = fit_isolation_forest(feats, ANOMALY_FEATURES)
    return model.predict(feats.select("txid", *ANOMALY_FEATURES)).select("txid", "prediction", "is_anomaly")


def pay_deviation(scored: DataFrame) -> DataFrame:
    """Mean actual and predicted fee rate; rows paying above / below prediction by more than one std.

    Only rows with a known fee rate count; the feature table has 0 for unknown ones.
    """
    scored = scored.filter(F.col("feerate") > 0)
    std = F.col("std")
    diff = F.col("feerate") - F.col("predicted_feerate")
    return scored.withColumn("std", scored.select(F.stddev_samp("feerate")).scalar()).agg(
        F.avg("feerate").alias("avg_actual_feerate"),
        F.avg("predicted_feerate").alias("avg_predicted_feerate"),
        F.count_if(diff > std).alias("overpaying"),
        F.count_if(diff < -std).alias("underpaying"),
        F.count(F.lit(1)).alias("rows"),
    )


def pay_deviation_job(spark: SparkSession, folder: str) -> DataFrame:
    feats = _features(spark, folder)
    spec, model, _ = feerate_predictions(feats)
    return pay_deviation(P.predict(spec, model, feats))


def top_coinjoin(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` by mixing probability above 0.7; id shown as its first 16 characters."""
    return (
        scored.filter(F.col("coinjoin_probability") > PROBABILITY_THRESHOLD)
        .orderBy(F.col("coinjoin_probability").desc(), F.col("txid"))
        .limit(n)
        .select(F.substring("txid", 1, 16).alias("txid_prefix"), "coinjoin_probability")
    )


def top_coinjoin_job(spark: SparkSession, folder: str) -> DataFrame:
    feats = _features(spark, folder)
    spec, model, _ = coinjoin_predictions(feats)
    return top_coinjoin(P.predict(spec, model, feats))


def top_anomaly(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    return (
        scored.filter(F.col("is_anomaly"))
        .orderBy(F.col("feerate").desc(), F.col("txid"))
        .limit(n)
        .select("txid", "feerate", "score")
    )


def top_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    feats = _features(spark, folder)
    model = fit_isolation_forest(feats, ANOMALY_FEATURES)
    return top_anomaly(model.predict(feats.select("txid", *ANOMALY_FEATURES)))


def feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    feats = _features(spark, folder)
    rows = []
    for spec in (P.coinjoin_spec(), P.feerate_spec()):
        rows += P.feature_importances(spec, P.fit(spec, _train(feats)))
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def ml_scenario(scenarios: DataFrame, spec: P.ModelSpec, model: PipelineModel) -> DataFrame:
    """Recommended fee rate and total fee (floor(rate x vsize), 0 when vsize = 0) per scenario."""
    feats = scenario_features(scenarios).withColumnRenamed("inputs", "inputs_count").withColumnRenamed(
        "outputs", "outputs_count"
    )
    scored = P.predict(spec, model, feats)
    return scored.select(
        "scenario_id",
        F.col("predicted_feerate").alias("optimal_feerate"),
        F.when(F.col("vsize") == 0, F.lit(0))
        .otherwise(F.floor(F.col("predicted_feerate") * F.col("vsize")))
        .cast("bigint").alias("estimated_fee"),
    )


def ml_scenario_job(spark: SparkSession, folder: str) -> DataFrame:
    spec, model, _ = feerate_predictions(_features(spark, folder))
    return ml_scenario(read_table(spark, folder, FEE_SCENARIOS), spec, model)


def ml_custom_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sample plug-in: a linear model of vsize from input and output counts."""
    from pyspark.ml.regression import LinearRegression

    spec = P.custom_spec(
        "vsize_linear", ["inputs_count", "outputs_count"],
        lambda: LinearRegression(labelCol="label", regParam=0.0),
        target=F.col("vsize"), output="predicted_vsize",
    )
    feats = _features(spark, folder)
    model = P.fit(spec, _train(feats))
    return P.predict(spec, model, _test(feats)).select("txid", "vsize", "predicted_vsize")


# -- workflows -----------------------------------------------------------------

MODEL_NAMES = ("coinjoin", "feerate", "clustering", "anomaly")


def train_models(spark: SparkSession, txs: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save the four models with sample guards; one metrics row per model."""
    feats = stored_features(txs)
    train = _train(feats)
    counts = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("feerate") > 0).alias("pos"),
        F.countDistinct("label").alias("classes"),
    ).first()
    n, pos, classes = int(counts["n"]), int(counts["pos"]), int(counts["classes"])
    out = []

    def row(name, status, metric=None, value=None):
        out.append((name, status, n, metric, None if value is None else float(value),
                    os.path.join(model_dir, name) if status == "saved" else None))

    if n < MIN_TRAIN_ROWS:
        for name in MODEL_NAMES:
            row(name, f"skipped: {n} training rows < {MIN_TRAIN_ROWS}")
    else:
        if classes < 2:
            row("coinjoin", "skipped: one class only")
        else:
            spec, model, scored = coinjoin_predictions(feats)
            model.write().overwrite().save(os.path.join(model_dir, "coinjoin"))
            f1 = class_report(scored).filter(F.col("class") == "1").first()["f1"]
            row("coinjoin", "saved", "f1_test", f1)
        if pos < MIN_POSITIVE_FEERATES:
            row("feerate", f"skipped: {pos} positive fee rates < {MIN_POSITIVE_FEERATES}")
        else:
            spec, model, scored = feerate_predictions(feats)
            model.write().overwrite().save(os.path.join(model_dir, "feerate"))
            row("feerate", "saved", "r2_test_log", reg_metrics(scored).first()["r2"])
        spec, model, _, sil = kmeans_assignments(feats)
        model.write().overwrite().save(os.path.join(model_dir, "clustering"))
        row("clustering", "saved", "silhouette", sil)
        forest = fit_isolation_forest(feats, ANOMALY_FEATURES)
        forest.save(spark, os.path.join(model_dir, "anomaly"))
        row("anomaly", "saved", "threshold", forest.threshold)
    schema = "model string, status string, train_rows bigint, metric string, value double, path string"
    result = spark.createDataFrame(out, schema)
    if WARN_TRAIN_ROWS > n >= MIN_TRAIN_ROWS:
        result = result.withColumn("status", F.concat("status", F.lit(f" (warning: only {n} training rows)")))
    return result


def train_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_models(spark, ingested_from(spark, folder), run_dir(spark, "models"))


def _is_missing(error: Exception) -> bool:
    """Whether loading failed because nothing was ever saved at the path."""
    return "PATH_NOT_FOUND" in str(error) or "Input path does not exist" in str(error)


def load_models(spark: SparkSession, model_dir: str) -> dict:
    """Saved models by name; missing ones are absent from the result."""
    models = {}
    for name in ("coinjoin", "feerate", "clustering"):
        path = os.path.join(model_dir, name)
        try:
            models[name] = PipelineModel.load(path)
        except Exception as error:
            if not _is_missing(error):
                raise
    try:
        models["anomaly"] = IsolationForestModel.load(spark, os.path.join(model_dir, "anomaly"))
    except Exception as error:
        if not _is_missing(error):
            raise
    return models


SCORED_COLUMNS = ["coinjoin_probability", "predicted_feerate", "cluster", "is_anomaly"]


def score(feats: DataFrame, models: dict) -> DataFrame:
    """Add the four model outputs to feature rows; a missing model gives a null column."""
    out = feats
    specs = {"coinjoin": P.coinjoin_spec(), "feerate": P.feerate_spec(), "clustering": P.kmeans_spec()}
    for name, spec in specs.items():
        if name in models:
            out = P.predict(spec, models[name], out)
        else:
            out = out.withColumn(spec.output, F.lit(None).cast("double" if name != "clustering" else "int"))
    if "anomaly" in models:
        out = models["anomaly"].predict(out).drop("prediction")
    else:
        out = out.withColumn("is_anomaly", F.lit(None).cast("boolean")).withColumn(
            "score", F.lit(None).cast("double"))
    return out


def score_transactions(spark: SparkSession, txs: DataFrame, models: dict, out_path: str,
                       n: int = 1000) -> DataFrame:
    """Score the ``n`` most recent transactions and write them as one table."""
    recent = scan_recent(txs, n).select("txid")
    feats = engineer_features(txs.join(recent, "txid", "left_semi"))
    scored = score(feats, models).select(
        "txid", "feerate", "inputs_count", "outputs_count", "coinjoin_score", *SCORED_COLUMNS
    )
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "scoring")
    txs = ingested_from(spark, folder).persist()
    train_models(spark, txs, os.path.join(base, "models"))
    models = load_models(spark, os.path.join(base, "models"))
    return score_transactions(spark, txs, models, os.path.join(base, "scored"))


def run_summary(scored: DataFrame) -> DataFrame:
    """Rows, mixing candidates, anomalies and clusters used; parts for missing models omitted."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if "coinjoin_probability" in scored.columns:
        aggs.append(F.count_if(F.col("coinjoin_probability") > PROBABILITY_THRESHOLD).alias("coinjoin_candidates"))
    if "is_anomaly" in scored.columns:
        aggs.append(F.count_if(F.col("is_anomaly")).alias("anomalies"))
    if "cluster" in scored.columns:
        aggs.append(F.countDistinct("cluster").alias("clusters"))
    return scored.agg(*aggs)


def run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_transactions_job(spark, folder)
    present = [c for c in SCORED_COLUMNS if scored.filter(F.col(c).isNotNull()).limit(1).count() > 0]
    return run_summary(scored.select("txid", *present))


def yearly_ml_report(scored: DataFrame) -> DataFrame:
    """Per year: model and heuristic mixing shares, actual vs predicted fee rate, cluster and anomaly shares."""
    cluster_cols = [
        (F.avg(F.when(F.col("cluster") == c, 1.0).otherwise(0.0)) * 100.0).alias(f"cluster_{c}_pct")
        for c in range(P.CLUSTERS)
    ]
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("tx_count"),
        (F.avg(F.when(F.col("coinjoin_probability") > PROBABILITY_THRESHOLD, 1.0).otherwise(0.0)) * 100.0)
        .alias("ml_coinjoin_pct"),
        (F.avg(F.when(F.col("coinjoin_probability") == 1.0, 1.0).otherwise(0.0)) * 100.0)
        .alias("coinjoin_prob_eq1_pct"),
        (F.avg(F.when(F.col("coinjoin_score") > MIXING_SCORE_THRESHOLD, 1.0).otherwise(0.0)) * 100.0)
        .alias("heuristic_coinjoin_pct"),
        F.avg("feerate").alias("avg_actual_feerate"),
        F.avg("predicted_feerate").alias("avg_predicted_feerate"),
        *cluster_cols,
        (F.avg(F.when(F.col("is_anomaly"), 1.0).otherwise(0.0)) * 100.0).alias("anomaly_pct"),
        (F.avg(F.when(F.col("is_anomaly"), 0.0).otherwise(1.0)) * 100.0).alias("normal_pct"),
    )


def yearly_ml_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all transactions of every year."""
    base = run_dir(spark, "yearly-ml")
    txs = ingested_from(spark, folder).persist()
    train_models(spark, txs, os.path.join(base, "models"))
    models = load_models(spark, os.path.join(base, "models"))
    feats = engineer_features(txs, tx_year(txs).alias("year"))
    return yearly_ml_report(score(feats, models))


def model_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, load back and compare predictions on the test split, per model."""
    txs = ingested_from(spark, folder)
    base = run_dir(spark, "roundtrip")
    feats = stored_features(txs)
    test = _test(feats)
    specs = {"coinjoin": P.coinjoin_spec(), "feerate": P.feerate_spec(), "clustering": P.kmeans_spec()}
    rows = []
    for name, spec in specs.items():
        model = P.fit(spec, _train(feats))
        path = os.path.join(base, name)
        model.write().overwrite().save(path)
        again = PipelineModel.load(path)
        a = P.predict(spec, model, test).select("txid", F.col(spec.output).cast("double").alias("a"))
        b = P.predict(spec, again, test).select("txid", F.col(spec.output).cast("double").alias("b"))
        d = a.join(b, "txid").agg(F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()
        rows.append((name, int(d["rows"]), float(d["d"] or 0.0)))
    forest = fit_isolation_forest(feats, ANOMALY_FEATURES)
    path = os.path.join(base, "anomaly")
    forest.save(spark, path)
    again = IsolationForestModel.load(spark, path)
    a = forest.scores(test).withColumnRenamed("score", "a")
    b = again.scores(test).withColumnRenamed("score", "b")
    d = a.join(b, "txid").agg(F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()
    rows.append(("anomaly", int(d["rows"]), float(d["d"] or 0.0)))
    return spark.createDataFrame(rows, "model string, rows bigint, max_abs_diff double").withColumn(
        "identical", F.col("max_abs_diff") == 0.0
    )
