"""Metrics worked out by hand on made-up rows, and what the trained models reach on rows they have not seen."""

import math

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from rows import coinbase, frame, outs, tx
from utxolake.models import jobs, pipelines
from utxolake.models.features import features_job
from utxolake.operators.ingest import ingest_chain


def test_class_report(spark):
    pairs = [(True, True)] * 3 + [(True, False)] + [(False, True)] * 2 + [(False, False)] * 4
    rows = {r["class"]: r for r in jobs.class_report(spark.createDataFrame(pairs, "label boolean, predicted boolean")).collect()}
    assert (rows["1"].precision, rows["1"].recall, rows["1"].support) == (0.6, 0.75, 4)
    assert rows["1"].f1 == pytest.approx(2 / 3)
    assert (rows["0"].precision, rows["0"].support) == (0.8, 6) and rows["0"].recall == pytest.approx(2 / 3)
    assert (rows["accuracy"].f1, rows["accuracy"].support) == (0.7, 10)


def test_regression_metrics(spark):
    rates = [(math.expm1(y), math.expm1(p)) for y, p in [(1.0, 1.5), (3.0, 2.5)]]
    row = jobs.reg_metrics(spark.createDataFrame(rates, "feerate double, predicted_feerate double")).first()
    assert row.rows == 2 and (row.mse, row.rmse, row.r2) == pytest.approx((0.25, 0.5, 0.75))


def test_pay_deviation_leaves_out_unknown_fees(spark):
    rates = [(10.0, 10.0), (10.0, 10.0), (40.0, 10.0), (10.0, 60.0), (0.0, 99.0)]  # deviation of the known ones: 15
    row = jobs.pay_deviation(spark.createDataFrame(rates, "feerate double, predicted_feerate double")).first()
    assert tuple(row) == (17.5, 22.5, 1, 1, 4)


def test_cluster_reports(spark):
    schema = "cluster int, feerate double, inputs_count int, outputs_count int, is_rbf_int int, equal_output_int int"
    scored = spark.createDataFrame([(0, 1.0, 1, 2, 1, 0), (0, 3.0, 3, 2, 0, 0), (3, 5.0, 1, 1, 1, 1), (0, 2.0, 2, 2, 1, 1)], schema)
    stats = {r.cluster: tuple(r)[1:] for r in jobs.cluster_stats(scored).collect()}
    assert stats[3] == (1, 5.0, 1.0, 1.0, 100.0, 100.0)
    assert stats[0] == pytest.approx((3, 2.0, 2.0, 2.0, 200 / 3, 100 / 3))
    shares = sorted(tuple(r) for r in jobs.cluster_dist(scored).collect())
    assert shares == [(0, 3, 75.0, 2), (1, 0, 0.0, 2), (2, 0, 0.0, 2), (3, 1, 25.0, 2), (4, 0, 0.0, 2)]


def test_top_rows_and_summary(spark):
    rows = [(f"{i:02}" + "f" * 20, p, i % 2 == 0, float(i), 0.1, i % 3) for i, p in enumerate([0.9, 0.9, 0.7, 0.71, 1.0, 0.8, 0.95, 0.1])]
    scored = spark.createDataFrame(rows, "txid string, coinjoin_probability double, is_anomaly boolean, feerate double, score double, cluster int")
    top = [(r.txid_prefix[:2], len(r.txid_prefix)) for r in jobs.top_coinjoin(scored).collect()]
    assert top == [("04", 16), ("06", 16), ("00", 16), ("01", 16), ("05", 16)]
    assert [r.txid[:2] for r in jobs.top_anomaly(scored, 3).collect()] == ["06", "04", "02"]
    assert jobs.run_summary(scored).first().asDict() == {"rows": 8, "coinjoin_candidates": 6, "anomalies": 4, "clusters": 3}
    assert jobs.run_summary(scored.select("txid", "cluster")).columns == ["rows", "clusters"]


def test_too_few_rows_train_nothing(spark, tmp_path):
    txs = ingest_chain(frame(spark, [tx(str(i), [coinbase()], outs(5)) for i in range(9)]))
    rows = jobs.train_models(spark, txs, str(tmp_path)).collect()
    assert len(rows) == 4 and all(r.status.startswith("skipped") and r.path is None for r in rows)
    assert jobs.load_models(spark, str(tmp_path)) == {}


def test_mixing_classifier_on_unseen_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"  # sf0.01 has ten mixing transactions to test on, too few to tell 0.8 from 0.7
    labels = features_job(spark, folder).select("txid", ((F.col("equal_output_int") == 1) & (F.col("coinjoin_score") > 0.5)).alias("label"))
    scored = jobs.ml_coinjoin_job(spark, folder).join(labels, "txid")
    report = {r["class"]: r.f1 for r in jobs.class_report(scored).collect()}
    assert report["1"] >= 0.8 and report["accuracy"] >= 0.95, report


def test_fee_rate_model_beats_the_mean(spark, sf001):
    assert jobs.reg_metrics(jobs.ml_feerate_job(spark, sf001)).first().r2 >= 0


def test_trees_learn_from_feature_combinations(spark):
    """Boosting passes over one weighted row per combination, and a leaf still needs its number of rows."""
    fitted_on = []

    class Tree(DecisionTreeRegressor):
        def _fit(self, dataset):
            fitted_on.append(dataset.count())
            return super()._fit(dataset)

    spec = pipelines.ModelSpec("steps", ["a", "b"], lambda: Tree(labelCol="label", maxDepth=3), target=F.col("y"), leaf_rows=50)
    rows = [(float(a), 1.0, 10.0 * a + i % 2) for a in range(3) for i in range(100)] + [(9.0, 1.0, 500.0)] * 20
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = pipelines.fit(spec, df)
    found = {r.a: r.prediction_value for r in pipelines.predict(spec, model, df).distinct().collect()}
    assert fitted_on == [4]
    assert found == pytest.approx({0.0: 0.5, 1.0: 10.5, 2.0: (2050 + 10000) / 120, 9.0: (2050 + 10000) / 120})


def test_anomalies_are_few_and_hold_the_extremes(spark, sf001):
    found = jobs.ml_anomaly_job(spark, sf001).join(features_job(spark, sf001).select("txid", "fee_per_input"), "txid").toPandas()
    assert 0.04 <= found.is_anomaly.mean() <= 0.06
    assert found[found.fee_per_input > found.fee_per_input.quantile(0.999)].is_anomaly.mean() >= 0.5


def test_custom_model_learns_its_target(spark, sf001):
    """Size grows with inputs and outputs, so a linear model of them explains most of it on unseen rows."""
    rows = jobs.ml_custom_job(spark, sf001).toPandas()
    error = ((rows.vsize - rows.predicted_vsize) ** 2).mean()
    assert len(rows) > 50 and error < 0.3 * rows.vsize.var(ddof=0)


def test_clusters_are_apart(spark, sf001):
    rows = jobs.ml_kmeans_job(spark, sf001).toPandas()
    assert set(rows.cluster) == set(range(5)) and rows.txid.is_unique
    assert rows.silhouette.nunique() == 1 and rows.silhouette[0] > 0.3


def test_importances_are_shares(spark, sf001):
    rows = jobs.feature_importance_job(spark, sf001).toPandas()
    assert (rows.importance >= 0).all()
    assert rows.groupby("model").importance.sum().to_dict() == pytest.approx({name: 1.0 for name in rows.model.unique()})
    assert all(part.importance.is_monotonic_decreasing and part.importance.iloc[0] > 0.1 for _, part in rows.groupby("model", sort=False))


def test_scenario_prices(spark, sf001):
    priced = jobs.ml_scenario_job(spark, sf001).toPandas().set_index("scenario_id")
    wanted = spark.read.parquet(f"{sf001}/fee_scenarios.parquet").toPandas().set_index("scenario_id")
    assert set(priced.index) == set(wanted.index)
    fees = [math.floor(priced.optimal_feerate[i] * wanted.vsize[i]) if wanted.vsize[i] else 0 for i in priced.index]
    assert priced.estimated_fee.tolist() == fees and priced.estimated_fee.max() > 0


def test_saved_models_score_all_rows(spark, sf001, tmp_path):
    """Every transaction gets the predictions of the saved models; the column of a model that had too few rows is null."""
    txs = features_job(spark, sf001)
    priced = txs.filter("feerate > 0").count() >= jobs.MIN_POSITIVE_FEERATES
    scored = jobs.score_transactions_job(spark, sf001).toPandas()
    assert scored.txid.is_unique and set(scored.txid) <= {r.txid for r in txs.collect()} and len(scored) == min(1000, txs.count())
    assert scored.coinjoin_probability.between(0, 1).all() and scored.cluster.between(0, 4).all()
    assert (scored.predicted_feerate.notna() == priced).all() and 0 < scored.is_anomaly.mean() < 0.5


def test_yearly_model_report(spark):
    schema = "year int, coinjoin_probability double, equal_output_int int, coinjoin_score double, feerate double, predicted_feerate double, cluster int, is_anomaly boolean"
    rows = [(2020, 0.9, 1, 0.8, 2.0, 4.0, 0, True), (2020, 0.1, 0, 0.0, 4.0, 4.0, 1, False), (2021, 0.2, 0, 0.0, 1.0, 3.0, 4, False)]
    report = {r.year: r for r in jobs.yearly_ml_report(spark.createDataFrame(rows, schema)).collect()}
    assert (report[2020].tx_count, report[2020].cluster_0_pct, report[2020].cluster_4_pct) == (2, 50.0, 0.0)
    assert (report[2021].tx_count, report[2021].cluster_4_pct) == (1, 100.0)


def test_loaded_models_predict_the_same(spark, sf001):
    rows = jobs.model_roundtrip_job(spark, sf001).collect()
    assert {r.model for r in rows} == {"coinjoin", "feerate", "clustering", "anomaly"}
    assert all(r.identical and r.rows > 0 for r in rows)


def test_features_are_stored_not_kept_in_memory(spark):
    kept = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = kept()
    feats = jobs.stored_features(ingest_chain(frame(spark, [tx("1", [coinbase()], outs(5))])))
    assert feats.count() == feats.count() == 1
    assert kept() == before and len(feats.inputFiles()) > 0
