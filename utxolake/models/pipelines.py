"""Spark ML models over the feature table, and the plug-in model protocol.

Every model is a :class:`ModelSpec`: a feature list, a target (or none), an
estimator and how to read a prediction.  :func:`fit` builds one Spark ML
``Pipeline`` - ``VectorAssembler`` -> ``StandardScaler`` (mean 0, unit
standard deviation) -> estimator - and fits it on the rows it is given;
:func:`predict` applies a fitted pipeline and adds the model's user-facing
column.  Users add their own models by building a ``ModelSpec`` around any
Spark ML estimator (:func:`custom_spec`).

Training and scoring are distributed Spark ML jobs; nothing but metrics and
the fitted model (bounded by the model's own parameters) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import QuantileDiscretizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.models.features import (
    CLUSTER_FEATURES,
    COINJOIN_FEATURES,
    FEERATE_FEATURES,
    mixing_label_col,
)
from utxolake.session import run_dir
from utxolake.sinks.tables import stored

SEED = 42
CLUSTERS = 5
KMEANS_RESTARTS = 10
#: Bins of a feature with many values when trees are fitted on combinations of bins.
BINS = 32


@dataclass
class ModelSpec:
    """What a model learns from and how its output is read."""

    name: str
    features: list[str]
    estimator: Callable[[], object]
    target: Column | None = None
    rows: Column | None = None
    output: str = "prediction_value"
    read_prediction: Callable[[], Column] = field(default=lambda: F.col("prediction"))
    scale: bool = True
    leaf_rows: int | None = None

    def training_rows(self, df: DataFrame) -> DataFrame:
        out = df if self.rows is None else df.filter(self.rows)
        if self.target is not None:
            out = out.withColumn("label", self.target.cast("double"))
        return out


def pipeline(spec: ModelSpec) -> Pipeline:
    stages = [VectorAssembler(inputCols=spec.features, outputCol="raw_features", handleInvalid="keep")]
    if spec.scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    est = spec.estimator()
    est.setFeaturesCol("features" if spec.scale else "raw_features")
    stages.append(est)
    return Pipeline(stages=stages)


def fit(spec: ModelSpec, df: DataFrame) -> PipelineModel:
    if spec.leaf_rows is not None:
        return fit_binned(spec, df)
    return pipeline(spec).fit(spec.training_rows(df))


def fit_binned(spec: ModelSpec, df: DataFrame) -> PipelineModel:
    """Fit regression trees on one weighted row per combination of feature bins.

    Trees only compare a feature with the borders of at most ``BINS`` bins, so
    rows whose features fall in the same bins always share a leaf, and their
    number and mean target say as much about a split as the rows do.  Boosting
    passes over its rows hundreds of times; it gets the combinations from a
    table of their own, while all rows are read a few times only.  Leaves hold
    at least ``leaf_rows`` rows, counted by weight.
    """
    rows = spec.training_rows(df).select("label", *(F.col(c).cast("double").alias(c) for c in spec.features))
    values = rows.agg(*(F.approx_count_distinct(c).alias(c) for c in spec.features)).first()
    many = [c for c in spec.features if values[c] > BINS]
    *prepare, estimator = pipeline(spec).getStages()
    if many:
        bins = QuantileDiscretizer(inputCols=many, outputCols=[f"{c}_bin" for c in many], numBuckets=BINS, handleInvalid="keep")
        prepare[0].setInputCols([f"{c}_bin" if c in many else c for c in spec.features])
        prepare.insert(0, bins)
    prepared = Pipeline(stages=prepare).fit(rows)
    combinations = prepared.transform(rows).groupBy(estimator.getFeaturesCol()).agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    combinations = stored(combinations, run_dir(df.sparkSession, "feature-bins"))
    total = combinations.agg(F.sum("weight")).first()[0] or 0.0
    if total < 2 * spec.leaf_rows:
        estimator.setMaxDepth(0)
    else:
        estimator.setMinWeightFractionPerNode(min(spec.leaf_rows / total, 0.4999))
    return PipelineModel([*prepared.stages, estimator.setWeightCol("weight").fit(combinations)])


def predict(spec: ModelSpec, model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's output column added (intermediate vectors dropped)."""
    scored = model.transform(df)
    out = scored.withColumn(spec.output, spec.read_prediction())
    bins = [f"{c}_bin" for c in spec.features]
    drop = [c for c in ("raw_features", "features", "rawPrediction", "probability", "prediction", *bins) if c in out.columns
            and c not in df.columns]
    return out.drop(*drop)


# -- the four built-in models ------------------------------------------------

def coinjoin_spec() -> ModelSpec:
    """Random forest: probability that a transaction is a mixing transaction."""
    return ModelSpec(
        name="coinjoin",
        features=COINJOIN_FEATURES,
        estimator=lambda: RandomForestClassifier(
            numTrees=100, maxDepth=10, minInstancesPerNode=2, seed=SEED, labelCol="label"
        ),
        target=mixing_label_col(),
        output="coinjoin_probability",
        read_prediction=lambda: vector_to_array(F.col("probability"))[1],
    )


def feerate_spec() -> ModelSpec:
    """Gradient-boosted trees on ln(1 + fee rate); predictions mapped back with exp(x) - 1.

    100 rounds, step 0.1, depth 5.  Leaves hold at least 50 rows and each
    round sees 80 % of the feature combinations: fee rates are noisy and the counts, sizes and
    times in the feature list explain little of them, so unregularised trees
    fit noise and predict worse than the mean on held-out rows.
    """
    return ModelSpec(
        name="feerate",
        features=FEERATE_FEATURES,
        estimator=lambda: GBTRegressor(
            maxIter=100, stepSize=0.1, maxDepth=5, maxBins=BINS + 1, subsamplingRate=0.8, seed=SEED, labelCol="label",
        ),
        leaf_rows=50,
        target=F.log1p("feerate"),
        rows=F.col("feerate") > 0,
        output="predicted_feerate",
        read_prediction=lambda: F.expm1(F.col("prediction")),
    )


def kmeans_spec(seed: int = SEED) -> ModelSpec:
    return ModelSpec(
        name="clustering",
        features=CLUSTER_FEATURES,
        estimator=lambda: KMeans(k=CLUSTERS, seed=seed, maxIter=300),
        output="cluster",
        read_prediction=lambda: F.col("prediction").cast("int"),
    )


def fit_kmeans(df: DataFrame, restarts: int = KMEANS_RESTARTS) -> tuple[ModelSpec, PipelineModel]:
    """K-means with several seeded restarts; the fit with the lowest cost wins.

    The features are scaled alike in all restarts, so the scaling is fitted once
    and the scaled rows are kept once.  Otherwise, each restart would keep a
    larger copy of its own, which goes to disk when memory is short.
    """
    scaling = Pipeline(stages=pipeline(kmeans_spec()).getStages()[:-1]).fit(df)
    scaled = scaling.transform(df).select("features").persist()
    best = None
    try:
        for i in range(restarts):
            spec = kmeans_spec(SEED + i)
            model = pipeline(spec).getStages()[-1].fit(scaled)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, spec, model)
    finally:
        scaled.unpersist()
    return best[1], PipelineModel([*scaling.stages, best[2]])


def silhouette(model: PipelineModel, df: DataFrame) -> float:
    """Silhouette (squared Euclidean distance) of a fitted clustering pipeline."""
    scored = model.transform(df)
    return ClusteringEvaluator(featuresCol="features", predictionCol="prediction").evaluate(scored)


def custom_spec(name: str, features: list[str], estimator: Callable[[], object], target: Column | None = None,
                rows: Column | None = None, output: str | None = None, scale: bool = True,
                read_prediction: Callable[[], Column] | None = None) -> ModelSpec:
    """A user-supplied model trained and applied like the built-in ones."""
    return ModelSpec(
        name=name, features=features, estimator=estimator, target=target, rows=rows,
        output=output or f"{name}_prediction", scale=scale,
        read_prediction=read_prediction or (lambda: F.col("prediction")),
    )


def feature_importances(spec: ModelSpec, model: PipelineModel) -> list[tuple[str, str, float]]:
    """(model, feature, importance) of a fitted tree model, largest first."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(spec.name, f, float(v)) for f, v in zip(spec.features, imp)]
    return sorted(rows, key=lambda r: (-r[2], r[1]))
