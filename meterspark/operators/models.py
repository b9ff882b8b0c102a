"""Regression of active power on ten same-row features, with ``pyspark.ml``.

The features are the six measures other than active power and the four calendar
parts, as plain numbers; the label is active power.  A row is *complete* when the
label and all ten features are finite.  The split is a key hash (see
:mod:`meterspark.functions.hashing`): train when ``h % 100 < 80``.

Models are ``PipelineModel`` objects whose first stage assembles the feature vector,
so whatever scores with a saved model uses the same feature order.  Linear least
squares uses the normal-equation solver: one distributed pass builds the small
normal equations and the driver solves them exactly.  Metrics are one aggregation.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, P, SEED, SPLIT_SALT
from meterspark.functions.hashing import key_hash
from meterspark.operators.cleaning import drop_finite_incomplete
from meterspark.session import checkpoint_dir

ROWS_PER_TASK = 500_000


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = P) -> DataFrame:
    """Rows whose label and features are all finite numbers."""
    return drop_finite_incomplete(df, [label, *features])


def with_split(df: DataFrame, key: str = "reading_id", salt: str = SPLIT_SALT, train_pct: int = 80) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the key hash; independent of partitioning."""
    train = (key_hash(key, salt) % F.lit(100)) < F.lit(train_pct)
    return df.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, label: str = P, key: str = "reading_id") -> DataFrame:
    """key, features (array of doubles in model order) and label, for complete rows."""
    vec = assembler(features).transform(complete_rows(df, features, label))
    return vec.select(key, vector_to_array("features").alias("features"), F.col(label).alias("label"))


def linear_pipeline(features: Sequence[str] = FEATURES, label: str = P) -> Pipeline:
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return Pipeline(stages=[assembler(features), lr])


def forest_pipeline(
    features: Sequence[str] = FEATURES, label: str = P, trees: int = 50, depth: int = 10, bins: int = 32, seed: int = SEED, features_per_split: str = "auto"
) -> Pipeline:
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
        impurity="variance",
        subsamplingRate=1.0,
        bootstrap=True,
        featureSubsetStrategy=features_per_split,
        # Each row keeps its current node per tree instead of walking every tree from
        # the root at every level; the cache is checkpointed every 10 levels.
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler(features), rf])


def fit_linear(train: DataFrame, **kw) -> PipelineModel:
    return linear_pipeline(**kw).fit(train)


def fit_forest(train: DataFrame, partitions: int | None = None, **kw) -> PipelineModel:
    """Fit the forest.  ``partitions`` deals the rows anew first, for tables stored in fewer pieces
    than there are cores.

    While the trees grow, a row takes about 1 kB: its draws and its node in every tree.  A stored piece
    may hold many millions of rows, so more than :data:`ROWS_PER_TASK` are always dealt anew.  Each task
    then takes its rows by label: neighbours mostly fall into the same nodes, whose statistics stay in
    the processor's cache.
    """
    checkpoint_dir(train.sparkSession)
    needed = math.ceil(train.count() / ROWS_PER_TASK)
    if needed > 1:
        partitions = max(needed, partitions or train.sparkSession.sparkContext.defaultParallelism)
    rows = train.repartition(partitions) if partitions else train
    return forest_pipeline(**kw).fit(rows.sortWithinPartitions(kw.get("label", P)) if needed > 1 else rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``; the assembled vector is dropped again."""
    return model.transform(df).drop("features")


def coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per term of a fitted linear model: 'intercept' and each feature."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of a fitted forest: tree (from 1), depth and leaf count."""
    forest = model.stages[-1]
    rows = [(i + 1, int(t.depth), (int(t.numNodes) + 1) // 2) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, n_leaves int")


def regression_metrics(scored: DataFrame, label: str = P, prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse, mae and r2 = 1 - Σe² / Σ(y - ȳ)², in a single aggregation."""
    e = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(label))).alias("r2"),
    )


def error_by(scored: DataFrame, keys: Sequence[str], label: str = P, prediction: str = "prediction") -> DataFrame:
    """Per group: n, rmse, mae and bias (mean of label - prediction)."""
    e = F.col(label) - F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Store the model (with its feature assembly), replacing an earlier copy."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
