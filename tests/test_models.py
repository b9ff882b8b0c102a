"""Model jobs: the linear fit against reference SQL and a numpy solve, the forest by
its invariants, and metric edge cases on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, P
from meterspark.operators import models as ML
from meterspark.plans import models as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.assemble_features, plans.ASSEMBLE_FEATURES_SQL, 1e-12),
    (plans.train_test_split, plans.TRAIN_TEST_SPLIT_SQL, 1e-12),
    (plans.fit_linear, plans.FIT_LINEAR_SQL, 1e-6),
    (plans.predict_linear, plans.PREDICT_LINEAR_SQL, 1e-7),
    (plans.regression_metrics, plans.REGRESSION_METRICS_SQL, 1e-7),
    (plans.residual_anomalies, plans.RESIDUAL_ANOMALIES_SQL, 1e-7),
    (plans.forecast_error_by_hour, plans.FORECAST_ERROR_BY_HOUR_SQL, 1e-7),
    (plans.model_roundtrip, plans.MODEL_ROUNDTRIP_SQL, 1e-7),
    (plans.batch_alerts, plans.BATCH_ALERTS_SQL, 1e-7),
]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, tol):
    assert_same(job(spark, sf_mid), duck(sf_mid, sql), rel=tol, abs_tol=tol)


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, tol):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), rel=tol, abs_tol=tol)


def test_linear_fit_matches_numpy(spark, sf_mid):
    coef = {r["term"]: r["value"] for r in plans.fit_linear(spark, sf_mid).collect()}
    train = plans.train_rows(spark, sf_mid).select(P, *FEATURES).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float).to_numpy() for f in FEATURES])
    beta, *_ = np.linalg.lstsq(x, train[P].to_numpy(), rcond=None)
    assert math.isclose(coef["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-8)
    for f, b in zip(FEATURES, beta[1:]):
        assert math.isclose(coef[f], b, rel_tol=1e-5, abs_tol=1e-8), f


def test_split_is_independent_of_partitioning(spark, sf_mid):
    a = plans.train_test_split(spark, sf_mid)
    b = ML.with_split(ML.complete_rows(a.sparkSession.read.parquet(f"{sf_mid}/power_history.parquet").repartition(5)))
    left = sorted(tuple(r) for r in a.collect())
    right = sorted(tuple(r) for r in b.select("reading_id", "split").collect())
    assert left == right
    share = sum(1 for _, s in left if s == "train") / len(left)
    assert 0.77 < share < 0.83


def test_metrics_edge_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], f"{P} double, prediction double")
    r = ML.regression_metrics(df).collect()[0]
    assert math.isclose(r["rmse"], math.sqrt(4 / 3))
    assert math.isclose(r["mae"], 2 / 3)
    assert math.isclose(r["r2"], -1.0)


@pytest.fixture(scope="module")
def forest_results(spark, data_root):
    sf = f"{data_root}/sf0.01"
    model = ML.fit_forest(plans.train_rows(spark, sf))
    scored = ML.predict(model, plans.held_out_rows(spark, sf))
    return model, scored, sf


def test_forest_shape_and_accuracy(spark, forest_results):
    model, scored, sf = forest_results
    trees = ML.tree_summary(spark, model).collect()
    assert len(trees) == 50
    assert all(0 <= t["depth"] <= 10 and 1 <= t["n_leaves"] <= 2 ** t["depth"] for t in trees)
    m = ML.regression_metrics(scored).collect()[0]
    assert m["r2"] >= 0.9
    lo, hi = plans.train_rows(spark, sf).agg({P: "min"}).collect()[0][0], plans.train_rows(spark, sf).agg({P: "max"}).collect()[0][0]
    preds = [r["prediction"] for r in scored.select("prediction").collect()]
    assert all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)


def test_forecasting_job_keeps_both_models(spark, data_root, scratch_dir):
    linear, forest = sorted(plans.forecasting_job(spark, f"{data_root}/sf0.001", scratch_dir).collect())
    assert (linear["model"], forest["model"]) == ("linear", "random_forest")
    assert forest["r2"] >= 0.9 and forest["rmse"] <= 3 * linear["rmse"]
    assert len(ML.load_model(f"{scratch_dir}/random_forest_model").stages[-1].trees) == 50
    assert ML.load_model(f"{scratch_dir}/linear_model").stages[-1].numFeatures == 10


def test_forest_deals_many_rows_over_tasks(spark, sf_small, monkeypatch):
    dealt = []
    whole = ML.forest_pipeline

    def watched(**kw):
        pipeline = whole(trees=2, depth=2, **kw)
        fit = pipeline.fit
        pipeline.fit = lambda rows: dealt.extend(r["n"] for r in rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()) or fit(rows)
        return pipeline

    monkeypatch.setattr(ML, "forest_pipeline", watched)
    monkeypatch.setattr(ML, "ROWS_PER_TASK", 100)
    train = plans.train_rows(spark, sf_small).coalesce(1)
    ML.fit_forest(train)
    assert sum(dealt) == train.count() and max(dealt) <= 110


def test_forest_takes_many_rows_by_label(spark, sf_small, monkeypatch):
    taken = []

    class Watched:
        def fit(self, rows):
            taken.extend(rows.select(P).rdd.map(lambda r: r[0]).glom().collect())

    monkeypatch.setattr(ML, "forest_pipeline", lambda **kw: Watched())
    monkeypatch.setattr(ML, "ROWS_PER_TASK", 100)
    train = plans.train_rows(spark, sf_small)
    ML.fit_forest(train)
    assert sorted(p for task in taken for p in task) == sorted(r[0] for r in train.select(P).collect())
    assert len(taken) > 1 and all(task == sorted(task) for task in taken)
