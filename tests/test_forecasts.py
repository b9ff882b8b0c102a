"""Models fitted anew: day-ahead forecasts, ablation, and retraining with the feed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from meterspark.columns import FEATURES, P
from meterspark.operators import models as ML
from meterspark.operators.hourly import DAY_AHEAD_FEATURES, day_ahead_cases
from meterspark.operators.linear import ablation, independent
from meterspark.plans import forecasts as plans
from meterspark.plans.models import REGRESSION_METRICS_SQL
from tests.oracle import assert_same, duck

CASES = [
    (plans.day_ahead_forecast_job, plans.DAY_AHEAD_FORECAST_JOB_SQL),
    (plans.feature_ablation, plans.FEATURE_ABLATION_SQL),
    (plans.retrain_and_promote_job, plans.RETRAIN_AND_PROMOTE_JOB_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d, sql), rel=1e-6, abs_tol=1e-7)


def test_dependent_features_are_left_out():
    x = np.random.default_rng(1).normal(size=(50, 2))
    columns = np.column_stack((x[:, 0], np.full(50, 3.0), x[:, 1], x[:, 0] - 2 * x[:, 1], x[:, 1] ** 2))
    assert independent(np.cov(columns.T, bias=True), range(5)) == [0, 2, 4]


def test_forecast_from_few_cases_is_a_best_fit(spark, sf_small, scratch_dir):
    plans.day_ahead_forecast_job(spark, sf_small, scratch_dir)
    cases = spark.read.parquet(f"{scratch_dir}/day_ahead_cases").toPandas()
    at = cases["hour_start"].astype("int64")
    train = cases[(at - at.min()) * 5 < (at.max() - at.min()) * 4]
    x = np.column_stack((np.ones(len(train)), train[list(DAY_AHEAD_FEATURES)].to_numpy(float)))
    best = x @ np.linalg.lstsq(x, train["actual"].to_numpy())[0]
    model = ML.load_model(f"{scratch_dir}/day_ahead_model")
    got = ML.predict(model, spark.createDataFrame(train)).toPandas()["prediction"]
    assert np.allclose(sorted(got), sorted(best), atol=1e-6)


def test_no_feature_left_out_equals_the_hold_out_error(spark, sf_mid):
    row = plans.feature_ablation(spark, sf_mid).where("left_out = 'none'").select("rmse", "mae", "r2")
    assert_same(row, duck(sf_mid, REGRESSION_METRICS_SQL)[["rmse", "mae", "r2"]], rel=1e-7)


def test_ablation_with_a_feature_that_repeats_another(spark):
    rows = [(float(x), float(x), float(y), 3.0 * x - y + 1) for x in range(5) for y in range(4)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = {r["left_out"]: r["rmse"] for r in ablation(df, df, ["a", "b", "c"], "y").collect()}
    assert max(got["none"], got["a"], got["b"]) < 1e-9 < 1 < got["c"]
    nothing = ablation(df.limit(0), df.limit(0), ["a", "b"], "y").collect()
    assert [tuple(r) for r in nothing] == [("none", None, None, None), ("a", None, None, None), ("b", None, None, None)]


def test_cases_pair_an_hour_with_that_of_the_day_before(spark):
    start = dt.datetime(2024, 2, 28, 23)
    rows = [(1, start + dt.timedelta(hours=h), float(h)) for h in (0, 24, 25, 48)] + [(2, start, 7.0)]
    got = sorted(tuple(r)[:4] for r in day_ahead_cases(spark.createDataFrame(rows, "meter_id long, hour_start timestamp, load double")).collect())
    assert got == [(1, rows[1][1], 24.0, 0.0), (1, rows[3][1], 48.0, 24.0)]


def test_only_a_better_model_replaces_the_stored_one(spark, sf_mid, scratch_dir):
    path = f"{scratch_dir}/linear_model"
    # A stored model that always says 1,000 kW loses; the one that replaced it wins against itself.
    bad = spark.createDataFrame([(1000.0, *[float(i * k % 7) for k in range(1, 11)]) for i in range(50)], ", ".join(f"{c} double" for c in (P, *FEATURES)))
    ML.save_model(ML.fit_linear(bad), path)
    first = {r["model"]: r["promoted"] for r in plans.retrain_and_promote_job(spark, sf_mid, scratch_dir).collect()}
    stored = ML.load_model(path).stages[-1].coefficients
    second = {r["model"]: r["promoted"] for r in plans.retrain_and_promote_job(spark, sf_mid, scratch_dir).collect()}
    assert first == {"current": False, "retrained": True} and second == {"current": True, "retrained": False}
    assert ML.load_model(path).stages[-1].coefficients == stored
