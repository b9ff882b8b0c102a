"""Scoring of feed lines: shared by the stream and by batch replays of history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.columns import FEATURES, MAX_ERROR_KW, P
from meterspark.functions.alerts import alert_status, over_limit

ALERT_COLUMNS = ("timestamp", "real", "pred", "error", "anom_thr", "anom_err", "status")


def missing_feature(features: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull()
    return cond


def observe_lines(stream: DataFrame, name: str = "feed_lines", features: Sequence[str] = FEATURES) -> DataFrame:
    """Count lines and lines missing a feature in every micro-batch (query progress metrics)."""
    return stream.observe(
        name,
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(missing_feature(features)).alias("n_dropped"),
    )


def complete_lines(stream: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Lines whose ten features are all present; the others are dropped."""
    return stream.where(~missing_feature(features))


def score(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``prediction`` from the saved pipeline (feature assembly included)."""
    return model.transform(lines).drop("features")


def alert_rows(
    scored: DataFrame,
    threshold: float | Column | None,
    max_error: float = MAX_ERROR_KW,
    keep: Sequence[str] = (),
    value: str = P,
) -> DataFrame:
    """Rounded values, the threshold and error flags on unrounded values, and status.

    A NULL or NaN power gives NULL real and error, both flags 0 and status OK.
    """
    p = F.col(value)
    present = p.isNotNull() & ~F.isnan(p)
    err = F.abs(p - F.col("prediction"))
    thr = threshold if isinstance(threshold, Column) or threshold is None else F.lit(float(threshold))
    anom_thr = over_limit(p, thr).cast("int")
    anom_err = over_limit(err, F.lit(float(max_error))).cast("int")
    real = F.when(present, F.round(p, 3))
    return scored.select(
        *keep,
        "timestamp",
        real.alias("real"),
        F.round("prediction", 3).alias("pred"),
        F.when(present, F.round(err, 3)).alias("error"),
        anom_thr.alias("anom_thr"),
        anom_err.alias("anom_err"),
        alert_status(real, anom_thr, anom_err).alias("status"),
    )


def alerts_only(alerts: DataFrame, enabled: bool = False) -> DataFrame:
    """The alert rows only, when ``enabled``; otherwise every row."""
    return alerts.where((F.col("anom_thr") == 1) | (F.col("anom_err") == 1)) if enabled else alerts
