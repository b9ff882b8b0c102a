"""Least squares from cross-products: many fits from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cross_products(rows: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of ``columns``, in one aggregation.  Without rows they are NaN."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    found = rows.agg(*[F.avg(c) for c in columns], *[F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")) for i, j in pairs]).first()
    values = np.array([np.nan if v is None else v for v in found])
    means, spread = values[: len(columns)], np.empty((len(columns), len(columns)))
    for (i, j), v in zip(pairs, values[len(columns) :]):
        spread[i, j] = spread[j, i] = v
    return means, spread


def fit_from(means: np.ndarray, spread: np.ndarray, features: Sequence[int], label: int) -> tuple[float, np.ndarray]:
    """Intercept and weights of the least-squares fit of ``label`` on ``features``, given by position.

    If several sets of weights are optimal, the smallest is taken.
    """
    at = list(features)
    scale = np.sqrt(np.diag(spread)[at])
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(spread[np.ix_(at, at)] / np.outer(scale, scale), spread[at, label] / scale, rcond=1e-12)[0] / scale
    return float(means[label] - weights @ means[at]), weights


def independent(spread: np.ndarray, features: Sequence[int]) -> list[int]:
    """``features`` without those that are constant or follow from the ones before; a fit needs no more."""
    kept: list[int] = []
    for f in features:
        own = spread[f, f]
        if kept:
            across = spread[kept, f]
            own = own - across @ np.linalg.solve(spread[np.ix_(kept, kept)], across)
        if own > 1e-9 * spread[f, f]:
            kept.append(f)
    return kept


def estimate(intercept: float, weights: Sequence[float], features: Sequence[str]) -> Column:
    """The fit's estimate as a column."""
    total = F.lit(float(intercept))
    for w, f in zip(weights, features):
        total = total + F.lit(float(w)) * F.col(f)
    return total


def ablation(train: DataFrame, test: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Error on ``test`` of the fit with all ``features`` (``none``) and of those that leave one out.

    One pass over ``train`` gives the cross-products for all fits, and one over ``test`` their errors.
    """
    columns = [*features, label]
    means, spread = cross_products(train, columns)
    kept = {"none": list(range(len(features)))} | {f: [i for i in range(len(features)) if i != k] for k, f in enumerate(features)}
    empty = bool(np.isnan(means).any())
    sums = [F.var_pop(label).alias("spread")]
    for n, at in enumerate(kept.values()):
        guess = F.lit(None).cast("double") if empty else estimate(*fit_from(means, spread, at, len(features)), [features[i] for i in at])
        error = F.col(label) - guess
        sums += [F.avg(error * error).alias(f"mse_{n}"), F.avg(F.abs(error)).alias(f"mae_{n}")]
    rows = [F.struct(F.lit(name).alias("left_out"), F.sqrt(f"mse_{n}").alias("rmse"), F.col(f"mae_{n}").alias("mae"), (1 - F.try_divide(f"mse_{n}", "spread")).alias("r2")) for n, name in enumerate(kept)]
    return test.agg(*sums).select(F.inline(F.array(*rows)))
