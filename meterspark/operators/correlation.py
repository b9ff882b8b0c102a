"""Pearson correlations computed by Spark aggregates.

Each pair uses only rows where both values are present (neither NULL nor NaN).  A
coefficient is ``covar_samp / (σx·σy)`` over those rows, divided with ``try_divide``
so that a constant variable or fewer than two rows give NULL instead of an error.
The whole matrix is one aggregation pass; no sample is pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.columns import P
from meterspark.functions.numeric import is_number_present

MATRIX_VARIABLES = ("Global_active_power", "Voltage", "Global_reactive_power", "Global_intensity")


def pair_correlation(x: str, y: str) -> Column:
    both = is_number_present(x) & is_number_present(y)
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def self_correlation(x: str) -> Column:
    """1 for a variable with at least two distinct present values, else NULL."""
    xs = F.when(is_number_present(x), F.col(x))
    return F.when(F.stddev_samp(xs) > 0, F.lit(1.0))


def correlation_matrix(df: DataFrame, variables: Sequence[str] = MATRIX_VARIABLES, label: str = "variable") -> DataFrame:
    """One row per variable with its correlation to every variable (symmetric)."""
    k = len(variables)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            expr = self_correlation(variables[i]) if i == j else pair_correlation(variables[i], variables[j])
            aggs.append(expr.alias(f"c{i}_{j}"))
    wide = df.agg(*aggs)

    def cell(i: int, j: int) -> str:
        return f"c{min(i, j)}_{max(i, j)}"

    parts = ", ".join(f"'{variables[i]}', " + ", ".join(cell(i, j) for j in range(k)) for i in range(k))
    names = ", ".join(f"`{v}`" for v in variables)
    return wide.selectExpr(f"stack({k}, {parts}) AS ({label}, {names})")


def correlation_per_group(
    df: DataFrame,
    key: str = "meter_id",
    target: str = P,
    others: dict[str, str] | None = None,
) -> DataFrame:
    """Per group: row count and the correlation of ``target`` with each other variable."""
    others = others or {"corr_voltage": "Voltage", "corr_reactive": "Global_reactive_power", "corr_intensity": "Global_intensity"}
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    aggs += [pair_correlation(target, col).alias(name) for name, col in others.items()]
    return df.groupBy(key).agg(*aggs)
