"""Alert rules of the scorer, shared by the stream and the batch replay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterspark.columns import ALERT_PREFIX, ALERT_SUFFIX, OK_STATUS


def over_limit(value: Column, limit: Column | float | None) -> Column:
    """1 when ``value`` is a number strictly above ``limit``; NULL, NaN or no limit give 0."""
    if limit is None:
        return F.lit(0)
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    return F.when(F.coalesce((value > lim) & ~F.isnan(value), F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def alert_status(real_rounded: Column, anom_thr: Column, anom_err: Column) -> Column:
    """The status text: the alert text with the rounded power when a flag is set, else OK.

    The power is written in its shortest decimal form with at least one fractional
    digit (``5.0``, ``4.263``), as Spark casts a double to text.
    """
    alert = (anom_thr == 1) | (anom_err == 1)
    return F.when(alert, F.concat(F.lit(ALERT_PREFIX), real_rounded.cast("string"), F.lit(ALERT_SUFFIX))).otherwise(F.lit(OK_STATUS))
