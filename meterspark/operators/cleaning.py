"""Cleaning of raw exports and of stored readings.

A raw line is *valid* when its reading time parses (see
:mod:`meterspark.functions.parsing`) and all seven measures are plain, finite
decimal numbers.  Invalid lines are never silently lost: :func:`quarantine` returns
them with the reason they failed, and together with :func:`clean` it partitions the
input exactly.  Everything here is a row-wise projection or filter; there is no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.columns import MAX_KW, MEASURES, P
from meterspark.functions.calendar import calendar_columns
from meterspark.functions.numeric import is_finite, is_number_present
from meterspark.functions.parsing import measure_is_blank, measure_value, reading_time


def parse_timestamp(raw: DataFrame, date: str = "Date", time: str = "Time", out: str = "timestamp", drop: bool = False) -> DataFrame:
    """Add the parsed reading time; NULL when the text is not a real day-first time."""
    df = raw.withColumn(out, reading_time(date, time))
    return df.drop(date, time) if drop else df


def parse_measures(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace each measure text by its double value, NULL when missing or unreadable."""
    return raw.withColumns({m: measure_value(m) for m in measures})


def _valid(measures: Sequence[str], ts: str = "timestamp") -> Column:
    cond = F.col(ts).isNotNull()
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return cond


def validated(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Raw lines with parsed ``timestamp`` and measures and a boolean ``_valid``."""
    return parse_measures(parse_timestamp(raw), measures).withColumn("_valid", _valid(measures))


def clean(raw: DataFrame, max_kw: float | None = None, keep: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Valid lines as typed readings with calendar parts; repeats stay repeated.

    Output: ``keep`` columns, timestamp, the seven measures, hour, day, month, weekday
    (1 = Sunday) and is_weekend.  ``max_kw`` removes (does not clip) lines whose
    active power is above it.
    """
    df = validated(raw).where(F.col("_valid"))
    if max_kw is not None:
        df = drop_extreme_peaks(df, max_kw)
    return df.select(*keep, "timestamp", *MEASURES).withColumns(calendar_columns("timestamp"))


def quarantine(raw: DataFrame, keep: Sequence[str] = ("meter_id", "export_file", "Date", "Time")) -> DataFrame:
    """Invalid raw lines with ``reason``: bad_timestamp, missing_measure or bad_number."""
    ts = reading_time("Date", "Time")
    blank = F.lit(False)
    for m in MEASURES:
        blank = blank | measure_is_blank(m)
    unreadable = F.lit(False)
    for m in MEASURES:
        unreadable = unreadable | measure_value(m).isNull()
    reason = (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(blank, F.lit("missing_measure"))
        .when(unreadable, F.lit("bad_number"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*keep, "reason")


def row_audit(raw: DataFrame) -> DataFrame:
    """One row: raw lines, raw columns, valid lines and dropped lines, in one pass."""
    n_cols = len(raw.columns)
    return (
        validated(raw)
        .agg(F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("_valid")).alias("n_clean"))
        .select(
            "n_raw",
            F.lit(n_cols).cast("int").alias("n_cols"),
            "n_clean",
            (F.col("n_raw") - F.col("n_clean")).alias("n_dropped"),
        )
    )


def audit_metrics(raw_validated: DataFrame) -> list[Column]:
    """Aggregates for ``DataFrame.observe``: counts gathered while a job writes."""
    return [F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("_valid")).alias("n_clean")]


def drop_incomplete(df: DataFrame, subset: Sequence[str] = ("timestamp",) + MEASURES) -> DataFrame:
    """Keep rows whose ``subset`` values are all present (not NULL, and not NaN for doubles)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in subset:
        cond = cond & (is_number_present(c) if types.get(c) in ("double", "float") else F.col(c).isNotNull())
    return df.where(cond)


def drop_finite_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows whose ``subset`` values are all finite numbers."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & is_finite(F.col(c).cast("double"))
    return df.where(cond)


def drop_extreme_peaks(df: DataFrame, max_kw: float = MAX_KW, value: str = P) -> DataFrame:
    """Remove rows whose power is above ``max_kw`` (or NULL/NaN); a value equal to it stays."""
    return df.where(is_number_present(value) & (F.col(value) <= F.lit(float(max_kw))))


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add hour, day, month, weekday (1 = Sunday) and is_weekend from ``ts`` (UTC)."""
    return df.withColumns(calendar_columns(ts))


def to_ml_ready(cleaned: DataFrame) -> DataFrame:
    """The model-ready projection read by the anomaly, model and export jobs."""
    return cleaned.select(
        "meter_id",
        "timestamp",
        *MEASURES,
        "hour",
        F.col("weekday").alias("dayofweek"),
        "month",
        "is_weekend",
    )
