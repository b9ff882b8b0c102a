"""Calendar parts of a reading time (session clock UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekend_flag(weekday: Column | str) -> Column:
    """1 on Sunday (1) or Saturday (7), otherwise 0."""
    w = F.col(weekday) if isinstance(weekday, str) else weekday
    return F.when(w.isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column | str = "timestamp", weekday_name: str = "weekday", with_day: bool = True) -> dict[str, Column]:
    """hour 0-23, day of month, month 1-12, weekday (1 = Sunday) and is_weekend.

    ``dayofweek`` counts from Sunday = 1; Spark's ``weekday`` (Monday = 0) is not used.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    cols: dict[str, Column] = {"hour": F.hour(t)}
    if with_day:
        cols["day"] = F.dayofmonth(t)
    cols["month"] = F.month(t)
    cols[weekday_name] = F.dayofweek(t)
    cols["is_weekend"] = weekend_flag(F.dayofweek(t))
    return cols
