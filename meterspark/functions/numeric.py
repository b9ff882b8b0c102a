"""Predicates on double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def is_finite(c: Column | str) -> Column:
    """True when the value is a real number: not NULL, not NaN, not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    # NaN compares above every double in Spark, so the bound also rejects NaN.
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def is_number_present(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN (infinities count as present)."""
    c = F.col(c) if isinstance(c, str) else c
    # isnan(NULL) is false in Spark, so NULL needs its own test.
    return c.isNotNull() & ~F.isnan(c)
