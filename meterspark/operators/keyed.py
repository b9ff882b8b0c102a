"""Joins of many rows with one value per key, where a few keys may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def with_value(rows: DataFrame, values: DataFrame, key: str, deal_by: str | Column) -> DataFrame:
    """Left join ``rows`` with ``values``, which has one row per ``key``.

    Each value is repeated for :data:`SALTS` salts, and the rows of a key are dealt over them by
    a hash of ``deal_by``, so no task gets all rows of a hot key.
    """
    salted = values.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(deal_by), F.lit(SALTS)).cast("int")).join(salted, [key, "_salt"], "left").drop("_salt")
