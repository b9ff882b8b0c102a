"""Repeatable pseudo-random membership from a row key.

``key_hash(key, salt)`` is the integer value of the first eight hex digits of
``md5(salt || key)``.  It depends only on the key, so a split or sample built on it is
the same however the input is partitioned, ordered or recomputed after a lost task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column | str, salt: str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
