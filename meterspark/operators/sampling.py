"""Random samples without replacement.

Two modes:

- ``key`` given: a row is kept when the md5 hash of ``s<seed>:<key>`` falls in the
  first ``fraction`` of the hash range.  Membership depends only on the key, so the
  sample is the same on every rerun, however the input is partitioned.
- no key: Spark's Bernoulli ``sample`` with the seed, for tables without a key (such
  as cleaned raw lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.columns import SEED
from meterspark.functions.hashing import key_hash

_SCALE = 1_000_000


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = SEED, key: str | None = None) -> DataFrame:
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    cut = int(round(fraction * _SCALE))
    return df.where((key_hash(key, f"s{seed}:") % F.lit(_SCALE)) < F.lit(cut))
