"""Batch checks of arrived feed files against reference SQL."""

from __future__ import annotations

import pytest

from meterspark.plans import feed as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.feed_header_check, plans.FEED_HEADER_CHECK_SQL),
    (plans.feed_row_validation, plans.FEED_ROW_VALIDATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d, sql))


def test_rejects_mismatching_headers(spark, data_root):
    rows = plans.feed_header_check(spark, f"{data_root}/sf0.1").collect()
    assert sum(not r.accepted for r in rows) >= 1
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.1/feed_files.parquet").count()
