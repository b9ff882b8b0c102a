"""Jobs over raw exports that deal with deliveries: repeats, conflicts, keyed merges,
incremental runs, and the capped exploration report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.columns import MAX_KW, MEASURES, P, RAW_COLUMNS
from meterspark.operators import cleaning as C
from meterspark.operators import merge as M
from meterspark.operators.correlation import MATRIX_VARIABLES, correlation_matrix
from meterspark.operators.duplicates import conflicting_readings as conflicts
from meterspark.operators.duplicates import duplicate_lines
from meterspark.operators.histogram import histogram
from meterspark.operators.profiles import profile
from meterspark.operators.sampling import sample_rows
from meterspark.plans._common import raw_lines
from meterspark.plans.cleaning import CLEAN_SELECT_SQL, PARSED_SQL, VALID_SQL, clean_and_write
from meterspark.session import work_dir
from meterspark.sources.sinks import write_csv, write_parquet

logger = logging.getLogger("meterspark")


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered more than once, verbatim, with their number of copies."""
    return duplicate_lines(raw_lines(spark, data_dir))


DUPLICATE_LINES_REPORT_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, CAST(count(*) AS BIGINT) AS n_copies FROM power_raw "
    f"GROUP BY ALL HAVING count(*) > 1"
)


def _valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validated(raw_lines(spark, data_dir)).where(F.col("_valid"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings exported more than once with different values."""
    return conflicts(_valid_lines(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""
WITH p AS ({PARSED_SQL}), v AS (SELECT * FROM p WHERE {VALID_SQL})
SELECT meter_id, timestamp, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT ({', '.join(MEASURES)})) AS BIGINT) AS n_versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM v GROUP BY meter_id, timestamp
HAVING count(DISTINCT ({', '.join(MEASURES)})) > 1
"""

_RESULT_COLUMNS = ("meter_id", "timestamp", *MEASURES, "exported_at")


def upsert_corrected_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all raw exports into a cleaned table keyed by meter and time; latest export wins."""
    table = f"{out or work_dir(spark, 'upsert')}/readings"
    M.merge_into(spark, _valid_lines(spark, data_dir), table)
    return M.read_merged(spark, table).select(*_RESULT_COLUMNS)


_ORDER_SQL = ", ".join(["exported_at DESC", "export_file DESC"] + [f"{m} DESC" for m in MEASURES])
UPSERT_CORRECTED_READINGS_SQL = f"""
WITH p AS ({PARSED_SQL}), v AS (SELECT * FROM p WHERE {VALID_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id, timestamp ORDER BY {_ORDER_SQL}) AS rn FROM v)
SELECT {', '.join(_RESULT_COLUMNS)} FROM r WHERE rn = 1
"""


def incremental_clean_restart(spark: SparkSession, data_dir: str, cut: str | None = None) -> DataFrame:
    """Merge export files in two runs around a cut time, then a third run with nothing new.

    The first run sees only files exported before the cut (by default the median
    ``exported_at``); the second, after a stop, is offered every file and merges only
    those missing from the processed-files log.  The final table equals a one-pass
    merge of everything.
    """
    raw = raw_lines(spark, data_dir)
    base = work_dir(spark, "incremental")
    table, log = f"{base}/readings", f"{base}/processed_files"
    cut_col = F.lit(cut).cast("timestamp") if cut else raw.select(F.percentile_approx(F.col("exported_at").cast("double"), 0.5).cast("timestamp")).scalar()

    def run(offered: DataFrame) -> int:
        valid = C.validated(offered).where(F.col("_valid"))
        return M.merge_new_files(spark, valid, offered.select("export_file"), table, log)

    first = run(raw.where(F.col("exported_at") < cut_col))
    second = run(raw)
    third = run(raw)
    logger.info(f"incremental_clean_restart: files merged per run {first}, {second}, {third}")
    return M.read_merged(spark, table).select(*_RESULT_COLUMNS)


INCREMENTAL_CLEAN_RESTART_SQL = UPSERT_CORRECTED_READINGS_SQL


def exploration_report(spark: SparkSession, data_dir: str, max_kw: float = MAX_KW, out: str | None = None) -> DataFrame:
    """Capped cleaning, weekday load profile, and the exploration side outputs.

    Side outputs under a fresh folder: the capped cleaned table, hour and day profiles,
    a 1% Bernoulli sample (seed 42) of the four plotted measures, its correlation
    matrix as headered CSV, a 50-bin power histogram and the voltage/power pairs.
    """
    out = out or work_dir(spark, "exploration")
    result = clean_and_write(spark, raw_lines(spark, data_dir), out, max_kw=max_kw)
    logger.info(f"exploration_report: {result['audit']}")
    capped = spark.read.parquet(result["cleaned"])
    sampled = sample_rows(capped.select(*MATRIX_VARIABLES), 0.01)
    write_parquet(sampled, f"{out}/sample")
    sampled = spark.read.parquet(f"{out}/sample")
    write_csv(correlation_matrix(sampled), f"{out}/correlation_matrix", single_file=True)
    write_parquet(histogram(sampled, P, 50), f"{out}/histogram")
    write_parquet(sampled.select(F.col("Voltage").alias("x"), F.col(P).alias("y")), f"{out}/scatter")
    return profile(capped, ["weekday"], "avg_consumption_weekday", with_count=False)


EXPLORATION_REPORT_SQL = f"""
WITH p AS ({PARSED_SQL}), c AS (SELECT {CLEAN_SELECT_SQL} FROM p WHERE {VALID_SQL} AND Global_active_power <= 12)
SELECT weekday, avg(Global_active_power) AS avg_consumption_weekday FROM c GROUP BY weekday
"""
