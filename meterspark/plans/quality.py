"""Data-quality reports over stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.continuity import reading_gaps
from meterspark.plans._common import history


def reading_gaps_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, each run of missing readings longer than its usual reading interval."""
    return reading_gaps(history(spark, data_dir, ["meter_id", "timestamp"]))


READING_GAPS_PER_METER_SQL = """
WITH d AS (SELECT DISTINCT meter_id, timestamp FROM power_history WHERE timestamp IS NOT NULL),
i AS (SELECT meter_id, lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS prev_ts, timestamp AS ts FROM d),
s AS (SELECT meter_id, prev_ts, ts, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS seconds FROM i WHERE prev_ts IS NOT NULL),
c AS (SELECT meter_id, seconds, count(*) AS n FROM s GROUP BY 1, 2),
cad AS (SELECT meter_id, first(seconds ORDER BY n DESC, seconds ASC) AS cadence_seconds FROM c GROUP BY 1)
SELECT s.meter_id, prev_ts AS gap_start, ts AS gap_end, seconds AS gap_seconds, cadence_seconds,
       CAST(ceil(seconds / cadence_seconds) - 1 AS BIGINT) AS n_missing
FROM s JOIN cad USING (meter_id)
WHERE seconds > cadence_seconds
"""


def daily_energy_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC day: energy in kWh and the share covered by the three sub-meters."""
    from meterspark.operators.continuity import daily_energy

    cols = ["meter_id", "timestamp", "Global_active_power", "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
    return daily_energy(history(spark, data_dir, cols))


DAILY_ENERGY_PER_METER_SQL = """
WITH d AS (SELECT DISTINCT meter_id, timestamp FROM power_history WHERE timestamp IS NOT NULL),
i AS (SELECT meter_id, lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS prev_ts, timestamp AS ts FROM d),
s AS (SELECT meter_id, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS seconds FROM i WHERE prev_ts IS NOT NULL),
c AS (SELECT meter_id, seconds, count(*) AS n FROM s GROUP BY 1, 2),
cad AS (SELECT meter_id, first(seconds ORDER BY n DESC, seconds ASC) AS cadence_seconds FROM c GROUP BY 1),
r AS (SELECT meter_id, timestamp, max(Global_active_power) AS p,
             coalesce(max(Sub_metering_1), 0) + coalesce(max(Sub_metering_2), 0) + coalesce(max(Sub_metering_3), 0) AS sub_wh
      FROM power_history
      WHERE Global_active_power IS NOT NULL AND NOT isnan(Global_active_power) AND timestamp IS NOT NULL
      GROUP BY 1, 2),
g AS (SELECT meter_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_readings,
             sum(p * cadence_seconds / 3600.0) AS energy_kwh, sum(sub_wh / 1000.0) AS sub_metered_kwh
      FROM r LEFT JOIN cad USING (meter_id) GROUP BY 1, 2)
SELECT *, CASE WHEN energy_kwh = 0 THEN NULL ELSE sub_metered_kwh / energy_kwh END AS sub_metered_share FROM g
"""
