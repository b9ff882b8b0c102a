"""Column names, schemas and constants of the readings data model."""

from __future__ import annotations

from pyspark.sql import types as T

P = "Global_active_power"

# The seven measures of a reading, in export order.
MEASURES = (
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
)

# Calendar parts stored with each model-ready reading.
CALENDAR = ("hour", "dayofweek", "month", "is_weekend")

# The ten regression features, in model order: the six measures other than active
# power, then the calendar parts as plain numbers.
FEATURES = (
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
    "hour",
    "dayofweek",
    "month",
    "is_weekend",
)

# Columns of the stored history table.
HISTORY_COLUMNS = ("reading_id", "meter_id", "timestamp") + MEASURES + CALENDAR

# Columns of the model-ready table and of every feed or replay file.
ML_READY_COLUMNS = ("meter_id", "timestamp") + MEASURES + CALENDAR

# Raw export columns: text fields as delivered.
RAW_TEXT_COLUMNS = ("Date", "Time") + MEASURES
RAW_COLUMNS = ("meter_id", "export_file", "exported_at") + RAW_TEXT_COLUMNS

# The header line every feed file must carry, exactly.
FEED_HEADER = ",".join(ML_READY_COLUMNS)

# Day-first reading time of the raw exports.
RAW_TIME_PATTERN = "d/M/yyyy H:mm:ss"

# Feed timestamps: ISO text with milliseconds and a literal Z.
FEED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Alert status texts of the scorer.
ALERT_PREFIX = "🚨 ALERT: anomaly detected (real="
ALERT_SUFFIX = ")"
OK_STATUS = "✅ OK"

# Defaults of the anomaly, cap and alert rules.
SIGMA_K = 3.0
MAX_KW = 12.0
MAX_ERROR_KW = 1.5

# Repeatable split: salt of the md5 key hash.
SPLIT_SALT = "42:"
SEED = 42

FEED_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("real", T.DoubleType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("anom_thr", T.IntegerType()),
        T.StructField("anom_err", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("mean_power", T.DoubleType()),
        T.StructField("std_power", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)
