"""Column expressions shared by batch jobs and the stream."""

from meterspark.functions.numeric import is_finite, is_number_present
from meterspark.functions.parsing import measure_value, reading_time, reading_time_text
from meterspark.functions.calendar import calendar_columns
from meterspark.functions.hashing import key_hash
from meterspark.functions.alerts import alert_status, over_limit

__all__ = [
    "is_finite",
    "is_number_present",
    "measure_value",
    "reading_time",
    "reading_time_text",
    "calendar_columns",
    "key_hash",
    "alert_status",
    "over_limit",
]
