"""Parsing of raw export text.

Raw exports carry every field as text.  Cleaning accepts only what the export format
promises and turns everything else into NULL, without raising:

- reading time: ``Date`` and ``Time`` joined by one space, day first,
  ``d/M/yyyy H:mm:ss`` (one or two digits for day, month and hour, two for minutes
  and seconds, four for the year), a real calendar date and time, read as UTC;
- measures: a plain decimal number such as ``17.000`` or ``0.400``; ``?``, empty,
  NULL, ``NaN``, ``Infinity``, a comma decimal or any other text is missing.

A regular expression fixes the shape first, because Spark's own parsers are more
lenient than the format (they accept ``1e3``, ``1.5d``, hex floats, padded text and
three-digit hours).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterspark.columns import FEED_TIME_PATTERN, RAW_TIME_PATTERN
from meterspark.functions.numeric import is_finite

# Shapes end in \\z: in Java, $ also matches before a final line break.

# Shape of the joined reading time text.
READING_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# Shape of a plain decimal number.
PLAIN_DECIMAL_SHAPE = r"^-?[0-9]+([.][0-9]+)?\z"

# Shape of a feed timestamp.
FEED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z\z"


def reading_time_text(date: Column | str = "Date", time: Column | str = "Time") -> Column:
    """Date and Time joined by one space; a NULL part is skipped."""
    return F.concat_ws(" ", F.col(date) if isinstance(date, str) else date, F.col(time) if isinstance(time, str) else time)


def reading_time(date: Column | str = "Date", time: Column | str = "Time", pattern: str = RAW_TIME_PATTERN) -> Column:
    """The reading timestamp, or NULL when the text is not a real day-first date and time."""
    text = reading_time_text(date, time)
    return F.when(text.rlike(READING_TIME_SHAPE), F.try_to_timestamp(text, F.lit(pattern)))


def feed_time(text: Column | str = "timestamp") -> Column:
    """The time of a feed line, or NULL when the text is not a real ISO date and time with milliseconds and Z."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(FEED_TIME_SHAPE), F.try_to_timestamp(t, F.lit(FEED_TIME_PATTERN)))


def measure_value(text: Column | str) -> Column:
    """The measure as a finite double, or NULL when the text is not a plain decimal."""
    t = F.col(text) if isinstance(text, str) else text
    value = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL_SHAPE) & is_finite(value), value)


def measure_is_blank(text: Column | str) -> Column:
    """True when the measure text marks a missing value: '?', empty or NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | (t == F.lit("?")) | (t == F.lit(""))
