"""meterspark: Spark jobs for household electricity meter readings.

The package cleans raw semicolon exports, derives calendar features, computes load
profiles, statistics, correlations and histograms, flags unusually high consumption,
trains and evaluates regressions of active power, and scores arriving feed files with
Structured Streaming.  Every operator is a DataFrame -> DataFrame function built on
Spark SQL and ``pyspark.ml``; batch jobs and the stream share the same expressions.

Layout:

- ``columns``    column names, schemas and constants shared by every job
- ``session``    session settings (UTC clock, shared work folder)
- ``sources``    table, CSV and JSON readers and writers
- ``functions``  column expressions (parsing, calendar, hashing, alert text)
- ``operators``  DataFrame operators (cleaning, anomalies, profiles, models, ...)
- ``plans``      whole jobs over a folder of tables, one function per report
- ``streaming``  the feed scorer: file source, scoring, sinks
"""

__version__ = "0.1.0"
