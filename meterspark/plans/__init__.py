"""Whole jobs over a folder of stored tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame.  Jobs with side outputs
(tables, models, JSON, CSV) write them under a fresh folder from
:func:`meterspark.session.work_dir`.  Where plain SQL states the same result, the SQL
sits beside the job as a constant named ``<JOB>_SQL``; the test suite runs it in
DuckDB over the same Parquet files and compares.
"""
