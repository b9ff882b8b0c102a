"""The feed source: a folder that receives headered, comma-separated files.

A file is accepted if its first line equals the expected header exactly, case included.  Files are
read whole, one row each, so the decision is made once per file and holds for all of its lines; a
file that can't be read to its end stops the query instead of being scored in part.  Feed files hold
a few thousand lines.  Lines are bound to the schema by position; a short or malformed line gives
NULL fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterspark.columns import FEED_SCHEMA


def feed_stream(
    spark: SparkSession,
    folder: str,
    file_column: str = "feed_file",
    partition_column: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """A streaming frame of the lines of accepted files, with the name of the file each came in.

    The file name is taken from the file itself, or, when ``partition_column`` is
    given, from ``<partition_column>=<name>`` folders.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if partition_column:
        reader = reader.schema(f"value string, `{partition_column}` string")
    name = F.col(partition_column) if partition_column else F.col("_metadata.file_name")
    files = reader.text(folder, wholetext=True).select(F.split("value", r"\r?\n").alias("lines"), name.alias(file_column))
    accepted = files.where(F.get("lines", F.lit(0)) == ",".join(schema.names))
    lines = accepted.select(file_column, F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line")).where("line <> ''")
    parsed = lines.select(F.from_csv("line", schema.toDDL(), {"mode": "PERMISSIVE"}).alias("fields"), file_column)
    return parsed.select("fields.*", file_column)
