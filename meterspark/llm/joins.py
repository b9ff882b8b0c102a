"""Building blocks of the operators: stored steps, joins that stand hot keys, and free column names."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.operators.keyed import with_value
from meterspark.session import work_dir

__all__ = ["keeping_extras", "remove_steps", "rows_by_number", "staged", "with_value"]


#: Up to this many row numbers (8 bytes each) are sent to every task.
SENT_WHOLE = 1_000_000


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back: the step is computed once, and a
    lost executor costs no more than the step at hand.  The folder's path is added to ``made``."""
    path = work_dir(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_steps(spark: SparkSession, made: list[str]) -> None:
    """Delete the folders that :func:`staged` has just made, once nothing reads them any more."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(conf).delete(path, True)


def rows_by_number(rows: DataFrame, numbers: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` whose ``key`` is among the stored ``numbers`` (``how``: left_semi) or isn't (left_anti).

    Few numbers are sent to every task, so the rows stay where they are; many are joined by a shuffle.
    """
    few = numbers.limit(SENT_WHOLE + 1).count() <= SENT_WHOLE
    return rows.join(F.broadcast(numbers) if few else numbers, key, how)


def keeping_extras(docs: DataFrame, used: Collection[str], step: Callable[[DataFrame], DataFrame], adds: Collection[str] = ()) -> DataFrame:
    """``step(docs)``, while all columns but ``used`` have neutral names, so that they can't clash with
    those that ``step`` makes.  Columns of ``docs`` named like one that it ``adds`` give way."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() in adds])
    neutral = {c if c in used else f"extra_{i}": c for i, c in enumerate(docs.columns)}
    out = step(docs.toDF(*neutral))
    return out.toDF(*[neutral.get(c, c) for c in out.columns])
