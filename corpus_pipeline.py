"""Turn raw documents into training shards: grade, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before kept and
``sf_dir`` holds the tables ``labels`` and ``benchmark``.  All stages but the last return the
columns of ``documents``; the last adds ``shard`` and ``slot``.  Between stages the documents are
written as Parquet to the shared work folder, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterspark.llm.decontamination import drop_contaminated
from meterspark.llm.joins import staged
from meterspark.llm.near_duplicates import drop_near_duplicates
from meterspark.llm.ordinal_quality import keep_good
from meterspark.llm.sharding import shard_by_size, text_size
from meterspark.llm.source_mixing import mix_sources
from meterspark.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and poor documents, as graded by a model fitted on ``labels``."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mix_sources(docs, copy_col=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into 16 shards of nearly equal size."""
    return shard_by_size(docs, text_size())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
