"""The end-to-end batch flow that prepares everything the feed scorer loads.

raw exports -> cleaned, calendar-enriched table and load profiles
            -> model-ready table
            -> threshold JSON (mean + 3σ) and the linear and forest models

Each step reads what the previous one wrote, so a failed step can be rerun alone.
The returned paths are what :func:`meterspark.streaming.job.start_scoring` takes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.operators import anomaly as A
from meterspark.operators import models as ML
from meterspark.operators.cleaning import to_ml_ready
from meterspark.plans.cleaning import clean_and_write
from meterspark.session import use_utc
from meterspark.sources.sinks import write_parquet
from meterspark.sources.threshold_json import save_threshold


@dataclass
class Artefacts:
    cleaned: str
    ml_ready: str
    threshold: str
    linear_model: str
    forest_model: str
    audit: dict
    metrics: list[dict]


def with_row_key(df: DataFrame) -> DataFrame:
    """A key for the split that rows without an id have too: their meter and reading time."""
    return df.withColumn("reading_id", F.concat_ws(":", "meter_id", F.unix_seconds("timestamp")))


def prepare_scoring(spark: SparkSession, raw: DataFrame, out: str, fit_forest: bool = True) -> Artefacts:
    """Run the batch flow over raw export lines ``raw`` and write every artefact under ``out``."""
    use_utc(spark)
    cleaned = clean_and_write(spark, raw, out)
    ml_path = f"{out}/ml_ready"
    write_parquet(to_ml_ready(spark.read.parquet(cleaned["cleaned"])), ml_path)
    ready = spark.read.parquet(ml_path)

    threshold_path = f"{out}/thresholds"
    save_threshold(A.zscore_threshold(ready), threshold_path)

    rows = ML.with_split(ML.complete_rows(with_row_key(ready)))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    metrics, paths = [], {}
    fits = [("linear", ML.fit_linear)] + ([("random_forest", ML.fit_forest)] if fit_forest else [])
    for name, fit in fits:
        model = fit(train)
        paths[name] = f"{out}/{name}_model"
        ML.save_model(model, paths[name])
        m = ML.regression_metrics(ML.predict(model, test)).collect()[0].asDict()
        metrics.append({"model": name, **m})
    return Artefacts(
        cleaned=cleaned["cleaned"],
        ml_ready=ml_path,
        threshold=threshold_path,
        linear_model=paths["linear"],
        forest_model=paths.get("random_forest", ""),
        audit=cleaned["audit"],
        metrics=metrics,
    )
