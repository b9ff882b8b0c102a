"""Session settings and the shared work folder.

All calendar logic assumes the session clock is UTC, so every job calls
:func:`use_utc` before it builds a plan.  Jobs that write intermediate tables, models
or stream checkpoints put them under :func:`work_dir`, which lives in the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage that survives the loss of an
executor).  Only when that setting is absent, as in a local run, a fresh folder is
made and registered as the checkpoint folder.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

logger = logging.getLogger("meterspark")


def build_session(master: str | None = "local[*]", app_name: str = "meterspark", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC clock, adaptive execution.

    ``conf`` adds or overrides settings, for example ``{"spark.sql.shuffle.partitions": "2000"}``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: reading times are UTC wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def least_pieces(spark: SparkSession) -> int:
    """In how many pieces rows are dealt anew, so that all cores work on them."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; made and registered only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # Only for sessions without shared storage configured, such as a local run.
        current = tempfile.mkdtemp(prefix="meterspark-checkpoint-")
        logger.warning("spark.checkpoint.dir is not set; using local folder %s", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job, under the shared folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/meterspark-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
