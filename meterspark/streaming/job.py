"""The scoring job: watch the feed folder, score each accepted file, write alerts.

The threshold and the linear model are loaded once, before the queries start.  One
definition of the alert rows feeds two queries: the CSV folder (every row, with its
own checkpoint) and the console (every row or only alerts, with its own checkpoint).
Both are started and awaited.  Lines missing a feature are dropped and counted per
micro-batch through observed metrics in the query progress.
"""

from __future__ import annotations

import logging

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from meterspark.columns import ALERT_SCHEMA, MAX_ERROR_KW
from meterspark.operators.models import load_model
from meterspark.sources.threshold_json import load_threshold
from meterspark.streaming import scoring as S
from meterspark.streaming.sinks import await_all, start_console_sink, start_csv_sink
from meterspark.streaming.source import feed_stream

logger = logging.getLogger("meterspark")


class LineCountReporter(StreamingQueryListener):
    """Logs, for every finished micro-batch of a scoring query, its lines and dropped lines.

    The counts come from the query's observed metrics, so they cost no extra pass.
    ``batches`` keeps them per query id, for as long as the listener is registered.
    """

    def __init__(self, metric: str = "feed_lines") -> None:
        self.metric = metric
        self.batches: dict[str, list[dict]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = (progress.observedMetrics or {}).get(self.metric)
        if row is None:
            return
        entry = {"batch": progress.batchId, "n_lines": row["n_lines"], "n_dropped": row["n_dropped"]}
        self.batches.setdefault(str(progress.id), []).append(entry)
        logger.info(f"feed batch {progress.batchId}: {entry['n_lines']} lines, {entry['n_dropped']} dropped")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


@dataclass
class ScoringRun:
    queries: list[StreamingQuery]
    output: str
    keep: tuple[str, ...] = ()
    dropped: list[dict] = field(default_factory=list)

    def collect_metrics(self) -> list[dict]:
        """Per micro-batch line and dropped-line counts of the CSV query."""
        out = []
        for p in self.queries[0].recentProgress:
            m = (p.observedMetrics or {}).get("feed_lines")
            if m is not None:
                out.append({"batch": p.batchId, "n_lines": m["n_lines"], "n_dropped": m["n_dropped"]})
        self.dropped = out
        return out


def alert_stream(
    spark: SparkSession,
    feed_dir: str,
    model_path: str,
    threshold_path: str,
    max_error: float = MAX_ERROR_KW,
    keep: Sequence[str] = (),
    partition_column: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The alert rows of the feed as one streaming definition."""
    threshold = load_threshold(spark, threshold_path)
    scored = scored_stream(spark, feed_dir, model_path, partition_column, max_files_per_trigger)
    return S.alert_rows(scored, threshold, max_error, keep=keep)


def scored_stream(
    spark: SparkSession,
    feed_dir: str,
    model_path: str,
    partition_column: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Complete lines of accepted feed files with the model's ``prediction``."""
    model = load_model(model_path)
    lines = S.observe_lines(feed_stream(spark, feed_dir, partition_column=partition_column, max_files_per_trigger=max_files_per_trigger))
    return S.score(S.complete_lines(lines), model)


def start_scoring(
    spark: SparkSession,
    feed_dir: str,
    model_path: str,
    threshold_path: str,
    output: str,
    checkpoint_root: str,
    console: bool = True,
    console_alerts_only: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
    keep: Sequence[str] = (),
    partition_column: str | None = None,
    max_files_per_trigger: int | None = None,
    reporter: LineCountReporter | None = None,
) -> ScoringRun:
    """Start the CSV query (and the console query) over one alert definition.

    ``reporter``, when given, is registered with the session and reports every
    micro-batch's line and dropped-line counts while the stream runs.
    """
    if reporter is not None:
        spark.streams.addListener(reporter)
    alerts = alert_stream(spark, feed_dir, model_path, threshold_path, keep=keep, partition_column=partition_column, max_files_per_trigger=max_files_per_trigger)
    queries = []
    queries.append(start_csv_sink(alerts, output, f"{checkpoint_root}/csv", available_now, processing_time))
    if console:
        queries.append(
            start_console_sink(S.alerts_only(alerts, console_alerts_only), f"{checkpoint_root}/console", 20, available_now, processing_time)
        )
    return ScoringRun(queries, output, tuple(keep))


def run_scoring(spark: SparkSession, *args, timeout_s: float | None = None, **kwargs) -> ScoringRun:
    """Score every file present now (``availableNow``), wait for both queries, report."""
    run = start_scoring(spark, *args, available_now=True, **kwargs)
    await_all(run.queries, timeout_s)
    metrics = run.collect_metrics()
    dropped = sum(m["n_dropped"] for m in metrics)
    logger.info(f"stream scoring: {len(metrics)} batches, {sum(m['n_lines'] for m in metrics)} lines, {dropped} dropped")
    return run


def read_alerts(spark: SparkSession, output: str, keep: Sequence[str] = ()) -> DataFrame:
    """The committed CSV output of the scoring job."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keep] + ALERT_SCHEMA.fields)
    return spark.read.schema(schema).option("header", True).csv(output)
