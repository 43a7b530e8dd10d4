"""Run events: the progress reports of finished streaming queries, kept as a table.

Each micro-batch of a query reports its time, batch id, input rows and
durations. ``StreamingQuery.recentProgress`` keeps only the newest reports, so
a listener receives them all; after each run they are appended to a Parquet
log, which then holds every batch of every run.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

EVENT_SCHEMA = (
    "timestamp timestamp, layer string, table_name string, run_id string, batch_id bigint, "
    "num_input_rows bigint, trigger_ms bigint, details string"
)


REPORT_SECONDS = 300  # for the last report of a finished query to arrive


class RunReports(StreamingQueryListener):
    """All progress reports of the queries that are started inside its ``with`` block."""

    def __init__(self, spark: SparkSession):
        self._session = spark
        self._reports: dict[str, list[StreamingQueryProgress]] = {}
        self._ended: dict[str, threading.Event] = {}

    def __enter__(self) -> RunReports:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._reports.setdefault(str(event.progress.runId), []).append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def of(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        """Wait for the query to finish; one report per batch. A failed query raises its error."""
        query.awaitTermination()
        run = str(query.runId)
        if not self._ended.setdefault(run, threading.Event()).wait(REPORT_SECONDS):
            raise TimeoutError(f"the reports of streaming run {run} did not arrive")
        return self._reports.get(run, [])


def _parse_time(text: str) -> _dt.datetime:
    """Progress times are ISO-8601 UTC text such as ``2024-01-02T03:04:05.678Z``."""
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def progress_events(
    reports: Iterable[StreamingQueryProgress], layer: str, table_name: str, read: Mapping[int, int] | None = None
) -> list[tuple]:
    """One event per reported micro-batch.

    A batch that is read several times reports its rows as often; ``read``
    gives their true number by batch id.
    """
    rows = []
    for p in reports:
        durations = p.durationMs or {}
        rows.append(
            (
                _parse_time(p.timestamp),
                layer,
                table_name,
                str(p.runId),
                int(p.batchId),
                int(p.numInputRows or 0) if read is None else read.get(p.batchId, 0),
                int(durations.get("triggerExecution", 0)),
                p.json,
            )
        )
    return rows


def append_events(spark: SparkSession, log_path: str, events: Iterable[tuple]) -> None:
    """Append events to the log at ``log_path``; nothing is written for no events."""
    rows = list(events)
    if rows:
        spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("append").parquet(log_path)


def recent_events(log: DataFrame, layer: str | None = None, n: int = 100) -> DataFrame:
    """The newest ``n`` events of the log, optionally of one layer, newest first.

    Planned as a per-task top-n and one final merge of at most ``n`` rows per task.
    """
    if layer is not None:
        log = log.where(F.col("layer") == layer)
    return log.orderBy(F.col("timestamp").desc(), F.col("table_name"), F.col("batch_id").desc()).limit(n)
