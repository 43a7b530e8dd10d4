"""Bronze ingest: append every new source row, stamped with the run time and the
source name. No row is filtered, cast, trimmed or deduplicated."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.cleaning import audit_stamp


def start_append(
    stream: DataFrame,
    target_path: str,
    checkpoint_path: str,
    query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream to Parquet files at ``target_path`` with exactly-once commits.

    The file sink records each committed batch in its metadata log, and the
    checkpoint records consumed source files, so a rerun on the same checkpoint
    adds only rows it has not seen.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_to_bronze(
    source: DataFrame,
    source_name: str,
    target_path: str,
    checkpoint_path: str,
    ingest_ts: _dt.datetime | None = None,
) -> StreamingQuery:
    """Start one load: stamp the unread rows of the streaming ``source`` and append them.

    ``ingest_ts`` defaults to the start of this run, one value for all its rows.
    Returns the running query, so that several loads can run side by side.
    """
    return start_append(audit_stamp(source, source_name, ingest_ts), target_path, checkpoint_path)
