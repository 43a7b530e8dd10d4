"""Micro-batches handed to a function, with the rows of each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_path: str
) -> tuple[StreamingQuery, dict[int, int]]:
    """Run all unread rows through ``process``, batch by batch.

    Returns the running query and a dictionary that gets the number of rows of
    each batch; counting them reads no column.
    """
    rows: dict[int, int] = {}

    def counted(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)
        rows[batch_id] = batch.count()

    writer = stream.writeStream.foreachBatch(counted).option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start(), rows
