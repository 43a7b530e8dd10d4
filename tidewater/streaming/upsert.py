"""Latest-row upsert by key (slowly changing dimension, type 1) on Parquet.

Parquet has no MERGE, and a table cannot be overwritten while it is read. So
each micro-batch writes a new version of the snapshot into its own folder,
``v=<number>``: the latest version and the batch are reduced per key to the row
with the greatest ``(sequence, tie-breakers)``. Because the reduction is a
maximum, the result does not depend on how rows are split into batches or in
which order they arrive, and a replayed batch changes nothing. Versions are
numbered by the snapshot itself, so a stream with a new checkpoint adds to what
is there. While a run goes on, the two newest versions that it wrote stay.

Where the table format has MERGE (Delta, Iceberg), the same reduction of the
batch can feed a ``MERGE INTO`` instead of a rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.versions import Versions


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """One row per key: the whole row with the greatest sequence value.

    Rows that tie on the sequence are ordered by every other column (a NULL
    below any value), so the winner is the same however the input is split.
    The maximum combines map-side, so a key with many versions is no hot spot.
    """
    others = [c for c in df.columns if c not in keys and c != sequence]
    latest = df.groupBy(*keys).agg(F.max(F.struct(sequence, *others)).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


class Snapshot(Versions):
    """A keyed current-state table stored as numbered versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sequence: str, schema=None):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.sequence = sequence
        self.schema = schema
        self._batches = 0  # merged by this object

    def current(self) -> DataFrame:
        df = self.read()
        if df is None:
            if self.schema is None:
                raise RuntimeError(f"no snapshot under {self.path} yet")
            return self.spark.createDataFrame([], self.schema)
        return df

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: fold ``batch`` into the latest version; its id does not matter."""
        previous = self.read()
        combined = batch if previous is None else previous.unionByName(batch.select(*previous.columns))
        self.write(latest_per_key(combined, self.keys, self.sequence))
        self._batches += 1
        if self._batches > 2:
            self.drop_superseded(keep=2)


def upsert_stream(
    changes: DataFrame,
    snapshot: Snapshot,
    checkpoint_path: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Run the change stream into ``snapshot``; ``wait`` for the available rows or return the running query."""
    writer = changes.writeStream.foreachBatch(snapshot.merge_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query
