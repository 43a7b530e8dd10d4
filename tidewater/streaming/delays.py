"""The mean delay per destination, from past flights first and then kept current by a stream of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.files import exists
from tidewater.sources.versions import Versions
from tidewater.streaming.messages import with_payload

MESSAGE_KEY = ("topic", "partition", "offset")


def decode_arrivals(envelopes: DataFrame) -> DataFrame:
    """``dest`` and ``arr_delay`` of every message of a late arrival; a redelivered message counts once.

    The stream remembers the position of each such message, as a redelivery may
    come at any time. For topics beyond the executors' memory, set Spark's
    RocksDB state store.
    """
    late = with_payload(envelopes).where(F.col("arr_delay") > 0)
    return late.select(*MESSAGE_KEY, "dest", "arr_delay").dropDuplicates(list(MESSAGE_KEY))


def _sums(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("dest").agg(F.count(F.lit(1)).alias("arrivals"), F.sum("arr_delay").alias("total"))


class LiveDelays:
    """Delays per destination under ``root``: the sums of past flights, the stream's state, and the current result."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._results = Versions(spark, f"{root}/result")

    def start(self, flights: DataFrame, arrivals: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Publish the result of the past ``flights``, then keep it current with the stream of ``arrivals``.

        Started again, it goes on with the stored sums and state, and does not
        read ``flights``. Copies of a flight count once.
        """
        past_path = f"{self.root}/past"
        if not exists(self.spark, f"{past_path}/_SUCCESS"):
            late = flights.where(F.col("arr_delay") > 0).select("flight_id", "dest", "arr_delay").dropDuplicates(["flight_id"])
            _sums(late).coalesce(1).write.mode("overwrite").parquet(past_path)
        past = self.spark.read.parquet(past_path)
        if self._results.latest_version() is None:
            self._publish(past, past.limit(0))

        def publish(new: DataFrame, batch_id: int) -> None:
            self._publish(past, new)

        writer = _sums(arrivals).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{self.root}/_checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _publish(self, past: DataFrame, new: DataFrame) -> None:
        """Write the next complete result; both sides have one row per destination."""
        of = lambda side, past: F.sum(F.when(F.col("past") == past, F.col(side)))
        both = past.withColumn("past", F.lit(True)).unionByName(new.withColumn("past", F.lit(False)))
        result = both.groupBy("dest").agg(
            F.coalesce(of("arrivals", True), F.lit(0)).alias("past_arrivals"), F.coalesce(of("arrivals", False), F.lit(0)).alias("new_arrivals"),
            (of("total", True) / of("arrivals", True)).alias("past_mean"), (F.sum("total") / F.sum("arrivals")).alias("retraso_medio"),
        )
        self._results.write(result.coalesce(1))
        self._results.drop_superseded(keep=2)  # who reads the last one may finish

    def current(self) -> DataFrame:
        """The result as of the last finished batch, highest mean first; may be read while the stream runs."""
        return self._results.read().orderBy(F.col("retraso_medio").desc(), F.col("dest").asc_nulls_first())
