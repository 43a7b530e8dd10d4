"""Message-bus sources with the 7-column envelope
``key, value, topic, partition, offset, timestamp, timestampType``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic; yields the envelope columns.

    Needs the ``spark-sql-kafka`` package on the classpath. Offsets are kept
    in the query's checkpoint, so a restart neither skips nor repeats messages.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_envelope_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope rows stored as Parquet (a topic export, or a single file).

    Same columns as :func:`read_topic`, so everything downstream runs unchanged.
    """
    from tidewater.sources.tables import stream_path

    return stream_path(spark, path, max_files_per_trigger)
