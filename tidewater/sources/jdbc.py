"""Database tables read through Spark's JDBC source, split into parallel range scans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple:
    """``(min, max)`` of the numeric ``key`` column, computed by the database itself."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS key_bounds"
    row = spark.read.jdbc(url, probe, properties=dict(properties)).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")
    ).first()
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """``SELECT * FROM table`` as a DataFrame, read by ``num_partitions`` tasks at once.

    With a numeric ``partition_column`` the key range is split into equal
    strides, one query per stride, so no single task reads the whole table;
    the bounds are asked from the database first. Filters and projections on
    the result are pushed into those queries by Spark. Without a partition
    column the table is read by one task, which suits small tables only.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
        properties=props,
    )
