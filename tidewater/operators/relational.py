"""Ranking, top-k and positional reads that stay distributed.

``global_rank`` replaces ``rank() OVER (ORDER BY v)``: an unpartitioned window
sends every row to one task, which does not survive a large table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.workspace import shared_root

# Distinct values ranked together in one task; above this the values are cut
# into ranges at approximate quantiles and each range is ranked by its own task.
DEFAULT_VALUES_PER_RANGE = 2_000_000


def global_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str = "rank",
    descending: bool = True,
    values_per_range: int = DEFAULT_VALUES_PER_RANGE,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose value is strictly better.

    Equal values share a rank and leave gaps, exactly like SQL ``RANK()``.
    NULL values share one rank after all others when ``descending`` and before
    all others otherwise, as Spark orders NULLs by default.

    The plan never puts all rows in one task:

    1. rows are reduced to distinct values with their multiplicity (map-side
       combined, so a value held by a third of the rows is one partial row per
       task);
    2. the distinct values are cut into ranges at approximate quantiles - equal
       values always fall in the same range - and ranked within their range;
    3. each range adds the row count of the ranges above it, a table with one
       row per range;
    4. rows get their value's rank by an equi-join on the value.
    """
    shared_root(df.sparkSession)
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    n_values = counts.count()
    n_ranges = max(1, math.ceil(n_values / values_per_range))

    if n_ranges == 1:
        ranged = counts.withColumn("_range", F.lit(0))
    else:
        probs = [i / n_ranges for i in range(1, n_ranges)]
        as_double = counts.select(F.col(value_col).cast("double").alias("_v"))
        bounds = sorted(set(as_double.approxQuantile("_v", probs, 1.0 / (4 * n_ranges))))
        splits = [-math.inf] + [b for b in bounds if math.isfinite(b)] + [math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep"
        )
        ranged = bucketizer.transform(
            counts.withColumn("_v", F.col(value_col).cast("double"))
        ).select(
            value_col,
            "_rows",
            # NULL values get range -1: last in descending order, first in ascending.
            F.when(F.col(value_col).isNull(), F.lit(-1))
            .otherwise(F.col("_bucket").cast("int"))
            .alias("_range"),
        )

    order: Column = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()
    # Ranges in rank order: for descending ranks the highest values come first.
    range_order = F.col("_range").desc() if descending else F.col("_range").asc()

    within = Window.partitionBy("_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_values = ranged.withColumn(
        "_ahead_in_range", F.coalesce(F.sum("_rows").over(within), F.lit(0))
    )
    # One row per range: at most a few thousand rows even for billions of values.
    range_totals = ranged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    offsets = range_totals.withColumn(
        "_ahead_of_range",
        F.coalesce(
            F.sum("_range_rows").over(
                Window.orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_ahead_of_range")
    value_ranks = ranked_values.join(F.broadcast(offsets), "_range").select(
        value_col,
        (F.col("_ahead_of_range") + F.col("_ahead_in_range") + 1).cast("int").alias(rank_col),
    )
    return df.join(value_ranks, df[value_col].eqNullSafe(value_ranks[value_col])).drop(
        value_ranks[value_col]
    )


# Groups whose per-task spans are broadcast to the numbering join; a table of
# spans has at most one row per group plus one per task.
BROADCAST_SPAN_ROWS = 1_000_000


def number_within(df: DataFrame, group_col: str, *order: Column, number_col: str = "number") -> DataFrame:
    """Add ``number_col`` = ``row_number() OVER (PARTITION BY group_col ORDER BY order) - 1``.

    A window partitioned by the group sends each group to one task, so a group
    with billions of rows would not fit. Here the rows are sorted globally by
    ``(group_col, order)`` - a range-partitioned sort that splits large groups
    over many tasks - and each row's number is its position inside its task
    plus the rows of the same group held by earlier tasks:

    1. the sorted rows get a task-local position from
       ``monotonically_increasing_id`` and are checkpointed once, so the
       positions do not change when later steps read them;
    2. one row per (group, task) span gives the span's first position and row
       count; spans of one group are added up in task order (a table of at
       most one row per group plus one per task);
    3. each row's number is the rows before its span plus its place in the span.

    ``order`` should make the order total within a group, as for any
    ``row_number``; ties are otherwise numbered in an arbitrary order.
    """
    spark = df.sparkSession
    shared_root(spark)
    low_bits = (1 << 33) - 1
    tagged = (
        df.orderBy(F.col(group_col).asc_nulls_first(), *order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright(F.col("_id"), 33))
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit(low_bits)))
        .drop("_id")
        .checkpoint()
    )
    spans = tagged.groupBy(group_col, "_task").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_span_rows")
    )
    before = Window.partitionBy(group_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        group_col,
        "_task",
        "_first",
        F.coalesce(F.sum("_span_rows").over(before), F.lit(0)).alias("_before"),
    ).checkpoint()
    if offsets.count() <= BROADCAST_SPAN_ROWS:
        offsets = F.broadcast(offsets)
    same_span = tagged[group_col].eqNullSafe(offsets[group_col]) & (tagged["_task"] == offsets["_task"])
    joined = tagged.join(offsets, same_span)
    number = (F.col("_before") + F.col("_pos") - F.col("_first")).alias(number_col)
    return joined.select(*[tagged[c] for c in df.columns], number)


def top_ranked(df: DataFrame, value_col: str, max_rank: int, rank_col: str = "rank") -> DataFrame:
    """The rows whose ``RANK()`` by descending ``value_col`` is ``max_rank`` at most, ties included.

    The best ``max_rank`` values already tell every rank up to that one, so no
    other row is ranked: a distributed top-k finds them, and the rows that hold
    one of them are kept. NULL ranks last. ``df`` is read twice.
    """
    best = [r[0] for r in top_k(df.select(value_col), max_rank, F.col(value_col).desc_nulls_last()).collect()]
    ranks = {value: position for position, value in reversed(list(enumerate(best, 1)))}
    kind = df.schema[value_col].dataType
    ranked = df.sparkSession.createDataFrame(list(ranks.items()), T.StructType([T.StructField("_value", kind), T.StructField(rank_col, T.IntegerType())]))
    return df.join(F.broadcast(ranked), df[value_col].eqNullSafe(ranked["_value"])).drop("_value")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows by ``order`` (planned as a per-task top-k and a final merge)."""
    return df.orderBy(*order).limit(k)


def with_positions(df: DataFrame, k: int, *order: Column, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k; row ``n`` answers "which is n-th".

    The sort is a distributed top-k; the numbering window sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order))).select(
        position_col, *[c for c in df.columns]
    )
