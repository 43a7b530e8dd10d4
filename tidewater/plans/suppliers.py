"""Suppliers: whom to buy each part from, and how well each supplier delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue
from tidewater.operators.cleaning import INGEST_TS
from tidewater.plans.medallion import SILVER_LINEITEM_CLEAN_SQL, SILVER_PARTSUPP_CLEAN_SQL, clean_table
from tidewater.sources.tables import read_table


def part_sourcing(offers: DataFrame) -> DataFrame:
    """The best current offer for every part, and whether it has several suppliers.

    Of a supplier's offers for a part those of the latest load are current. The
    lowest cost wins, then the highest quantity, then the lowest supplier key.
    Both steps are minima that combine before the shuffle, so neither a part
    with very many offers nor their order matters.
    """
    latest_first = -F.unix_micros(INGEST_TS)
    current = offers.groupBy("ps_partkey", "ps_suppkey").agg(
        F.min(F.struct(latest_first.alias("age"), F.col("ps_supplycost").alias("cost"), (-F.col("ps_availqty")).alias("less"))).alias("offer")
    )
    best = F.min(F.struct("offer.cost", "offer.less", F.col("ps_suppkey").alias("supplier"))).alias("best")
    parts = current.groupBy(F.col("ps_partkey").alias("part_key")).agg(F.count(F.lit(1)).alias("supplier_count"), best)
    return parts.select(
        "part_key", "supplier_count", (F.col("supplier_count") > 1).alias("multi_source"),
        F.col("best.supplier").alias("best_supplier_key"), F.col("best.cost").alias("best_supply_cost"),
        (-F.col("best.less")).alias("best_available_qty"),
    )


def supplier_performance(lines: DataFrame) -> DataFrame:
    """Revenue, late deliveries and returns of every supplier.

    A line is delivered if its three dates are there and it was received no
    earlier than shipped; it is late if that was after the committed day.
    Percentages without lines to divide by are NULL.
    """
    delivered = F.coalesce(
        F.col("l_commitdate").isNotNull() & (F.col("l_shipdate") <= F.col("l_receiptdate")), F.lit(False)
    )
    late = delivered & (F.col("l_receiptdate") > F.col("l_commitdate"))
    counted = lines.groupBy(F.col("l_suppkey").alias("supplier_key")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_revenue()).cast("decimal(38,4)").alias("revenue"),
        F.count_if(delivered).alias("delivered_lines"), F.count_if(late).alias("late_lines"),
        F.avg(F.when(late, F.date_diff("l_receiptdate", "l_commitdate"))).alias("mean_days_late"),
        F.count_if(F.col("l_returnflag") == "R").alias("returned_lines"),
    )
    percent = lambda part, whole: F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))
    return counted.select(
        "supplier_key", "line_count", "revenue", "delivered_lines", "late_lines", percent("late_lines", "delivered_lines").alias("late_pct"),
        "mean_days_late", "returned_lines", percent("returned_lines", "line_count").alias("returned_pct"),
    )


def part_sourcing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier to buy each part from, by the clean offers."""
    return part_sourcing(clean_table(read_table(spark, tables_dir, "partsupp_raw"), "partsupp"))


def supplier_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each supplier delivers, by the clean order lines."""
    return supplier_performance(clean_table(read_table(spark, tables_dir, "lineitem_raw"), "lineitem"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

PART_SOURCING_SQL = f"""
WITH o AS ({SILVER_PARTSUPP_CLEAN_SQL}),
c AS (SELECT *, max(_ingest_ts) OVER (PARTITION BY ps_partkey, ps_suppkey) AS latest FROM o),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ps_partkey ORDER BY ps_supplycost, ps_availqty DESC, ps_suppkey) AS n
  FROM c WHERE _ingest_ts = latest)
SELECT ps_partkey AS part_key, s.n AS supplier_count, s.n > 1 AS multi_source, ps_suppkey AS best_supplier_key,
       ps_supplycost AS best_supply_cost, ps_availqty AS best_available_qty
FROM r JOIN (SELECT ps_partkey, count(DISTINCT ps_suppkey) AS n FROM o GROUP BY 1) s USING (ps_partkey)
WHERE r.n = 1
"""

SUPPLIER_PERFORMANCE_SQL = f"""
WITH l AS (
  SELECT *, coalesce(l_commitdate IS NOT NULL AND l_shipdate <= l_receiptdate, false) AS delivered FROM ({SILVER_LINEITEM_CLEAN_SQL}) x),
s AS (
  SELECT l_suppkey AS supplier_key, count(*) AS line_count,
         CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
         count(*) FILTER (WHERE delivered) AS delivered_lines,
         count(*) FILTER (WHERE delivered AND l_receiptdate > l_commitdate) AS late_lines,
         avg(l_receiptdate - l_commitdate) FILTER (WHERE delivered AND l_receiptdate > l_commitdate) AS mean_days_late,
         count(*) FILTER (WHERE l_returnflag = 'R') AS returned_lines
  FROM l GROUP BY l_suppkey)
SELECT supplier_key, line_count, revenue, delivered_lines, late_lines,
       CASE WHEN delivered_lines > 0 THEN late_lines * 100.0::DOUBLE / delivered_lines END AS late_pct,
       mean_days_late, returned_lines, returned_lines * 100.0::DOUBLE / line_count AS returned_pct
FROM s
"""
