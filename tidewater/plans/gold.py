"""Gold marts over order lines, orders, customers, parts and the geography tables,
and the serving queries that read them.

Revenue of a line is ``l_extendedprice * (1 - l_discount)`` without tax, with
both money values rounded to cents first, so every sum is an exact decimal.

Plan shape: lines are first reduced to one row per order (or per part), so
the large line table is shuffled once, after a map-side partial aggregate;
the wider joins then run on the much smaller per-order rows. Dimension joins
are left to Spark, which broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue, money, month_start, value_segment
from tidewater.operators.relational import global_rank, top_k, top_ranked
from tidewater.sources.tables import ensure_schema, publish_table, read_table
from tidewater.workspace import run_dir, shared_root

GOLD_SCHEMA = "gold"

MONTHLY_REVENUE_COMMENT = "One row per customer region and order month: discounted line revenue, without tax."
LIFETIME_VALUE_COMMENT = "One row per customer with at least one order that has lines."
TOP_PRODUCTS_COMMENT = "One row per sold product, ranked by revenue over all products."


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def revenue_per_order(lineitem: DataFrame) -> DataFrame:
    """``(o_orderkey, revenue)``: exact revenue of each order's lines."""
    return lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(line_revenue()).alias("revenue")
    )


def customer_regions(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """``(c_custkey, region)`` for customers whose nation and region exist."""
    geo = nation.select("n_nationkey", "n_regionkey").join(
        region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey")
    )
    return customer.select("c_custkey", "c_nationkey").join(
        geo, F.col("c_nationkey") == F.col("n_nationkey")
    ).select("c_custkey", F.col("r_name").alias("region"))


def monthly_revenue_by_region(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """``(region, month, revenue)`` by the customer's region and the order's month.

    Lines without an order, customer, nation or region are left out.
    """
    per_order = revenue_per_order(lineitem)
    order_months = orders.select("o_orderkey", "o_custkey", month_start("o_orderdate").alias("month"))
    per_customer_month = (
        per_order.join(order_months, "o_orderkey")
        .groupBy("o_custkey", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    regions = customer_regions(customer, nation, region)
    return (
        per_customer_month.join(regions, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("region", "month")
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    )


def customer_lifetime_value(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Per customer: distinct orders with lines, revenue, average order value,
    first and last order date and a value segment.

    Counting orders after reducing lines to one row per order gives the
    distinct count without a distinct aggregate.
    """
    per_order = revenue_per_order(lineitem).join(
        orders.select("o_orderkey", "o_custkey", F.col("o_orderdate").cast("date").alias("order_date")),
        "o_orderkey",
    )
    per_customer = per_order.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_customer.join(
        customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey")
    ).select(
        F.col("c_custkey").cast("bigint").alias("customer_key"),
        F.col("c_name").alias("customer_name"),
        F.col("total_orders").cast("bigint"),
        "total_revenue",
        (F.col("total_revenue") / F.col("total_orders")).cast("decimal(38,6)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        value_segment("total_revenue").alias("value_segment"),
    )


def sold_products(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Every sold product with revenue, quantity and distinct orders.

    The distinct order count is a second aggregate over (product, order)
    groups rather than ``count(DISTINCT)`` beside the sums, which Spark would
    plan by expanding every line once per aggregate kind. Both steps combine
    map-side; a NULL order key forms a group that adds its revenue but is not
    counted as an order.
    """
    per_order = lineitem.groupBy("l_partkey", "l_orderkey").agg(
        F.sum(line_revenue()).alias("_revenue"),
        F.sum(money("l_quantity")).alias("_quantity"),
    )
    # Every ranking reads the products twice (the values, then the rows);
    # saving their sums once keeps the line aggregate to a single pass.
    shared_root(lineitem.sparkSession)
    per_part = per_order.groupBy("l_partkey").agg(
        F.sum("_revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.sum("_quantity").cast("decimal(28,2)").alias("total_quantity"),
        F.count("l_orderkey").cast("bigint").alias("order_count"),
    ).checkpoint()
    return per_part.join(
        part.select("p_partkey", "p_name", "p_type"), F.col("l_partkey") == F.col("p_partkey")
    ).select(
        F.col("p_partkey").cast("bigint").alias("product_key"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("product_type"),
        "total_revenue",
        "total_quantity",
        "order_count",
    )


PRODUCT_COLUMNS = ("product_key", "product_name", "product_type", "total_revenue", "total_quantity", "order_count", "revenue_rank")


def top_products(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``sold_products`` with the revenue rank over all products; ties share a rank."""
    return global_rank(sold_products(lineitem, part), "total_revenue", "revenue_rank", descending=True).select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------------------
# Serving queries
# ---------------------------------------------------------------------------

def recent_region_revenue(mart: DataFrame, start: _dt.date) -> DataFrame:
    """Region-months from ``start`` on, highest revenue first."""
    return mart.where(F.col("month") >= F.lit(start)).orderBy(
        F.col("revenue").desc(), "region", "month"
    )


def top_high_value_customers(lifetime_value: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` 'High Value' customers with the greatest revenue."""
    return top_k(
        lifetime_value.where(F.col("value_segment") == "High Value"),
        k,
        F.col("total_revenue").desc(),
        F.col("customer_key").asc(),
    )


def top_ranked_products(ranked_products: DataFrame, max_rank: int = 10) -> DataFrame:
    """Products with ``revenue_rank <= max_rank``; ties at the boundary are all kept."""
    return ranked_products.where(F.col("revenue_rank") <= max_rank).orderBy("revenue_rank", "product_key")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def publish_gold(spark: SparkSession, df: DataFrame, name: str, comment: str, root: str | None = None) -> DataFrame:
    """Overwrite gold table ``name`` with ``df`` and return the stored table."""
    root = root or run_dir(spark, "gold")
    ensure_schema(spark, GOLD_SCHEMA, f"{root}/{GOLD_SCHEMA}.db", "Business marts")
    return publish_table(spark, df, f"{GOLD_SCHEMA}.{name}", f"{root}/{name}", comment)


def monthly_revenue_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = monthly_revenue_by_region(*_tables(spark, tables_dir, "lineitem", "orders", "customer", "nation", "region"))
    return publish_gold(spark, mart, "monthly_revenue_by_region", MONTHLY_REVENUE_COMMENT)


def customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = customer_lifetime_value(*_tables(spark, tables_dir, "lineitem", "orders", "customer"))
    return publish_gold(spark, mart, "customer_lifetime_value", LIFETIME_VALUE_COMMENT)


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = top_products(*_tables(spark, tables_dir, "lineitem", "part"))
    return publish_gold(spark, mart, "top_products", TOP_PRODUCTS_COMMENT)


# Months from this one on count as recent, unless the caller names another.
DEFAULT_RECENT_START = _dt.date(2000, 1, 1)


def recent_region_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = monthly_revenue_by_region(*_tables(spark, tables_dir, "lineitem", "orders", "customer", "nation", "region"))
    return recent_region_revenue(mart, DEFAULT_RECENT_START)


def top_high_value_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_high_value_customers(customer_lifetime_value(*_tables(spark, tables_dir, "lineitem", "orders", "customer")))


def top_ranked_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ranks by revenue; products below them are never ranked."""
    ranked = top_ranked(sold_products(*_tables(spark, tables_dir, "lineitem", "part")), "total_revenue", 10, "revenue_rank")
    return top_ranked_products(ranked.select(*PRODUCT_COLUMNS))
