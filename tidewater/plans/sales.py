"""Order lines in context: one wide table for analysis, and which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue, money
from tidewater.plans.gold import publish_gold
from tidewater.plans.medallion import SILVER_LINEITEM_CLEAN_SQL, clean_table
from tidewater.sources.tables import read_table

FACTS_COMMENT = "One row per order line, with its order, customer, product and supplier."


def _places(nation: DataFrame, region: DataFrame, key: str, whose: str) -> DataFrame:
    """Names of each nation and its region, under ``key`` and ``<whose>_nation`` and ``<whose>_region``."""
    regions = region.select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias(f"{whose}_region"))
    return nation.join(regions, "n_regionkey", "left").select(F.col("n_nationkey").alias(key), F.col("n_name").alias(f"{whose}_nation"), f"{whose}_region")


def order_line_facts(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Every order line with its order, customer, product and supplier, and where these are.

    A partner that is missing gives NULL in its columns and never drops the
    line. Orders are joined with their customers before the lines are, so the
    lines, the largest table, are shuffled for orders, products and suppliers
    only; a frequent product is split by Spark's handling of skewed joins.
    """
    customers = customer.select("c_custkey", "c_nationkey", F.col("c_name").alias("customer_name"), F.col("c_mktsegment").alias("market_segment"))
    customers = customers.join(_places(nation, region, "c_nationkey", "customer"), "c_nationkey", "left").withColumnRenamed("c_custkey", "customer_key")
    placed = orders.select(F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), F.col("o_orderdate").cast("date").alias("order_date"))
    products = part.select(
        F.col("p_partkey").alias("product_key"), F.col("p_name").alias("product_name"), F.col("p_brand").alias("product_brand"), F.col("p_type").alias("product_type")
    )
    suppliers = supplier.select("s_nationkey", F.col("s_suppkey").alias("supplier_key"), F.col("s_name").alias("supplier_name"))
    suppliers = suppliers.join(_places(nation, region, "s_nationkey", "supplier"), "s_nationkey", "left")
    lines = lineitem.select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").cast("int").alias("line_number"), F.col("l_partkey").alias("product_key"),
        F.col("l_suppkey").alias("supplier_key"), money("l_quantity").alias("quantity"), line_revenue().cast("decimal(38,4)").alias("revenue"),
    )
    enriched = lines.join(placed.join(customers, "customer_key", "left"), "order_key", "left")
    return enriched.join(products, "product_key", "left").join(suppliers, "supplier_key", "left").select(
        "order_key", "line_number", "order_date", "customer_key", "customer_name", "market_segment", "customer_nation", "customer_region",
        "product_key", "product_name", "product_brand", "product_type", "supplier_key", "supplier_name", "supplier_nation", "supplier_region",
        "quantity", "revenue",
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that an order contains together, and how much more often than chance would have it.

    ``lift`` is 1 for products that meet as often as their own frequencies
    suggest. Repeated lines of an order count once. The frequencies join the
    lines before these are paired, so that pairs need no further join.
    """
    contents = lines.where("l_orderkey IS NOT NULL AND l_partkey IS NOT NULL").select("l_orderkey", "l_partkey").distinct()
    orders_with = contents.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("orders"))
    counted = contents.join(orders_with, "l_partkey")
    side = lambda name: counted.select("l_orderkey", F.col("l_partkey").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    pairs = side("a").join(side("b"), "l_orderkey").where("product_a < product_b")
    all_orders = lines.agg(F.count_distinct("l_orderkey")).first()[0]
    return (
        pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("common_orders"))
        .withColumn("lift", F.col("common_orders") * F.lit(float(all_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b")))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def order_line_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the wide line table as ``gold.order_line_facts`` and return it."""
    names = ("lineitem", "orders", "customer", "part", "supplier", "nation", "region")
    return publish_gold(spark, order_line_facts(*[read_table(spark, tables_dir, n) for n in names]), "order_line_facts", FACTS_COMMENT)


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to promote together, by the clean order lines."""
    return products_bought_together(clean_table(read_table(spark, tables_dir, "lineitem_raw"), "lineitem"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

ORDER_LINE_FACTS_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line_number, CAST(o_orderdate AS DATE) AS order_date, o_custkey AS customer_key,
       c_name AS customer_name, c_mktsegment AS market_segment, cn.n_name AS customer_nation, cr.r_name AS customer_region,
       l_partkey AS product_key, p_name AS product_name, p_brand AS product_brand, p_type AS product_type,
       l_suppkey AS supplier_key, s_name AS supplier_name, sn.n_name AS supplier_nation, sr.r_name AS supplier_region,
       CAST(l_quantity AS DECIMAL(18,2)) AS quantity,
       CAST(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))) AS DECIMAL(38,4)) AS revenue
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN region cr ON cn.n_regionkey = cr.r_regionkey
LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN supplier ON l_suppkey = s_suppkey
LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey LEFT JOIN region sr ON sn.n_regionkey = sr.r_regionkey
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS ({SILVER_LINEITEM_CLEAN_SQL}), c AS (SELECT DISTINCT l_orderkey, l_partkey FROM l),
n AS (SELECT l_partkey, count(*) AS orders FROM c GROUP BY 1)
SELECT a.l_partkey AS product_a, b.l_partkey AS product_b, any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) AS common_orders,
       count(*) * (SELECT count(DISTINCT l_orderkey) FROM l)::DOUBLE / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM c a JOIN c b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
JOIN n na ON na.l_partkey = a.l_partkey JOIN n nb ON nb.l_partkey = b.l_partkey GROUP BY 1, 2
"""
