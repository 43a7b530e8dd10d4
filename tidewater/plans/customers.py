"""Customers over time: every version of their data, and how long they keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import month_start
from tidewater.operators.cleaning import INGEST_TS, trim_columns
from tidewater.plans.gold import revenue_per_order
from tidewater.plans.medallion import SILVER
from tidewater.sources.tables import ensure_schema, publish_table, read_table, stream_path, table_path
from tidewater.sources.versions import Versions
from tidewater.streaming.batches import start_batches
from tidewater.workspace import run_dir

CUSTOMER_KEY = "c_custkey"
CUSTOMER_VALUES = ("c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment")


# ---------------------------------------------------------------------------
# History (slowly changing dimension, type 2)
# ---------------------------------------------------------------------------

def loads(rows: DataFrame) -> DataFrame:
    """One row per customer and load time; of several the greatest counts, compared column by column with NULL lowest."""
    return rows.groupBy(CUSTOMER_KEY, INGEST_TS).agg(F.max(F.struct(*CUSTOMER_VALUES)).alias("version"))


def versions(loaded: DataFrame) -> DataFrame:
    """The versions of each customer from its ``loads``, with the time each was valid.

    A version starts at the first load and wherever the values differ from the
    load before; the last one is current. A customer has one row per load at
    most, so following it in time is a small sort.
    """
    in_time = Window.partitionBy(CUSTOMER_KEY).orderBy(INGEST_TS)
    before = F.lag(F.struct("version")).over(in_time)
    starts = loaded.withColumn("starts", before.isNull() | ~before["version"].eqNullSafe(F.col("version"))).where("starts")
    valid_to = F.lead(INGEST_TS).over(in_time)
    return starts.select(CUSTOMER_KEY, "version.*", F.col(INGEST_TS).alias("valid_from"), valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def refresh_history(spark: SparkSession, raw_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the unread rows under ``raw_path`` to the history stored under ``root``, and publish it as ``silver.customer_history``.

    Each batch writes its loads to a folder of its own, the same one if it is
    repeated after a crash. The loads stay, since one that arrives late can
    part a version that seemed unbroken. So neither copies, nor replays, nor
    the order of arrival change the history.
    """
    stored = f"{root}/customer_loads"

    def keep(batch: DataFrame, batch_id: int) -> None:
        trimmed = trim_columns(batch, SILVER["customer"].trimmed)
        loads(trimmed).write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")

    query, _ = start_batches(stream_path(spark, raw_path, max_files_per_trigger), keep, f"{root}/_checkpoints/customer_history")
    query.awaitTermination()
    # Batches overlap in a load only if it was split or copied; its greatest row counts again.
    once = (
        spark.read.parquet(stored).drop("batch").repartition(CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY, INGEST_TS).agg(F.max("version").alias("version"))
    )
    ensure_schema(spark, "silver", f"{root}/silver.db", "Trimmed, rule-checked and upserted tables")
    table = publish_table(spark, versions(once), "silver.customer_history", f"{root}/customer_history", "Every version of each customer with the time it was valid")
    Versions(spark, f"{root}/customer_history").drop_superseded()
    return table


# ---------------------------------------------------------------------------
# Retention
# ---------------------------------------------------------------------------

def customer_retention(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and for how much.

    Orders without a date are left out, and so are those without lines or
    without a known customer. Lines are reduced to orders and these to one row
    per customer and month first; a customer's months then travel together.
    """
    dated = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_custkey", month_start("o_orderdate").alias("month"))
    monthly = revenue_per_order(lineitem).join(dated, "o_orderkey").groupBy("o_custkey", "month").agg(F.sum("revenue").alias("revenue"))
    months = monthly.groupBy("o_custkey").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    known = months.join(customer.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi")
    since = F.months_between("active.month", "cohort_month").cast("int")  # both are first days
    active = known.select("cohort_month", F.explode("months").alias("active")).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("active.revenue").cast("decimal(38,4)").alias("revenue")
    )
    # All customers of a cohort order in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", cohort).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") * F.lit(100.0) / F.col("cohort_customers")).alias("retention_pct"), "revenue",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def customer_history_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each customer, so that past orders can be seen with the data of their day.

    Goes on with the history stored under ``root``; without it, starts a new one.
    """
    history = refresh_history(spark, table_path(tables_dir, "customer_raw"), root or run_dir(spark, "customer_history"))
    return history.select(CUSTOMER_KEY, *CUSTOMER_VALUES, "valid_from", "valid_to", "is_current")


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(*[read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "customer")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_TRIMMED_VALUES_SQL = ", ".join(f"trim({c}, ' ') AS {c}" if c in SILVER["customer"].trimmed else c for c in CUSTOMER_VALUES)
_DESCENDING_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMER_VALUES)
_CHANGED_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CUSTOMER_VALUES)

CUSTOMER_HISTORY_SQL = f"""
WITH t AS (SELECT c_custkey, _ingest_ts, {_TRIMMED_VALUES_SQL} FROM customer_raw),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY c_custkey, _ingest_ts ORDER BY {_DESCENDING_SQL}) = 1),
v AS (SELECT * FROM l WINDOW w AS (PARTITION BY c_custkey ORDER BY _ingest_ts) QUALIFY row_number() OVER w = 1 OR {_CHANGED_SQL})
SELECT c_custkey, {", ".join(CUSTOMER_VALUES)}, _ingest_ts AS valid_from,
       lead(_ingest_ts) OVER (PARTITION BY c_custkey ORDER BY _ingest_ts) AS valid_to,
       lead(_ingest_ts) OVER (PARTITION BY c_custkey ORDER BY _ingest_ts) IS NULL AS is_current
FROM v
"""

CUSTOMER_RETENTION_SQL = """
WITH b AS (
  SELECT c_custkey, CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS month,
         CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey WHERE o_orderdate IS NOT NULL),
c AS (SELECT c_custkey, min(month) AS cohort_month FROM b GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT c_custkey) AS active_customers, count(DISTINCT c_custkey) * 100.0::DOUBLE / any_value(cohort_customers) AS retention_pct,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM b JOIN c USING (c_custkey) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
