"""Validation and monitoring jobs over bronze tables and the revenue mart."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue, month_start
from tidewater.operators import validation as V
from tidewater.operators.cleaning import audit_stamp
from tidewater.plans import gold
from tidewater.sources.tables import read_table

# Expected layout of a bronze customer table: source columns plus the audit columns.
CUSTOMER_RAW_CONTRACT = (
    ("c_custkey", "bigint"),
    ("c_name", "string"),
    ("c_address", "string"),
    ("c_nationkey", "bigint"),
    ("c_phone", "string"),
    ("c_acctbal", "decimal(18,2)"),
    ("c_mktsegment", "string"),
    ("c_comment", "string"),
    ("_ingest_ts", "timestamp"),
    ("_source_table", "string"),
)

BRONZE_TABLES = ("customer_raw", "lineitem_raw", "partsupp_raw")


def revenue_reconciliation(lineitem: DataFrame, mart: DataFrame) -> DataFrame:
    """Total revenue straight from the lines against the sum of the monthly mart.

    The gap is the revenue of lines lost in the mart's joins (no order,
    customer, nation or region).
    """
    direct = lineitem.agg(F.sum(line_revenue()).cast("decimal(38,4)").alias("total_revenue")).select(
        F.lit("Direct Calculation").alias("method"), "total_revenue"
    )
    summed = mart.agg(F.sum("revenue").cast("decimal(38,4)").alias("total_revenue")).select(
        F.lit("Gold Table Sum").alias("method"), "total_revenue"
    )
    return direct.unionByName(summed)


def cell_reconciliation(
    mart: DataFrame,
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    region_name: str,
    month: _dt.date,
) -> DataFrame:
    """Recompute one (region, month) cell of the revenue mart from detail lines.

    The month and region filters reach the order and region scans, so only
    that month's orders are joined to lines.
    """
    month = _dt.date(month.year, month.month, 1)
    next_month = _dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    month_orders = orders.where(
        (F.col("o_orderdate") >= F.lit(month).cast(orders.schema["o_orderdate"].dataType))
        & (F.col("o_orderdate") < F.lit(next_month).cast(orders.schema["o_orderdate"].dataType))
    ).where(month_start("o_orderdate") == F.lit(month))
    regions = gold.customer_regions(customer, nation, region.where(F.col("r_name") == region_name))
    cell_orders = month_orders.join(regions, F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey")
    detail = lineitem.join(cell_orders, F.col("l_orderkey") == F.col("o_orderkey")).agg(
        F.sum(line_revenue()).cast("decimal(38,4)").alias("detail_revenue")
    )
    stored = mart.where((F.col("region") == region_name) & (F.col("month") == F.lit(month))).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("v")
    )
    # Two one-row aggregates side by side: stack them and fold into one row.
    both = stored.select(F.lit("gold").alias("k"), "v").unionByName(
        detail.select(F.lit("detail").alias("k"), F.col("detail_revenue").alias("v"))
    )
    folded = both.agg(
        F.max(F.when(F.col("k") == "gold", F.col("v"))).alias("gold_revenue"),
        F.max(F.when(F.col("k") == "detail", F.col("v"))).alias("detail_revenue"),
    )
    return folded.select(
        F.lit(region_name).alias("region"),
        F.lit(month).alias("month"),
        "gold_revenue",
        "detail_revenue",
        (F.col("gold_revenue") - F.col("detail_revenue")).cast("decimal(38,4)").alias("difference"),
    )


# Relations between the pipeline tables: child and its key columns, parent and its key columns.
REFERENCES = (
    ("orders", ("o_custkey",), "customer", ("c_custkey",)),
    ("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ("lineitem", ("l_partkey",), "part", ("p_partkey",)),
    ("lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
    ("customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    ("supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ("nation", ("n_regionkey",), "region", ("r_regionkey",)),
    ("lineitem_raw", ("l_partkey", "l_suppkey"), "partsupp_raw", ("ps_partkey", "ps_suppkey")),
)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def audit_stamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp the order rows with this run's time and their source name."""
    return audit_stamp(read_table(spark, tables_dir, "orders"), "tpch.orders")


def audit_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.audit_completeness(read_table(spark, tables_dir, "customer_raw"))


def grain_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.grain_check(read_table(spark, tables_dir, "customer_raw"), ["c_custkey"])


def schema_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.schema_contract(spark, read_table(spark, tables_dir, "customer_raw"), CUSTOMER_RAW_CONTRACT)


def ingest_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.ingest_history(read_table(spark, tables_dir, "customer_raw"))


def freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.freshness({t: read_table(spark, tables_dir, t) for t in BRONZE_TABLES})


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.column_profile(read_table(spark, tables_dir, "accidents"))


# Rows of the source tables at scale factor 5, the size of a full production load.
EXPECTED_ROWS = {"customer_raw": 750_000, "lineitem_raw": 30_000_000, "partsupp_raw": 4_000_000}


def volume_check_job(spark: SparkSession, tables_dir: str, expected: Mapping[str, int] = EXPECTED_ROWS) -> DataFrame:
    """Row counts against ``expected`` (table name to rows); pass the sizes of your own load."""
    return V.volume_check({t: read_table(spark, tables_dir, t) for t in expected}, expected)


def revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: read_table(spark, tables_dir, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    mart = gold.monthly_revenue_by_region(t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"])
    return revenue_reconciliation(t["lineitem"], mart)


def referential_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a key or without a parent, for every relation between the pipeline tables."""
    checks = [
        V.reference_check(read_table(spark, tables_dir, child), keys, read_table(spark, tables_dir, parent), parent_keys).select(
            F.lit(child).alias("child_table"), F.lit(",".join(keys)).alias("child_columns"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, keys, parent, parent_keys in REFERENCES
    ]
    return reduce(DataFrame.unionByName, checks)


# The cell checked by the registered job: one region and one month of the data.
CHECKED_REGION = "EUROPE"
CHECKED_MONTH = _dt.date(1998, 3, 1)


def cell_reconciliation_job(spark: SparkSession, tables_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Check one cell of the stored revenue ``mart``; without one, the mart is published first and read back."""
    t = {n: read_table(spark, tables_dir, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    mart = gold.monthly_revenue_by_region_job(spark, tables_dir) if mart is None else mart
    return cell_reconciliation(
        mart, t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"], CHECKED_REGION, CHECKED_MONTH
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

AUDIT_COMPLETENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(_ingest_ts) AS BIGINT) AS ingest_ts_count,
       CAST(count(_source_table) AS BIGINT) AS source_table_count
FROM customer_raw
"""

GRAIN_CHECK_SQL = """
WITH k AS (SELECT c_custkey, count(*) AS n FROM customer_raw GROUP BY c_custkey)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys
FROM k
"""

_TYPE_NAMES_SQL = """
CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
     WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary'
     ELSE replace(replace(lower(data_type), ' ', ''), 'decimal', 'decimal') END
"""

SCHEMA_CONTRACT_SQL = (
    "WITH expected(column_name, expected_type, pos) AS (VALUES "
    + ", ".join(f"('{n}', '{t}', {i})" for i, (n, t) in enumerate(CUSTOMER_RAW_CONTRACT))
    + f"""),
actual AS (SELECT column_name, {_TYPE_NAMES_SQL} AS actual_type FROM information_schema.columns
           WHERE table_name = 'customer_raw')
SELECT e.column_name, e.expected_type, a.actual_type, coalesce(a.actual_type = e.expected_type, false) AS matches
FROM expected e LEFT JOIN actual a ON a.column_name = e.column_name
ORDER BY e.pos
"""
)

INGEST_HISTORY_SQL = """
SELECT _source_table, _ingest_ts, CAST(count(*) AS BIGINT) AS row_count
FROM customer_raw GROUP BY 1, 2 ORDER BY _ingest_ts DESC NULLS LAST, _source_table NULLS FIRST
"""

FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(_ingest_ts) AS latest_ingestion FROM {t}" for t in BRONZE_TABLES
)

COLUMN_PROFILE_SQL = f"""
WITH present AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM accidents) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
), total AS (SELECT count(*) AS n FROM accidents),
types AS (SELECT column_name, ordinal_position, {_TYPE_NAMES_SQL} AS data_type
          FROM information_schema.columns WHERE table_name = 'accidents')
SELECT t.column_name, CAST(t.ordinal_position - 1 AS INTEGER) AS position, t.data_type,
       CAST(p.non_null_count AS BIGINT) AS non_null_count,
       CAST(total.n - p.non_null_count AS BIGINT) AS null_count,
       total.n - p.non_null_count > 0 AS has_nulls
FROM types t JOIN present p ON p.column_name = t.column_name, total
"""

VOLUME_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS actual_rows, CAST({n} AS BIGINT) AS expected_rows, "
    f"count(*) - {n} AS difference, count(*) = {n} AS matches FROM {t}"
    for t, n in EXPECTED_ROWS.items()
)


def _reference_sql(child: str, keys: tuple[str, ...], parent: str, parent_keys: tuple[str, ...]) -> str:
    missing = " OR ".join(f"{k} IS NULL" for k in keys)
    same = " AND ".join(f"{k} = {p}" for k, p in zip(keys, parent_keys))
    orphan = f"NOT ({missing}) AND NOT EXISTS (SELECT 1 FROM {parent} WHERE {same})"
    return (
        f"SELECT '{child}' AS child_table, '{','.join(keys)}' AS child_columns, '{parent}' AS parent_table, "
        f"(SELECT count(*) FROM {child}) AS total_rows, (SELECT count(*) FROM {child} WHERE {missing}) AS null_rows, "
        f"(SELECT count(*) FROM {child} WHERE {orphan}) AS orphan_rows, "
        f"(SELECT count(DISTINCT ({', '.join(keys)})) FROM {child} WHERE {orphan}) AS orphan_keys"
    )


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(_reference_sql(*r) for r in REFERENCES)
