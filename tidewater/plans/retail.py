"""Retail sales: join weekly store sales to the store facts of the same row,
impute missing values with column means, keep the large weeks and report the
mean weekly sales per month; both results are saved as CSV and read back.

Order of steps matters for the numbers: the means are taken over all joined
rows, after the join and before the sales filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_date, round_cents_half_even
from tidewater.operators.cleaning import mean_impute
from tidewater.operators.validation import read_back_counts
from tidewater.sources.csv import write_csv
from tidewater.sources.tables import read_table
from tidewater.workspace import run_dir

IMPUTED = ("CPI", "Weekly_Sales", "Unemployment")
SALES_FLOOR = 10000  # weekly sales strictly above this are kept

CLEAN_COLUMNS = ("Store_ID", "Month", "Dept", "IsHoliday", "Weekly_Sales", "CPI", "Unemployment")
OUTPUT_NAMES = ("clean_data", "agg_data")


def retail_join(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join on ``index``: sales columns, then the other fact columns.

    Both sides are large and unique on ``index``, so Spark shuffles each once
    on the key (sort-merge); tables bucketed on ``index`` join without it.
    """
    fact_cols = [c for c in facts.columns if c != "index"]
    return sales.join(facts, "index", "inner").select("index", *[c for c in sales.columns if c != "index"], *fact_cols)


def impute_means(joined: DataFrame) -> DataFrame:
    """Missing CPI, weekly sales and unemployment filled with their column means."""
    return mean_impute(joined, IMPUTED)


def retail_clean(joined: DataFrame) -> DataFrame:
    """Impute, add the month number, keep weeks with sales above the floor, keep seven columns.

    A row without a date keeps a NULL month.
    """
    imputed = impute_means(joined).withColumn("Month", F.month(parse_date("Date", "yyyy-MM-dd")).cast("int"))
    return imputed.where(F.col("Weekly_Sales") > SALES_FLOOR).select(*CLEAN_COLUMNS)


def avg_weekly_sales_per_month(clean: DataFrame) -> DataFrame:
    """``(Month, Avg_Sales)`` ordered by month; months pool all years.

    The mean is rounded to cents with halves to even, as a float library
    rounds; rows without a month are left out.
    """
    return (
        clean.where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.avg("Weekly_Sales").alias("_mean"))
        .select("Month", round_cents_half_even("_mean").alias("Avg_Sales"))
        .orderBy("Month")
    )


def holiday_sales_effect(clean: DataFrame) -> DataFrame:
    """Per department, mean weekly sales in holiday and in normal weeks, and by how many percent they differ.

    Weeks whose ``IsHoliday`` is neither 1 nor 0 count in neither; a mean
    without weeks is NULL, and so is what follows from it.
    """
    weeks = {"holiday": F.col("IsHoliday") == 1, "normal": F.col("IsHoliday") == 0}
    counts = [F.count_if(which).alias(f"{name}_rows") for name, which in weeks.items()]
    means = [F.avg(F.when(which, F.col("Weekly_Sales"))).alias(f"{name}_avg_sales") for name, which in weeks.items()]
    lift = (F.try_divide("holiday_avg_sales", "normal_avg_sales") - 1) * 100
    return clean.groupBy("Dept").agg(*counts, *means).withColumn("lift_pct", lift)


def save_outputs(outputs: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each output as CSV with a header and no row index under ``folder``."""
    paths = {}
    for name, df in outputs.items():
        path = f"{folder}/{name}"
        write_csv(df, path)
        paths[name] = path
    return paths


def check_outputs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(output_name, row_count)`` read back from storage; a missing output raises."""
    return read_back_counts(spark, {n: ("csv", p) for n, p in paths.items()}, header=True)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_join(read_table(spark, tables_dir, "grocery_sales"), read_table(spark, tables_dir, "extra_data"))


def retail_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir)


def mean_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_means(_joined(spark, tables_dir)).select("index", "Weekly_Sales", "CPI", "Unemployment")


def retail_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_clean(_joined(spark, tables_dir))


def holiday_sales_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What holidays do to the sales of each department, over the clean retail rows."""
    return holiday_sales_effect(retail_clean(_joined(spark, tables_dir)))


def _run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The monthly means and the paths of both outputs; the clean rows are joined once and read back from Parquet."""
    folder = run_dir(spark, "retail")
    retail_clean(_joined(spark, tables_dir)).write.parquet(f"{folder}/clean_rows")
    clean = spark.read.parquet(f"{folder}/clean_rows")
    monthly = avg_weekly_sales_per_month(clean)
    return monthly, save_outputs({"clean_data": clean, "agg_data": monthly}, folder)


def retail_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and save both outputs, check they read back, return the monthly means."""
    monthly, paths = _run(spark, tables_dir)
    check_outputs(spark, paths).collect()
    return monthly


def output_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, paths = _run(spark, tables_dir)
    return check_outputs(spark, paths)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

RETAIL_JOIN_SQL = """
SELECT s."index", s.Store_ID, s.Date, s.Weekly_Sales, f.IsHoliday, f.Temperature, f.Fuel_Price,
       f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, f.CPI, f.Unemployment,
       f.Type, f.Size, f.Dept
FROM grocery_sales s JOIN extra_data f ON s."index" = f."index"
"""

MEAN_IMPUTE_SQL = f"""
WITH j AS ({RETAIL_JOIN_SQL})
SELECT "index",
       coalesce(Weekly_Sales, avg(Weekly_Sales) OVER ()) AS Weekly_Sales,
       coalesce(CPI, avg(CPI) OVER ()) AS CPI,
       coalesce(Unemployment, avg(Unemployment) OVER ()) AS Unemployment
FROM j
"""

RETAIL_CLEAN_SQL = f"""
WITH j AS ({RETAIL_JOIN_SQL}),
i AS (
  SELECT Store_ID, CAST(month(strptime(Date, '%Y-%m-%d')) AS INTEGER) AS Month, Dept, IsHoliday,
         coalesce(Weekly_Sales, avg(Weekly_Sales) OVER ()) AS Weekly_Sales,
         coalesce(CPI, avg(CPI) OVER ()) AS CPI,
         coalesce(Unemployment, avg(Unemployment) OVER ()) AS Unemployment
  FROM j)
SELECT * FROM i WHERE Weekly_Sales > 10000
"""

RETAIL_MONTHLY_SALES_SQL = f"""
SELECT Month, round_even(avg(Weekly_Sales) * 100, 0) / 100 AS Avg_Sales
FROM ({RETAIL_CLEAN_SQL}) c WHERE Month IS NOT NULL GROUP BY Month ORDER BY Month
"""

OUTPUT_CHECK_SQL = f"""
SELECT 'clean_data' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM ({RETAIL_CLEAN_SQL}) a
UNION ALL
SELECT 'agg_data', CAST(count(*) AS BIGINT) FROM ({RETAIL_MONTHLY_SALES_SQL}) b
"""

HOLIDAY_SALES_EFFECT_SQL = f"""
SELECT *, (holiday_avg_sales / normal_avg_sales - 1) * 100 AS lift_pct
FROM (
  SELECT Dept, count(*) FILTER (WHERE IsHoliday = 1) AS holiday_rows, count(*) FILTER (WHERE IsHoliday = 0) AS normal_rows,
         avg(Weekly_Sales) FILTER (WHERE IsHoliday = 1) AS holiday_avg_sales,
         avg(Weekly_Sales) FILTER (WHERE IsHoliday = 0) AS normal_avg_sales
  FROM ({RETAIL_CLEAN_SQL}) c GROUP BY Dept) d
"""
