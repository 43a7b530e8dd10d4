import os

import pytest

from tidewater.plans import retail as R
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (R.retail_join_job, R.RETAIL_JOIN_SQL, False),
        (R.mean_impute_job, R.MEAN_IMPUTE_SQL, False),
        (R.retail_clean_job, R.RETAIL_CLEAN_SQL, False),
        (R.retail_monthly_sales_job, R.RETAIL_MONTHLY_SALES_SQL, True),
        (R.output_check_job, R.OUTPUT_CHECK_SQL, False),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retail_jobs_match_reference_sql(spark, data_dir, folder, job, sql, ordered):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


def test_means_are_taken_before_the_sales_filter(spark):
    sales = spark.createDataFrame([(1, 1, "2024-01-05", 20000.0), (2, 1, "2024-02-02", None), (3, 1, None, 2000.0)],
                                  "index long, Store_ID int, Date string, Weekly_Sales double")
    facts = spark.createDataFrame(
        [(i, 0, None, None, None, None, None, None, None, c, None, "A", 10, 7) for i, c in [(1, 100.0), (2, None), (3, 200.0)]],
        "index long, IsHoliday int, Temperature double, Fuel_Price double, MarkDown1 double, MarkDown2 double, "
        "MarkDown3 double, MarkDown4 double, MarkDown5 double, CPI double, Unemployment double, Type string, Size int, Dept int",
    )
    clean = R.retail_clean(R.retail_join(sales, facts)).orderBy("Weekly_Sales").collect()
    # Sales mean over all joined rows is 11000, so the missing week is kept; the 2000 week is not.
    assert [(r.Month, r.Weekly_Sales, r.CPI, r.Unemployment) for r in clean] == [(2, 11000.0, 150.0, None), (1, 20000.0, 100.0, None)]


def test_output_check_fails_on_a_missing_output(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        R.check_outputs(spark, {"clean_data": os.path.join(scratch_dir, "absent")}).collect()


def test_rounding_is_half_even_on_cents(spark):
    from tidewater.functions.columns import round_cents_half_even

    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(round_cents_half_even("x")).collect()] == [0.12, 0.14, 2.68, -0.12]  # 2.675 * 100 is exactly 267.5 in binary, and 268 is even


def test_holiday_weeks_against_normal_weeks(spark, sf01):
    weeks = [(1, 1, 30.0), (1, 1, 10.0), (1, 0, 16.0), (1, None, 99.0), (2, 0, 5.0), (None, 1, 7.0), (3, 2, 1.0)]
    clean = spark.createDataFrame(weeks, "Dept int, IsHoliday int, Weekly_Sales double")
    found = {r[0]: tuple(r[1:]) for r in R.holiday_sales_effect(clean).collect()}
    assert found == {1: (2, 1, 20.0, 16.0, 25.0), 2: (0, 1, None, 5.0, None), None: (1, 0, 7.0, None, None), 3: (0, 0, None, None, None)}
    assert_same_rows(R.holiday_sales_effect_job(spark, sf01), sf01, R.HOLIDAY_SALES_EFFECT_SQL)
