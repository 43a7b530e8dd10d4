import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import validation as V
from tidewater.operators.cleaning import audit_stamp
from tidewater.plans import validation as PV
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (PV.audit_completeness_job, PV.AUDIT_COMPLETENESS_SQL, False),
        (PV.grain_check_job, PV.GRAIN_CHECK_SQL, False),
        (PV.schema_contract_job, PV.SCHEMA_CONTRACT_SQL, True),
        (PV.ingest_history_job, PV.INGEST_HISTORY_SQL, True),
        (PV.freshness_job, PV.FRESHNESS_SQL, False),
        (PV.column_profile_job, PV.COLUMN_PROFILE_SQL, False),
        (PV.volume_check_job, PV.VOLUME_CHECK_SQL, False),
    ],
)
def test_jobs_match_reference_sql(spark, sf01, job, sql, ordered):
    assert_same_rows(job(spark, sf01), sf01, sql, ordered=ordered)


def test_jobs_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    for job, sql in [(PV.grain_check_job, PV.GRAIN_CHECK_SQL), (PV.column_profile_job, PV.COLUMN_PROFILE_SQL),
                     (PV.ingest_history_job, PV.INGEST_HISTORY_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)


def test_cell_reconciliation_difference_is_zero(spark, sf01):
    row = PV.cell_reconciliation_job(spark, sf01).first()
    assert row.gold_revenue is not None and row.difference == 0


def test_cell_reconciliation_finds_a_damaged_stored_cell(spark, sf01, scratch_dir):
    from tidewater.plans import gold

    cell = (F.col("region") == PV.CHECKED_REGION) & (F.col("month") == F.lit(PV.CHECKED_MONTH))
    damaged = F.when(cell, F.col("revenue") + 5).otherwise(F.col("revenue")).cast("decimal(38,4)")
    gold.monthly_revenue_by_region_job(spark, sf01).withColumn("revenue", damaged).write.parquet(f"{scratch_dir}/mart")
    assert PV.cell_reconciliation_job(spark, sf01, spark.read.parquet(f"{scratch_dir}/mart")).first().difference == 5


def test_volume_check_job_takes_the_expected_sizes_as_given(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "customer_raw.parquet")).count()
    rows = PV.volume_check_job(spark, sf001, {"customer_raw": n, "partsupp_raw": 1}).collect()
    assert [(r.table_name, r.expected_rows, r.matches) for r in rows] == [("customer_raw", n, True), ("partsupp_raw", 1, False)]


def test_missing_cell_gives_nulls(spark, sf001):
    from tidewater.plans import gold
    from tidewater.sources.tables import read_table

    t = {n: read_table(spark, sf001, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    mart = gold.monthly_revenue_by_region(*t.values())
    row = PV.cell_reconciliation(mart, *t.values(), "NOWHERE", dt.date(1998, 3, 1)).first()
    assert row.gold_revenue is None and row.detail_revenue is None and row.difference is None


def test_audit_stamp_keeps_rows(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    out = audit_stamp(orders, "tpch.orders", t)
    assert out.columns == orders.columns + ["_ingest_ts", "_source_table"]
    assert out.drop("_ingest_ts", "_source_table").exceptAll(orders).count() == 0
    assert out.select("_ingest_ts", "_source_table").distinct().collect() == [(t.replace(tzinfo=None), "tpch.orders")]
    assert dict(PV.audit_stamp_job(spark, sf001).dtypes)["_ingest_ts"] == "timestamp"


def test_volume_check_and_schema_contract(spark):
    df = spark.createDataFrame([(1,), (2,)], "a bigint")
    rows = V.volume_check({"t": df}, {"t": 3}).collect()
    assert [tuple(r) for r in rows] == [("t", 2, 3, -1, False)]
    got = V.schema_contract(spark, df, [("a", "bigint"), ("A", "bigint"), ("b", "string")]).collect()
    assert [tuple(r) for r in got] == [("a", "bigint", "bigint", True), ("A", "bigint", None, False), ("b", "string", None, False)]


def test_read_back_counts_raises_for_missing_output(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        V.read_back_counts(spark, {"x": ("csv", os.path.join(scratch_dir, "absent"))})
