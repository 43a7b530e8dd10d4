"""Customer history and retention on made-up rows with results worked out by hand, and against DuckDB SQL."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tidewater.plans import customers, sales
from tests.oracle import assert_same_rows

RAW = "c_custkey long, c_name string, c_address string, c_nationkey long, c_phone string, c_acctbal decimal(18,2), c_mktsegment string, c_comment string, _ingest_ts timestamp, _source_table string"
day = lambda d: dt.datetime(2026, 1, d)


def raw(key, name, at, phone=None):
    return key, name, None, 1, phone, D(1), None, None, day(at), "t"


def history(spark, root, path):
    rows = customers.refresh_history(spark, path, root).orderBy("c_custkey", "valid_from").collect()
    return [(r.c_custkey, r.c_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows]


def test_a_late_load_takes_its_place_in_the_past(spark, scratch_dir):
    path, root = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")
    write = lambda *rows: spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(path)
    write(raw(1, "A", 1), raw(1, " A ", 2), raw(1, "B", 4), raw(1, "A", 5), raw(2, "x", 3), raw(2, "x", 3, "9"))
    first = [(1, "A", 1, 4, False), (1, "B", 4, 5, False), (1, "A", 5, None, True), (2, "x", 3, None, True)]
    assert history(spark, root, path) == sorted(first, key=lambda r: r[::2])
    assert history(spark, root, path) == sorted(first, key=lambda r: r[::2])  # nothing new
    write(raw(1, "A", 1), raw(1, "C", 3), raw(2, "w", 3, "9"))  # a copy, a late load, and a lesser row of a known load
    late = [(1, "A", 1, 3, False), (1, "C", 3, 4, False), (1, "B", 4, 5, False), (1, "A", 5, None, True), (2, "x", 3, None, True)]
    assert history(spark, root, path) == late


def test_a_load_between_equal_ones_parts_their_version(spark, scratch_dir):
    path, root = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")
    for rows in ([raw(1, "A", 1), raw(1, "A", 3), raw(1, None, 4)], [raw(1, "B", 2)]):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(path)
        found = history(spark, root, path)
    assert found == [(1, "A", 1, 2, False), (1, "B", 2, 3, False), (1, "A", 3, 4, False), (1, None, 4, None, True)]


def test_retention_counts_each_customer_once_a_month(spark):
    at = lambda m, d=1: dt.datetime(2025 + (m > 12), (m - 1) % 12 + 1, d)
    orders = [(1, 1, at(11, 30)), (2, 1, at(13)), (3, 1, at(13, 31)), (4, 2, at(11)), (5, 2, None), (6, 9, at(11)), (7, 3, at(13)), (8, 3, at(10))]
    lines = [(k, D(10), D("0.50")) for k in (1, 1, 2, 3, 4, 5, 6)] + [(7, None, D(0))]  # order 8 has no lines
    found = customers.customer_retention(
        spark.createDataFrame(lines, "l_orderkey long, l_extendedprice decimal(18,2), l_discount decimal(18,2)"),
        spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate timestamp"),
        spark.createDataFrame([(1,), (2,), (3,)], "c_custkey long"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2025, 11, 1), 0, 2, 2, 100.0, D(15)), (dt.date(2025, 11, 1), 2, 2, 1, 50.0, D(10)), (dt.date(2026, 1, 1), 0, 1, 1, 100.0, None)]


def test_pairs_count_orders_and_not_lines(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (1, 5), (2, 5), (2, 7), (2, 9), (3, 9), (4, 5)], "l_orderkey long, l_partkey long")
    assert sorted(map(tuple, sales.products_bought_together(lines).collect())) == [
        (5, 7, 3, 2, 2, pytest.approx(2 * 4 / 6)), (5, 9, 3, 2, 1, pytest.approx(4 / 6)), (7, 9, 2, 2, 1, pytest.approx(1.0))]


@pytest.mark.parametrize("job,sql", [
    (customers.customer_history_job, customers.CUSTOMER_HISTORY_SQL), (customers.customer_retention_job, customers.CUSTOMER_RETENTION_SQL),
    (sales.order_line_facts_job, sales.ORDER_LINE_FACTS_SQL), (sales.products_bought_together_job, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, job, sql, tables):
    tables = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, tables), tables, sql)
