"""Suppliers on a few made-up rows, with results worked out by hand, and against DuckDB SQL."""

import datetime as dt
from decimal import Decimal as D

from tidewater.plans import suppliers, validation
from tests.oracle import assert_same_rows

day = lambda d: dt.datetime(2026, 1, d)


def test_the_best_offer_is_cheap_then_plenty_then_the_lowest_supplier(spark):
    offers = [
        (1, 5, 10, D("2.00"), day(1)), (1, 4, 10, D("2.00"), day(1)), (1, 3, 9, D("2.00"), day(1)),  # a tie of cost, then of quantity
        (2, 1, 5, D("1.00"), day(1)), (2, 1, 0, D("7.00"), day(2)), (2, 2, 5, D("7.00"), day(1)),  # the cheap offer is outdated
        (3, 1, 0, D("3.00"), day(1)), (3, 1, 0, D("3.00"), day(1)), (3, 1, 4, D("3.50"), day(1)),  # one supplier, a copy, quantity 0
    ]
    table = spark.createDataFrame(offers, "ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost decimal(18,2), _ingest_ts timestamp")
    assert sorted(map(tuple, suppliers.part_sourcing(table).collect())) == [
        (1, 3, True, 4, D("2.00"), 10), (2, 2, True, 2, D("7.00"), 5), (3, 1, False, 1, D("3.00"), 0)]


def test_deliveries_without_sound_dates_are_neither_late_nor_on_time(spark):
    d = lambda n: dt.date(2026, 1, n)
    lines = [
        (1, D(100), D("0.10"), d(1), d(5), d(5), "R"), (1, D(10), D(0), d(1), d(5), d(8), "N"), (1, D(10), D(0), d(1), d(2), d(3), "r"),
        (1, D(1), D(0), d(9), d(2), d(3), "R"), (1, D(1), D(0), d(1), None, d(3), None), (2, D(1), D(0), d(1), d(2), None, "A"),
    ]
    table = spark.createDataFrame(lines, "l_suppkey long, l_extendedprice decimal(18,2), l_discount decimal(18,2), l_shipdate date, l_commitdate date, l_receiptdate date, l_returnflag string")
    first, second = sorted(map(tuple, suppliers.supplier_performance(table).collect()))
    assert first == (1, 5, D(112), 3, 2, 200 / 3, 2.0, 2, 40.0)
    assert second == (2, 1, D(1), 0, 0, None, None, 0, 0.0)


def test_jobs_match_reference_sql(spark, sf01):
    assert_same_rows(suppliers.part_sourcing_job(spark, sf01), sf01, suppliers.PART_SOURCING_SQL)
    assert_same_rows(suppliers.supplier_performance_job(spark, sf01), sf01, suppliers.SUPPLIER_PERFORMANCE_SQL)
    assert_same_rows(validation.referential_integrity_job(spark, sf01), sf01, validation.REFERENTIAL_INTEGRITY_SQL)
