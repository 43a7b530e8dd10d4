"""The marts on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue, money, value_segment
from tidewater.plans import gold, validation

D, day = Decimal, dt.date


def test_revenue_of_any_amount_is_that_of_its_decimals(spark):
    prices = [0.0, 0.01, 19.99, 1.005, 1.004999, -2.675, 0.125, 90123.45, 999_999_999.99, 1_000_000_000.01, 8e12 + 0.29, None]
    discounts = [0.0, 0.07, 0.065, 0.29, 1.0, 1.5, -0.1, 2000.5, None]
    lines = spark.createDataFrame([(p, d) for p in prices for d in discounts], "price double, discount double")
    for kind in ("double", "decimal(20,6)"):
        price, discount = F.col("price").cast(kind), F.col("discount").cast(kind)
        plain = money(price) * (F.lit(1) - money(discount))
        found = lines.select(line_revenue(price, discount).alias("found"), plain.alias("plain"))
        assert dict(found.dtypes) == {"found": "decimal(38,4)", "plain": "decimal(38,4)"}
        assert all(r.found == r.plain for r in found.collect())


@pytest.fixture(scope="module")
def shop(spark):
    """Order 9 is unknown, order 5 has no lines, product 99 is unknown, customer 3 lives in no known nation."""
    money = "decimal(15,2)"
    lines = [
        (1, 10, D(2), D(100), D("0.10")),
        (1, 11, D(1), D(50), D(0)),
        (2, 10, D(5), D(200), D("0.50")),
        (2, 99, D(1), D(1), D(1)),
        (3, 11, D(3), D(600000), D(0)),
        (4, 12, D(1), D(40), D("0.25")),
        (4, 13, D(1), D(30), D(0)),
        (9, 10, D(1), D(7), D(0)),
    ]
    orders = [(1, 1, day(1998, 3, 5)), (2, 1, day(1998, 3, 31)), (3, 2, day(1998, 4, 1)), (4, 3, day(1998, 3, 1)), (5, 1, day(1998, 5, 1))]
    return {
        "lineitem": spark.createDataFrame(
            lines, f"l_orderkey long, l_partkey long, l_quantity {money}, l_extendedprice {money}, l_discount {money}"
        ),
        "orders": spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate date"),
        "customer": spark.createDataFrame([(1, "Ann", 1), (2, "Bo", 2), (3, "Cy", 99), (4, "Di", 1)], "c_custkey long, c_name string, c_nationkey long"),
        "nation": spark.createDataFrame([(1, 1), (2, 2)], "n_nationkey long, n_regionkey long"),
        "region": spark.createDataFrame([(1, "EUROPE"), (2, "ASIA")], "r_regionkey long, r_name string"),
        "part": spark.createDataFrame([(k, f"part {k}", "tin") for k in (10, 11, 12, 13, 14)], "p_partkey long, p_name string, p_type string"),
    }


def _mart(shop):
    return gold.monthly_revenue_by_region(*[shop[t] for t in ("lineitem", "orders", "customer", "nation", "region")])


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue(shop):
    assert sorted(_rows(_mart(shop))) == [("ASIA", day(1998, 4, 1), D(600000)), ("EUROPE", day(1998, 3, 1), D(240))]


def test_recent_months_come_by_revenue(shop):
    assert _rows(gold.recent_region_revenue(_mart(shop), day(1998, 3, 1))) == [
        ("ASIA", day(1998, 4, 1), D(600000)), ("EUROPE", day(1998, 3, 1), D(240))
    ]
    assert [r[0] for r in _rows(gold.recent_region_revenue(_mart(shop), day(1998, 4, 1)))] == ["ASIA"]


def test_customer_lifetime_value(shop):
    value = gold.customer_lifetime_value(shop["lineitem"], shop["orders"], shop["customer"])
    assert sorted(_rows(value)) == [
        (1, "Ann", 2, D(240), D(120), day(1998, 3, 5), day(1998, 3, 31), "Low Value"),
        (2, "Bo", 1, D(600000), D(600000), day(1998, 4, 1), day(1998, 4, 1), "High Value"),
        (3, "Cy", 1, D(60), D(60), day(1998, 3, 1), day(1998, 3, 1), "Low Value"),
    ]
    assert [r[1] for r in _rows(gold.top_high_value_customers(value))] == ["Bo"]


def test_top_products_share_a_rank_when_revenue_is_equal(shop):
    products = gold.top_products(shop["lineitem"], shop["part"])
    assert sorted(_rows(products)) == [
        (10, "part 10", "tin", D(197), D(8), 3, 2),
        (11, "part 11", "tin", D(600050), D(4), 2, 1),
        (12, "part 12", "tin", D(30), D(1), 1, 3),
        (13, "part 13", "tin", D(30), D(1), 1, 3),
    ]
    assert [r[0] for r in _rows(gold.top_ranked_products(products, 3))] == [11, 10, 12, 13]
    assert [r[0] for r in _rows(gold.top_ranked_products(products, 2))] == [11, 10]


def test_reconciliation_shows_the_revenue_lost_in_joins(shop):
    assert _rows(validation.revenue_reconciliation(shop["lineitem"], _mart(shop))) == [
        ("Direct Calculation", D(600307)), ("Gold Table Sum", D(600240))
    ]


def test_published_marts_keep_their_types_and_grain(spark, sf001):
    df = gold.monthly_revenue_by_region_job(spark, sf001)
    assert dict(df.dtypes) == {"region": "string", "month": "date", "revenue": "decimal(38,4)"}
    comment = spark.catalog.getTable("gold.monthly_revenue_by_region").description
    assert "region" in comment and "month" in comment
    assert gold.customer_lifetime_value_job(spark, sf001).schema.simpleString() == (
        "struct<customer_key:bigint,customer_name:string,total_orders:bigint,total_revenue:decimal(38,4),"
        "avg_order_value:decimal(38,6),first_order_date:date,last_order_date:date,value_segment:string>"
    )


def test_value_segment_bounds(spark):
    df = spark.createDataFrame([(D("99999.99"),), (D("100000"),), (D("499999.99"),), (D("500000"),)], "r decimal(38,4)")
    got = [r[0] for r in df.select(value_segment("r")).collect()]
    assert got == ["Low Value", "Medium Value", "Medium Value", "High Value"]
