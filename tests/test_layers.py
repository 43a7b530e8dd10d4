"""Stored layers: rule results, rejected rows, publishing and audits of marts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tidewater.operators.validation import compare_tables, reference_check
from tidewater.plans import medallion as M
from tidewater.sources.tables import publish_table
from tidewater.sources.versions import Versions
from tidewater.streaming import clean as cleaning

OFFERS = "ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost decimal(18,2), ps_comment string, _ingest_ts timestamp, _source_table string"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _offers(spark, folder, batches):
    """Made-up offers, one file per batch; the day of January is their load."""
    for rows in batches:
        full = [(part, 1, quantity, D(cost), " x ", dt.datetime(2026, 1, day), "s") for part, quantity, cost, day in rows]
        spark.createDataFrame(full, OFFERS).coalesce(1).write.mode("append").parquet(folder)


LOADS = [[(1, 5, 1, 1), (2, None, 1, 1), (None, -1, -1, 2)], [(3, 5, 1, 2), (4, 5, -2, 1)], [(5, 5, 1, 3)]]
RESULTS = [  # rule, day of the load, tested, passed, failed
    ("valid_partsupp_keys", 1, 3, 3, 0), ("valid_partsupp_keys", 2, 2, 1, 1), ("valid_partsupp_keys", 3, 1, 1, 0),
    ("valid_quantity", 1, 3, 2, 1), ("valid_quantity", 2, 2, 1, 1), ("valid_quantity", 3, 1, 1, 0),
    ("valid_supplycost", 1, 3, 2, 1), ("valid_supplycost", 2, 2, 1, 1), ("valid_supplycost", 3, 1, 1, 0),
]


def _results(spark):
    return sorted((r.rule_name, r.load_ts.day, r.tested, r.passed, r.failed) for r in spark.table("quality.rule_results").collect())


@pytest.mark.parametrize("files", [1, None])
def test_rule_results_do_not_depend_on_batches_and_a_rerun_changes_nothing(spark, scratch_dir, files):
    _offers(spark, f"{scratch_dir}/offers", LOADS)
    layout = M.Layout(f"{scratch_dir}/layers")
    M.create_schemas(spark, layout)
    for new_rows in (6, 0):
        assert M.refresh_silver(spark, layout, {"partsupp": f"{scratch_dir}/offers"}, files) == {"partsupp": new_rows}
        assert _results(spark) == RESULTS
        assert sorted(_rows(spark.table("silver.partsupp_clean").select("ps_partkey", "ps_comment"))) == [(1, "x"), (3, "x"), (5, "x")]
        rejected = spark.table("quality.partsupp_rejected")
        assert sorted(_rows(rejected.select("ps_supplycost", "failed_rules"))) == [
            (D(-2), ["valid_supplycost"]), (D(-1), ["valid_partsupp_keys", "valid_quantity", "valid_supplycost"]), (D(1), ["valid_quantity"])]
        assert len(os.listdir(layout.rule_results())) == 1


def test_a_run_that_stops_in_its_second_batch_loses_and_repeats_nothing(spark, scratch_dir, monkeypatch):
    _offers(spark, f"{scratch_dir}/offers", LOADS)
    layout, counted = M.Layout(f"{scratch_dir}/layers"), cleaning.rule_counts
    M.create_schemas(spark, layout)
    calls = []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return counted(*args)

    monkeypatch.setattr(cleaning, "rule_counts", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        M.refresh_silver(spark, layout, {"partsupp": f"{scratch_dir}/offers"}, 1)
    M.refresh_silver(spark, layout, {"partsupp": f"{scratch_dir}/offers"}, 1)
    assert _results(spark) == RESULTS
    assert spark.table("silver.partsupp_clean").count() == spark.table("quality.partsupp_rejected").count() == 3


def test_rejected_and_clean_rows_are_all_rows(spark, sf01):
    rejected = M.rejected_rows_job(spark, sf01).persist()
    counts = {r.table_name: r.n for r in rejected.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    for table in ("lineitem", "partsupp"):
        raw = spark.read.parquet(f"{sf01}/{table}_raw.parquet")
        assert counts[table] + M.clean_table(raw, table).count() == raw.count()
    failed = rejected.select("table_name", F.explode("failed_rules").alias("rule_name")).groupBy("table_name", "rule_name").count()
    report = M.quality_rule_report_job(spark, sf01).where("failed > 0").select("table_name", "rule_name", "failed")
    assert sorted(_rows(failed)) == sorted(_rows(report))
    by_load = M.rule_results_by_load_job(spark, sf01).groupBy("table_name", "rule_name").agg(F.sum("tested"), F.sum("passed"), F.sum("failed"))
    assert sorted(_rows(by_load)) == sorted(_rows(M.quality_rule_report_job(spark, sf01)))
    rejected.unpersist()


def test_a_table_is_whole_at_any_moment_of_its_refresh(spark, scratch_dir):
    spark.sql("CREATE SCHEMA IF NOT EXISTS pub")
    path = f"{scratch_dir}/numbers"
    old = publish_table(spark, spark.range(3), "pub.numbers", path, "Numbers")
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        publish_table(spark, broken, "pub.numbers", path)
    assert spark.table("pub.numbers").count() == 3
    publish_table(spark, spark.range(5), "pub.numbers", path)
    assert (spark.table("pub.numbers").count(), old.count()) == (5, 3)  # a reader of the old version can finish
    assert spark.catalog.getTable("pub.numbers").description == "Numbers"
    Versions(spark, path).drop_superseded()
    assert os.listdir(path) == ["v=1"] and spark.table("pub.numbers").count() == 5


def test_audit_and_report_find_one_changed_value_and_one_lost_row(spark, sf001, scratch_dir):
    layout = M.Layout(scratch_dir)
    M.medallion_refresh(spark, sf001, layout, max_files_per_trigger=1)
    assert all(r.matches and r.revenue_difference == 0 and r.stored_rows == r.expected_rows for r in M.audit_marts(spark).collect())
    report = M.validation_report(spark, sf001)
    assert report.count() == 36 and report.where("NOT passed").count() == 0
    mart = spark.table("gold.customer_lifetime_value")
    first = mart.agg(F.min("customer_key")).first()[0]
    changed = mart.withColumn("total_revenue", (F.col("total_revenue") + F.when(F.col("customer_key") == first, 1).otherwise(0)).cast("decimal(38,4)"))
    publish_table(spark, changed, "gold.customer_lifetime_value", layout.gold("customer_lifetime_value"))
    found = {r.mart_name: r for r in M.audit_marts(spark).collect()}
    assert {m: r.matches for m, r in found.items()} == {m: m != "customer_lifetime_value" for m in M.MARTS}
    assert tuple(found["customer_lifetime_value"])[3:7] == (0, 0, 1, D(1))
    lines = spark.table("silver.region_clean")
    M.register_table(spark, "silver.region_clean", Versions(spark, f"{scratch_dir}/less").write(lines.where("r_regionkey <> 0")))
    failed = M.validation_report(spark, sf001).where("NOT passed")
    assert sorted(_rows(failed.select("table_name", "check_name"))) == [("customer_lifetime_value", "revenue"), ("region_clean", "rows")]


def test_compared_tables_match_null_with_null(spark):
    schema = "k string, m int, v decimal(9,2), t string"
    stored = [("a", 1, D(1), None), (None, 1, D(2), "x"), ("b", None, D(3), "x"), ("c", 1, D(4), "x"), ("d", 1, D(5), "x"), ("d", 1, D(5), "x")]
    expected = [("a", 1, D(1), None), (None, 1, D(2), "x"), ("b", None, D(3), None), ("e", 1, D(4), "x"), ("d", 1, D(5), "x")]
    compare = lambda a, b: _rows(compare_tables(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), ["k", "m"], "v"))
    assert compare(stored, expected) == [(6, 5, 1, 1, 2, D(5), False)]
    assert compare(expected, expected) == [(5, 5, 0, 0, 0, D(0), True)]
    assert compare([], expected[:1]) == [(0, 1, 1, 0, 0, D(-1), False)] and compare([], []) == [(0, 0, 0, 0, 0, D(0), True)]


def test_references_count_rows_and_keys(spark):
    child = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 2), (3, 1), (None, 1), (2, None), (None, None)], "a int, b int")
    parent = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, 9)], "x long, y long")
    assert _rows(reference_check(child, ["a", "b"], parent, ["x", "y"])) == [(8, 3, 3, 2)]
    assert _rows(reference_check(child, ["a"], parent, ["x"])) == [(8, 2, 1, 1)]
    assert _rows(reference_check(child.limit(0), ["a"], parent, ["x"])) == [(0, 0, 0, 0)]
