import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators import quality as Q
from tidewater.plans import medallion as M
from tidewater.streaming.upsert import Snapshot, latest_per_key, upsert_stream
from tests.oracle import assert_same_rows

FIXED = dt.datetime(2026, 1, 5, 6, 0, tzinfo=dt.timezone.utc)


def test_silver_lineitem_matches_reference_sql(spark, sf01):
    df = M.silver_lineitem_clean_job(spark, sf01)
    assert_same_rows(df, sf01, M.SILVER_LINEITEM_CLEAN_SQL)


def test_silver_partsupp_matches_reference_sql(spark, sf01):
    assert_same_rows(M.silver_partsupp_clean_job(spark, sf01), sf01, M.SILVER_PARTSUPP_CLEAN_SQL)


def test_customer_upsert_matches_reference_sql(spark, sf01):
    df = M.customer_scd1_upsert_job(spark, sf01)
    assert_same_rows(df, sf01, M.CUSTOMER_SCD1_UPSERT_SQL)


def test_rule_report_and_layer_counts_match_reference_sql(spark, sf01):
    assert_same_rows(M.quality_rule_report_job(spark, sf01), sf01, M.QUALITY_RULE_REPORT_SQL)
    assert_same_rows(M.layer_counts_job(spark, sf01), sf01, M.LAYER_COUNTS_SQL)


def test_layer_counts_of_an_empty_bronze_table(spark):
    empty = spark.createDataFrame([], "a int")
    row = M.layer_counts([("t", empty, empty)]).first()
    assert row.bronze_count == 0 and row.pass_rate_pct is None


def test_gate_treats_null_as_failure(spark):
    rows = [(Decimal("0"),), (Decimal("1"),), (Decimal("1.01"),), (None,)]
    df = spark.createDataFrame(rows, "l_discount decimal(18,2)")
    kept = Q.quality_gate(df, {"valid_discount": "l_discount BETWEEN 0 AND 1"}).collect()
    assert sorted(r[0] for r in kept) == [Decimal("0"), Decimal("1")]


def test_bronze_restart_adds_nothing(spark, sf001, scratch_dir):
    layout = M.Layout(scratch_dir)
    M.create_schemas(spark, layout)
    first = M.refresh_bronze(spark, layout, sf001, ["lineitem"], FIXED)["lineitem"]
    n = first.count()
    src = spark.read.parquet(os.path.join(sf001, "lineitem.parquet"))
    assert n == src.count()
    assert first.drop("_ingest_ts", "_source_table").exceptAll(src).count() == 0
    assert first.select("_ingest_ts", "_source_table").distinct().collect() == [
        (FIXED.replace(tzinfo=None), "tpch.lineitem")
    ]
    again = M.refresh_bronze(spark, layout, sf001, ["lineitem"])["lineitem"]
    assert again.count() == n


def _write_batches(spark, rows, schema, folder, order):
    for i, part in enumerate(order):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def test_upsert_is_independent_of_batching_and_replay(spark, scratch_dir):
    schema = "k long, v string, _ingest_ts timestamp"
    t = lambda d: dt.datetime(2026, 1, d)
    # Made-up change rows: a newer row, an older row arriving later, an exact copy, a tie.
    rows = [(1, "a", t(1)), (2, "b", t(1)), (1, "a2", t(3)), (1, "old", t(2)),
            (2, "b", t(1)), (3, "x", t(5)), (3, "y", t(5)), (4, None, t(1))]
    expected = sorted(latest_per_key(spark.createDataFrame(rows, schema), ["k"], "_ingest_ts").collect())
    for name, order in {"one": [[0, 1, 2, 3, 4, 5, 6, 7]], "split": [[2, 5], [0, 1, 3], [4, 6, 7]],
                        "reverse": [[7, 6], [5, 4, 3], [2, 1, 0]]}.items():
        src = f"{scratch_dir}/{name}/src"
        _write_batches(spark, rows, schema, src, order)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        snap = Snapshot(spark, f"{scratch_dir}/{name}/snap", ["k"], "_ingest_ts")
        upsert_stream(stream, snap, f"{scratch_dir}/{name}/cp")
        assert sorted(snap.current().collect()) == expected, name
    # Replaying the last batch leaves the snapshot unchanged.
    snap.merge_batch(spark.createDataFrame([rows[j] for j in order[-1]], schema), 2)
    assert sorted(snap.current().collect()) == expected
    # A stale update arriving later changes nothing.
    snap.merge_batch(spark.createDataFrame([(1, "stale", t(1))], schema), 3)
    assert sorted(snap.current().collect()) == expected
    assert len(os.listdir(snap.path)) == 2
    # A stream with a new checkpoint adds to what is there.
    _write_batches(spark, [(9, "new", t(9))], schema, f"{scratch_dir}/more", [[0]])
    more = spark.readStream.schema(schema).parquet(f"{scratch_dir}/more/*")
    again = Snapshot(spark, snap.path, ["k"], "_ingest_ts")
    upsert_stream(more, again, f"{scratch_dir}/more_cp")
    assert sorted(again.current().collect()) == [*expected, (9, "new", t(9))]
    assert len(os.listdir(snap.path)) == 3


def test_inventory_counts_only_tables_of_its_own_folder(spark, sf001):
    before = M.table_inventory_job(spark, sf001).collect()
    M.silver_partsupp_clean_job(spark, sf001)
    after = M.table_inventory_job(spark, sf001).collect()
    assert before == after and all(r.passed for r in after)
    assert {r.layer: r.table_count for r in after} == {"bronze": 7, "silver": 7, "gold": 3}


def test_silver_refresh_matches_reference_sql(spark, sf01):
    assert_same_rows(M.silver_refresh_job(spark, sf01), sf01, M.SILVER_REFRESH_SQL)


def test_medallion_refresh_matches_reference_sql_and_rerun_keeps_counts(spark, sf001, scratch_dir):
    layout = M.Layout(scratch_dir)
    first = M.medallion_refresh(spark, sf001, layout)
    assert_same_rows(first, sf001, M.MEDALLION_REFRESH_SQL)
    before = sorted(first.collect())
    again = M.medallion_refresh(spark, sf001, layout)
    assert sorted(again.collect()) == before


def test_valid_lines_sample_rows_are_clean_rows(spark, sf01):
    sample = M.valid_lines_sample_job(spark, sf01)
    rows = sample.collect()
    assert len(rows) == 10
    clean = M.clean_table(spark.read.parquet(os.path.join(sf01, "lineitem_raw.parquet")), "lineitem")
    assert sample.exceptAll(clean).count() == 0


def test_refresh_logs_one_event_per_batch_with_every_source_row(spark, sf001, scratch_dir):
    layout = M.Layout(f"{scratch_dir}/events")
    M.medallion_refresh(spark, sf001, layout, FIXED)
    log = spark.read.parquet(layout.events())
    bronze = {r.table_name: r.rows for r in log.where("layer = 'bronze'").groupBy("table_name").agg(
        F.sum("num_input_rows").alias("rows")).collect()}
    for t in ("customer", "orders", "lineitem", "part", "supplier", "nation", "region"):
        assert bronze[f"{t}_raw"] == spark.read.parquet(f"{sf001}/{t}.parquet").count()
    assert log.select("run_id", "batch_id").distinct().count() == log.count()


def test_recent_events_are_the_newest_first(spark):
    from tidewater.streaming.events import EVENT_SCHEMA, recent_events

    base = dt.datetime(2026, 1, 1)
    # Made-up progress events: two layers, distinct times.
    rows = [(base + dt.timedelta(minutes=i), "bronze" if i % 2 else "silver", f"t{i}", "run", i, i, 1, "{}")
            for i in range(250)]
    log = spark.createDataFrame(rows, EVENT_SCHEMA)
    top = recent_events(log, n=100).collect()
    assert [r.batch_id for r in top] == list(range(249, 149, -1))
    only_silver = recent_events(log, layer="silver", n=5).collect()
    assert [r.batch_id for r in only_silver] == [248, 246, 244, 242, 240]


def test_table_inventory_reports_missing_and_misnamed_tables(spark, scratch_dir):
    from tidewater.operators.validation import table_inventory

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS inv_a LOCATION '{scratch_dir}/inv_a'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS inv_b LOCATION '{scratch_dir}/inv_b'")
    for name in ("x_raw", "y_raw", "Odd"):
        spark.range(1).write.mode("overwrite").parquet(f"{scratch_dir}/tbl_{name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS inv_a.{name} USING parquet LOCATION '{scratch_dir}/tbl_{name}'")
    spark.range(1).createOrReplaceTempView("inv_view_raw")
    out = {r.layer: r for r in table_inventory(
        spark, {"inv_a": ["x_raw", "z_raw"], "inv_b": []}, {"inv_a": r"^[a-z_]+_raw$", "inv_b": ".*"}
    ).collect()}
    assert (out["inv_a"].table_count, out["inv_a"].named_ok) == (3, 2)
    assert out["inv_a"].missing_tables == ["z_raw"] and not out["inv_a"].passed
    assert out["inv_b"].table_count == 0 and out["inv_b"].passed


def test_every_batch_is_logged_and_counted_beyond_the_kept_progress(spark, scratch_dir):
    # Made-up offers in five files: ten rows each, one with a negative cost and one without a quantity.
    schema = "ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost decimal(18,2), ps_comment string"
    for i in range(5):
        rows = [(i, j, None if j == 1 else 5, Decimal(-1 if j == 0 else 1), " x ") for j in range(10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/offers")
    layout, kept = M.Layout(f"{scratch_dir}/layers"), "spark.sql.streaming.numRecentProgressUpdates"
    M.create_schemas(spark, layout)
    spark.conf.set(kept, "2")
    try:
        M.refresh_silver(spark, layout, {"partsupp": f"{scratch_dir}/offers"}, max_files_per_trigger=1)
    finally:
        spark.conf.unset(kept)
    events = spark.read.parquet(layout.events()).where("num_input_rows > 0")
    assert events.count() == 5 and events.agg(F.sum("num_input_rows")).first()[0] == 50
    counts = spark.read.parquet(layout.rule_metrics()).groupBy("rule_name").agg(F.sum("tested"), F.sum("passed"), F.sum("failed"))
    assert sorted(map(tuple, counts.collect())) == [
        ("valid_partsupp_keys", 50, 50, 0), ("valid_quantity", 50, 45, 5), ("valid_supplycost", 50, 45, 5)]
    assert spark.table("silver.partsupp_clean").count() == 40


def test_a_failed_refresh_writes_the_other_marts_and_publishes_none(spark, sf001, scratch_dir):
    layout = M.Layout(scratch_dir)
    M.refresh_layers(spark, sf001, layout)
    before = {m: spark.table(f"gold.{m}").count() for m in M.MARTS}
    clean = M.clean_tables(spark)
    broken = clean["part"].withColumn("p_name", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        M.refresh_gold(spark, layout, clean | {"part": broken})
    assert [m for m in M.MARTS if os.path.exists(f"{layout.gold(m)}/v=1/_SUCCESS")] == ["monthly_revenue_by_region", "customer_lifetime_value"]
    assert {m: spark.table(f"gold.{m}").count() for m in M.MARTS} == before
