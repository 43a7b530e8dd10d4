import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import flights as FL
from tidewater.sources.csv import write_csv
from tidewater.sources.messages import read_envelope_files
from tidewater.streaming.messages import decode_messages, start_live_mean_delay
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (FL.flights_clean_job, FL.FLIGHTS_CLEAN_SQL, False),
        (FL.sentinel_counts_job, FL.SENTINEL_COUNTS_SQL, False),
        (FL.distinct_origins_job, FL.DISTINCT_ORIGINS_SQL, False),
        (FL.distinct_routes_job, FL.DISTINCT_ROUTES_SQL, False),
        (FL.mean_delay_by_dest_job, FL.MEAN_DELAY_BY_DEST_SQL, True),
        (FL.top_delay_destinations_job, FL.TOP_DELAY_DESTINATIONS_SQL, True),
        (FL.frequency_index_job, FL.FREQUENCY_INDEX_SQL, False),
        (FL.decode_messages_job, FL.DECODE_MESSAGES_SQL, False),
        (FL.stream_mean_delay_job, FL.STREAM_MEAN_DELAY_SQL, True),
    ],
)
def test_jobs_match_reference_sql(spark, sf01, job, sql, ordered):
    assert_same_rows(job(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql", [(FL.flights_clean_job, FL.FLIGHTS_CLEAN_SQL),
                                     (FL.decode_messages_job, FL.DECODE_MESSAGES_SQL),
                                     (FL.sentinel_counts_job, FL.SENTINEL_COUNTS_SQL)])
def test_jobs_on_odd_tables(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_sentinel_rows_are_dropped_with_nulls(spark):
    from tidewater.operators.cleaning import drop_sentinel_rows

    df = spark.createDataFrame([("NA",), (None,), ("12",), ("na",)], "x string")
    assert [r.x for r in drop_sentinel_rows(df, ["x"]).collect()] == ["12", "na"]


def test_destination_with_only_early_arrivals_is_absent(spark):
    from tidewater.streaming.messages import mean_positive_delay

    df = spark.createDataFrame([("A", 0.0), ("A", -5.0), ("B", 3.0), ("B", 5.0)], "dest string, arr_delay double")
    assert [tuple(r) for r in mean_positive_delay(df).collect()] == [("B", 4.0)]


def test_decode_handles_odd_payloads(spark):
    # Made-up payloads covering types, nulls, extra fields and broken JSON.
    payloads = ['{"dest":"KTV","arr_delay":12.5}', '{"arr_delay":3,"x":1,"dest":"A"}', '{"dest":"B","arr_delay":"12.5"}',
                '{"dest":5,"arr_delay":1.0}', '{"dest":null,"arr_delay":2}', '{"dest":"D"', None, '{"Dest":"E","arr_delay":1}']
    rows = [(None, p.encode() if p is not None else None, "flight-delays", 0, i, None, 0) for i, p in enumerate(payloads)]
    from tidewater.sources.messages import ENVELOPE_SCHEMA

    got = [(r.dest, r.arr_delay) for r in decode_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).orderBy("offset").collect()]
    assert got == [("KTV", 12.5), ("A", 3.0), ("B", None), (None, 1.0), (None, 2.0), (None, None), (None, None), (None, 1.0)]


def test_stream_mean_is_independent_of_batches_and_survives_restart(spark, sf01, scratch_dir):
    msgs = spark.read.parquet(os.path.join(sf01, "delay_messages.parquet"))
    src = os.path.join(scratch_dir, "topic")
    msgs.where(F.col("partition") < 4).repartition(3).write.parquet(src)
    stream = read_envelope_files(spark, src, max_files_per_trigger=1)
    cp = os.path.join(scratch_dir, "cp")
    q = start_live_mean_delay(decode_messages(stream), "live_mean_test", cp, available_now=True)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p.numInputRows > 0]) >= 3
    first = spark.table("live_mean_test").collect()
    assert first
    # More messages arrive; a restart on the same checkpoint reads only those,
    # and the state it restores holds the earlier ones exactly once.
    msgs.where(F.col("partition") >= 4).repartition(2).write.mode("append").parquet(src)
    q2 = start_live_mean_delay(decode_messages(read_envelope_files(spark, src)), "live_mean_test", cp, available_now=True)
    q2.awaitTermination()
    assert sum(p.numInputRows for p in q2.recentProgress) == msgs.where(F.col("partition") >= 4).count()
    assert_same_rows(spark.table("live_mean_test"), sf01, FL.STREAM_MEAN_DELAY_SQL)


def test_classifier_laws(spark, sf01):
    scored = FL.delay_classifier_job(spark, sf01).cache()
    n = scored.count()
    assert n == FL.flights_clean_job(spark, sf01).count()
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability_late") > 0.5)).count() == 0
    labels = scored.groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / n
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / n
    assert accuracy >= majority
    again = FL.delay_classifier_job(spark, sf01)
    assert scored.select("flight_id", "prediction").exceptAll(again.select("flight_id", "prediction")).count() == 0
    confusion = FL.confusion_matrix(scored).collect()
    assert sum(r["count"] for r in confusion) == n
    scored.unpersist()


def test_features_use_frequency_indexes_and_label_threshold(spark, sf01):
    clean = FL.flights_clean_job(spark, sf01)
    feats = FL.delay_features(clean)
    idx = {(r["column_name"], r["value"]): r["index"] for r in FL.frequency_index_job(spark, sf01).collect()}
    joined = clean.join(feats, "flight_id").limit(200).collect()
    for r in joined:
        assert r.features[0] == idx[("month", str(r.month))]
        assert r.features[4] == idx[("carrier", r.carrier)]
        assert r.features[1:4] == [float(r.day), float(r.dep_time), float(r.arr_time)]
        assert r.label == (1.0 if r.arr_delay > 15 else 0.0)


def test_csv_reader_gives_the_same_clean_rows(spark, sf001, scratch_dir):
    raw = spark.read.parquet(os.path.join(sf001, "flights.parquet"))
    path = os.path.join(scratch_dir, "flights_csv")
    write_csv(raw, path)
    back = FL.read_raw_csv(spark, path)
    assert FL.clean_flights(back).exceptAll(FL.clean_flights(raw)).count() == 0
    assert FL.clean_flights(back).count() == FL.clean_flights(raw).count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_live_delays_match_reference_sql(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    assert_same_rows(FL.live_delay_with_history_job(spark, tables), tables, FL.LIVE_DELAY_WITH_HISTORY_SQL, ordered=True)


def test_live_delays_go_on_after_a_restart_and_count_redeliveries_once(spark, scratch_dir):
    from tidewater.sources.messages import ENVELOPE_SCHEMA
    from tidewater.streaming.delays import LiveDelays, decode_arrivals

    # Made-up flights and messages.
    flights = spark.createDataFrame([(1, "A", 10.0), (1, "A", 10.0), (2, "A", -5.0), (3, None, 4.0)], "flight_id long, dest string, arr_delay double")
    topic, root = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "live")

    def result(*messages):
        rows = [(None, body.encode(), "t", part, offset, None, 0) for part, offset, body in messages]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        live = LiveDelays(spark, root)
        live.start(flights, decode_arrivals(read_envelope_files(spark, topic)), available_now=True).awaitTermination()
        return [tuple(r) for r in live.current().select("dest", "past_arrivals", "new_arrivals", "past_mean", "retraso_medio").collect()]

    assert result((0, 0, '{"dest":"A","arr_delay":-1}')) == [("A", 1, 0, 10.0, 10.0), (None, 1, 0, 4.0, 4.0)]
    late = (0, 1, '{"dest":"A","arr_delay":40}')
    assert result(late, (1, 1, '{"dest":"B","arr_delay":7}')) == [("A", 1, 1, 10.0, 25.0), ("B", 0, 1, None, 7.0), (None, 1, 0, 4.0, 4.0)]
    assert result(late, (0, 2, '{"arr_delay":8}')) == [("A", 1, 1, 10.0, 25.0), ("B", 0, 1, None, 7.0), (None, 1, 1, 4.0, 6.0)]


def test_forecast_beats_the_usual_outcome_and_knows_no_arrival(spark, sf01, scratch_dir):
    clean = FL.clean_flights(spark.read.parquet(os.path.join(sf01, "flights.parquet")))
    found = FL.forecast_delays(clean, os.path.join(scratch_dir, "a")).collect()
    late = sum(r.label for r in found)
    right = sum(r.label == r.prediction for r in found)
    assert len(found) == clean.where("month > 9").count() and right > max(late, len(found) - late)
    # Other arrivals, and places never seen before, in the months to forecast.
    changed = clean.withColumns({c: F.when(F.col("month") > 9, F.lit(0).cast(t)).otherwise(F.col(c)) for c, t in (("arr_time", "int"), ("arr_delay", "double"), ("air_time", "int"))})
    again = FL.forecast_delays(changed, os.path.join(scratch_dir, "b")).collect()
    assert sorted((r.flight_id, r.probability_late, r.prediction) for r in again) == sorted((r.flight_id, r.probability_late, r.prediction) for r in found)
    unseen = clean.withColumn("dest", F.when(F.col("month") > 9, "never seen").otherwise(F.col("dest")))
    assert all(0 <= r.probability_late <= 1 for r in FL.forecast_delays(unseen, os.path.join(scratch_dir, "c")).collect())


def test_forecast_trains_on_parts_of_bounded_size(spark, sf001, scratch_dir, monkeypatch):
    clean = FL.clean_flights(spark.read.parquet(os.path.join(sf001, "flights.parquet")))
    whole = sorted(FL.forecast_delays(clean, os.path.join(scratch_dir, "whole")).collect())
    monkeypatch.setattr(FL, "FLIGHTS_PER_TASK", 50)
    parts = FL.spread_flights(clean)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == clean.count() > 100 and max(sizes) <= 60
    assert sorted(FL.forecast_delays(clean, os.path.join(scratch_dir, "parts")).collect()) == whole
    # Hashing makes hundreds of features; the tree gets those that tell flights apart, and one at least.
    assert 0 < len(FL.forecast_pipeline(clean).getStages()[1].getIndices()) < FL.HASHED_FEATURES // 2
    assert FL.forecast_pipeline(clean.limit(1)).getStages()[1].getIndices() == [0]
