"""Flight delays: clean the raw rows, list routes, mean delay per destination,
and a decision tree predicting late arrival; plus the same mean delay kept
current over a stream of delay messages."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Binarizer, FeatureHasher, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.cleaning import cast_columns, drop_sentinel_rows
from tidewater.operators.features import frequency_index
from tidewater.operators.relational import with_positions
from tidewater.sources.csv import read_csv
from tidewater.sources.messages import read_envelope_files
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming.delays import LiveDelays, decode_arrivals
from tidewater.streaming.messages import decode_messages, mean_positive_delay, start_live_mean_delay
from tidewater.workspace import run_dir

# Time and delay columns: text in the raw file, "NA" for cancelled or diverted flights.
TIME_COLUMNS = ("dep_time", "dep_delay", "arr_time", "arr_delay", "air_time", "hour", "minute")
CLEAN_TYPES = {c: ("double" if c == "arr_delay" else "int") for c in TIME_COLUMNS}

# Model inputs: indexed month and carrier, then the raw numeric columns.
INDEXED = (("month", "monthIndexed"), ("carrier", "carrierIndexed"))
FEATURES = ("monthIndexed", "day", "dep_time", "arr_time", "carrierIndexed", "distance", "air_time")
LATE_THRESHOLD = 15.0  # minutes; strictly above is late
TREE_SEED = 42

# Raw flight rows as a CSV export with header loads them.
RAW_CSV_SCHEMA = T.StructType(
    [T.StructField("flight_id", T.LongType()), T.StructField("year", T.IntegerType()),
     T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType()),
     T.StructField("dep_time", T.StringType()), T.StructField("dep_delay", T.StringType()),
     T.StructField("arr_time", T.StringType()), T.StructField("arr_delay", T.StringType()),
     T.StructField("carrier", T.StringType()), T.StructField("tailnum", T.StringType()),
     T.StructField("flight", T.IntegerType()), T.StructField("origin", T.StringType()),
     T.StructField("dest", T.StringType()), T.StructField("air_time", T.StringType()),
     T.StructField("distance", T.IntegerType()), T.StructField("hour", T.StringType()),
     T.StructField("minute", T.StringType())]
)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw flights from a CSV file with header, with the declared column types."""
    return read_csv(spark, path, schema=RAW_CSV_SCHEMA)


def clean_flights(raw: DataFrame) -> DataFrame:
    """Drop rows with NULL or ``"NA"`` in any time or delay column, then cast them.

    Casts are strict: after the drop every remaining value must be numeric text.
    """
    return cast_columns(drop_sentinel_rows(raw, TIME_COLUMNS), CLEAN_TYPES)


def sentinel_counts(raw: DataFrame, sentinel: str = "NA") -> DataFrame:
    """``(column_name, na_count)`` for every column, in one aggregate over the rows."""
    aggs = [F.count_if(F.col(f"`{c}`").cast("string") == sentinel).alias(f"n{i}") for i, c in enumerate(raw.columns)]
    stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(raw.columns))
    return raw.agg(*aggs).selectExpr(f"stack({len(raw.columns)}, {stacked}) AS (column_name, na_count)").select(
        "column_name", F.col("na_count").cast("bigint")
    )


def distinct_origins(clean: DataFrame) -> DataFrame:
    return clean.select("origin").distinct()


def distinct_routes(clean: DataFrame) -> DataFrame:
    return clean.select("origin", "dest").distinct()


def top_delay_destinations(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` destinations with the highest mean positive delay, numbered 1..k."""
    means = mean_positive_delay(clean)
    return with_positions(means, k, F.col("retraso_medio").desc(), F.col("dest").asc()).select(
        F.col("position").cast("int"), "dest", "retraso_medio"
    )


def delay_pipeline() -> Pipeline:
    """Index month and carrier by frequency, assemble 7 features, label late
    arrivals and fit a decision tree (depth 5, 32 bins, Gini)."""
    indexers = [StringIndexer(inputCol=i, outputCol=o, handleInvalid="keep") for i, o in INDEXED]
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    binarizer = Binarizer(threshold=LATE_THRESHOLD, inputCol="arr_delay", outputCol="label")
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", maxDepth=5, maxBins=32, impurity="gini", seed=TREE_SEED
    )
    return Pipeline(stages=[*indexers, assembler, binarizer, tree])


def feature_stages() -> Pipeline:
    """The indexing, assembling and labelling stages alone."""
    return Pipeline(stages=delay_pipeline().getStages()[:4])


def delay_features(clean: DataFrame) -> DataFrame:
    """``(flight_id, features, label)`` with features as ``array<double>``."""
    model = feature_stages().fit(clean)
    return model.transform(clean).select(
        "flight_id", vector_to_array("features").alias("features"), F.col("label").cast("double")
    )


def fit_delay_model(clean: DataFrame) -> PipelineModel:
    """Fit the whole pipeline; the clean rows are cached only while fitting."""
    clean.persist()
    try:
        return delay_pipeline().fit(clean)
    finally:
        clean.unpersist()


def score_delays(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """``(flight_id, label, prediction, probability_late)`` for every row."""
    return model.transform(clean).select(
        "flight_id",
        F.col("label").cast("double"),
        F.col("prediction").cast("double"),
        vector_to_array("probability")[1].alias("probability_late"),
    )


# What is known when a flight takes off; texts are hashed, so values never seen before are scored too.
TAKE_OFF_NUMBERS = ("dep_time", "dep_delay", "distance", "hour", "minute")
TAKE_OFF_TEXTS = ("carrier", "origin", "dest")
HASHED_FEATURES = 512
FLIGHTS_PER_TASK = 200_000  # in training, which keeps up to 4 bytes of each feature for each flight
LAST_TRAINING_MONTH = 9


def forecast_pipeline(flights: DataFrame) -> Pipeline:
    """A decision tree on what is known at take-off of these ``flights``.

    Most hashed features are the same for all flights. No tree can split on
    them, so they are left out before it lays out all features of each flight.
    """
    hasher = FeatureHasher(inputCols=[*TAKE_OFF_NUMBERS, *TAKE_OFF_TEXTS], outputCol="hashed", numFeatures=HASHED_FEATURES)
    extremes = hasher.transform(flights).select(Summarizer.metrics("min", "max").summary(F.col("hashed"))).first()[0]
    varied = [i for i, (low, high) in enumerate(zip(extremes.min.toArray(), extremes.max.toArray())) if low != high]
    slicer = VectorSlicer(inputCol="hashed", outputCol="features", indices=varied or [0])
    binarizer = Binarizer(threshold=LATE_THRESHOLD, inputCol="arr_delay", outputCol="label")
    return Pipeline(stages=[hasher, slicer, binarizer, DecisionTreeClassifier(maxDepth=6, seed=TREE_SEED)])


def spread_flights(flights: DataFrame) -> DataFrame:
    """The flights in parts of bounded size, as a small file holds very many; equal tables give equal parts."""
    parts = -(-flights.count() // FLIGHTS_PER_TASK)
    return flights.repartition(parts).sortWithinPartitions(*flights.columns) if parts > 1 else flights


def forecast_delays(clean: DataFrame, model_path: str, last_training_month: int = LAST_TRAINING_MONTH) -> DataFrame:
    """``(flight_id, label, probability_late, prediction)`` of the flights after the training months.

    The model is fitted on the months up to ``last_training_month``, stored
    under ``model_path``, and loaded from there to score the others, as a
    later job would. Copies of a flight get the same forecast.
    """
    seen = clean.where(F.col("month") <= last_training_month).select(*TAKE_OFF_NUMBERS, *TAKE_OFF_TEXTS, "arr_delay").persist()
    try:
        forecast_pipeline(seen).fit(spread_flights(seen)).save(model_path)
    finally:
        seen.unpersist()
    scored = score_delays(PipelineModel.load(model_path), clean.where(F.col("month") > last_training_month))
    late = (F.col("probability_late") > 0.5).cast("double")
    return scored.select("flight_id", "label", "probability_late", late.alias("prediction"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Long-form confusion matrix; empty cells are absent."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_flights(read_table(spark, tables_dir, "flights"))


def flights_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def sentinel_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_counts(read_table(spark, tables_dir, "flights"))


def distinct_origins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_origins(_clean(spark, tables_dir))


def distinct_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_routes(_clean(spark, tables_dir))


def mean_delay_by_dest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_positive_delay(_clean(spark, tables_dir))


def top_delay_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_delay_destinations(_clean(spark, tables_dir))


def frequency_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency_index(_clean(spark, tables_dir), [i for i, _ in INDEXED])


def delay_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_features(_clean(spark, tables_dir))


def delay_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return score_delays(fit_delay_model(clean), clean)


def delay_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(delay_classifier_job(spark, tables_dir))


def delay_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast which flights of the last three months arrive late, with a model that has not seen these months."""
    return forecast_delays(_clean(spark, tables_dir), f"{run_dir(spark, 'delay_forecast')}/model")


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, tables_dir, "delay_messages"))


def stream_mean_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live mean over every stored message and return the final result."""
    name = f"mean_delay_{uuid.uuid4().hex[:8]}"
    stream = read_envelope_files(spark, table_path(tables_dir, "delay_messages"))
    query = start_live_mean_delay(
        decode_messages(stream), name, f"{run_dir(spark, 'stream_mean_delay')}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.table(name).orderBy(F.col("retraso_medio").desc(), F.col("dest").asc_nulls_first())


def live_delay_with_history_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Mean delay per destination over past flights and all messages of new arrivals.

    Goes on with the state stored under ``root``; without it, starts from the flights.
    """
    messages = decode_arrivals(read_envelope_files(spark, table_path(tables_dir, "delay_messages")))
    live = LiveDelays(spark, root or run_dir(spark, "live_delay"))
    live.start(_clean(spark, tables_dir), messages, available_now=True).awaitTermination()
    return live.current()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_KEEP_SQL = " AND ".join(f"{c} IS NOT NULL AND {c} <> 'NA'" for c in TIME_COLUMNS)

FLIGHTS_CLEAN_SQL = f"""
SELECT flight_id, year, month, day, CAST(dep_time AS INTEGER) AS dep_time, CAST(dep_delay AS INTEGER) AS dep_delay,
       CAST(arr_time AS INTEGER) AS arr_time, CAST(arr_delay AS DOUBLE) AS arr_delay, carrier, tailnum, flight,
       origin, dest, CAST(air_time AS INTEGER) AS air_time, distance, CAST(hour AS INTEGER) AS hour,
       CAST(minute AS INTEGER) AS minute
FROM flights WHERE {_KEEP_SQL}
"""

SENTINEL_COUNTS_SQL = """
UNPIVOT (SELECT count_if(CAST(COLUMNS(*) AS VARCHAR) = 'NA') FROM flights)
ON COLUMNS(*) INTO NAME column_name VALUE na_count
"""

DISTINCT_ORIGINS_SQL = f"SELECT DISTINCT origin FROM ({FLIGHTS_CLEAN_SQL}) c"
DISTINCT_ROUTES_SQL = f"SELECT DISTINCT origin, dest FROM ({FLIGHTS_CLEAN_SQL}) c"

MEAN_DELAY_BY_DEST_SQL = f"""
SELECT dest, avg(arr_delay) AS retraso_medio FROM ({FLIGHTS_CLEAN_SQL}) c
WHERE arr_delay > 0 GROUP BY dest ORDER BY retraso_medio DESC, dest NULLS FIRST
"""

TOP_DELAY_DESTINATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY retraso_medio DESC, dest) AS INTEGER) AS position, dest, retraso_medio
FROM ({MEAN_DELAY_BY_DEST_SQL}) m ORDER BY retraso_medio DESC, dest LIMIT 3
"""

FREQUENCY_INDEX_SQL = f"""
WITH v AS (
  SELECT 'month' AS column_name, CAST(month AS VARCHAR) AS value FROM ({FLIGHTS_CLEAN_SQL}) a
  UNION ALL SELECT 'carrier', carrier FROM ({FLIGHTS_CLEAN_SQL}) b
), c AS (SELECT column_name, value, count(*) AS frequency FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(frequency AS BIGINT) AS frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS index
FROM c
"""

DECODE_MESSAGES_SQL = """
WITH t AS (SELECT partition, "offset", decode(value) AS v FROM delay_messages)
SELECT partition, "offset", v AS value,
       CASE WHEN json_valid(v) AND json_type(v, '$.dest') = 'VARCHAR' THEN v ->> '$.dest' END AS dest,
       CASE WHEN json_valid(v) AND json_type(v, '$.arr_delay') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(v ->> '$.arr_delay' AS DOUBLE) END AS arr_delay
FROM t
"""

STREAM_MEAN_DELAY_SQL = f"""
SELECT dest, avg(arr_delay) AS retraso_medio FROM ({DECODE_MESSAGES_SQL}) d
WHERE arr_delay > 0 GROUP BY dest ORDER BY retraso_medio DESC, dest NULLS FIRST
"""

LIVE_DELAY_WITH_HISTORY_SQL = f"""
WITH p AS (SELECT dest, any_value(arr_delay) AS arr_delay FROM ({FLIGHTS_CLEAN_SQL}) c WHERE arr_delay > 0 GROUP BY flight_id, dest),
m AS (SELECT DISTINCT topic, partition, "offset", value FROM delay_messages),
n AS ({DECODE_MESSAGES_SQL.replace("FROM delay_messages", "FROM m")}),
a AS (SELECT dest, arr_delay, true AS past FROM p UNION ALL SELECT dest, arr_delay, false FROM n WHERE arr_delay > 0)
SELECT dest, count(*) FILTER (WHERE past) AS past_arrivals, count(*) FILTER (WHERE NOT past) AS new_arrivals,
       avg(arr_delay) FILTER (WHERE past) AS past_mean, avg(arr_delay) AS retraso_medio
FROM a GROUP BY dest ORDER BY retraso_medio DESC, dest NULLS FIRST
"""
