"""Health study: clean daily health readings and supplement intakes, band user
ages, and merge everything into one daily table of twelve columns.

The merge keeps days known from either side (full outer join on user and
date), names each intake's experiment, adds the user's email and age band and
drops rows without user, date or email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import age_group, dose_in_grams, parse_date, parse_hours, text_to_bool
from tidewater.sources.tables import read_table

NO_INTAKE = "No intake"

MERGED_COLUMNS = (
    "user_id", "date", "email", "user_age_group", "experiment_name", "supplement_name",
    "dosage_grams", "is_placebo", "average_heart_rate", "average_glucose", "sleep_hours", "activity_level",
)


def clean_health(readings: DataFrame) -> DataFrame:
    """Dates parsed, sleep hours read from text such as ``7.5h``; one row per reading."""
    return readings.select(
        "user_id",
        parse_date("date", "yyyy-MM-dd").alias("date"),
        "average_heart_rate",
        "average_glucose",
        parse_hours("sleep_hours").alias("sleep_hours"),
        "activity_level",
    )


def clean_supplements(usage: DataFrame, experiments: DataFrame) -> DataFrame:
    """Dates parsed, doses in grams, the placebo flag as a boolean and the experiment's name.

    The experiment lookup is a left join: unknown and NULL ids keep the
    intake with a NULL name. The experiment table is small, so Spark
    broadcasts it by its measured size.
    """
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    return usage.join(names, "experiment_id", "left").select(
        "user_id",
        parse_date("date", "yyyy-MM-dd").alias("date"),
        "supplement_name",
        dose_in_grams("dosage", "dosage_unit").alias("dosage_grams"),
        text_to_bool("is_placebo").alias("is_placebo"),
        "experiment_name",
    )


def age_groups(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "age", age_group("age").alias("user_age_group"))


def merge_daily(health: DataFrame, supplements: DataFrame, profiles: DataFrame) -> DataFrame:
    """The twelve-column daily table.

    Readings and intakes are joined full outer on ``(user_id, date)`` with the
    keys taken from whichever side has them; several readings and intakes on
    one day multiply. Rows with a NULL key never match and are dropped at the
    end, so they are filtered before the shuffle. Likewise the profile lookup
    followed by dropping rows without email is an inner join with the profiles
    that have an email (``user_id`` is unique in the profiles).
    """
    keyed = (F.col("user_id").isNotNull()) & (F.col("date").isNotNull())
    days = health.where(keyed).join(supplements.where(keyed), ["user_id", "date"], "full")
    days = days.withColumn("supplement_name", F.coalesce("supplement_name", F.lit(NO_INTAKE)))
    users = profiles.where(F.col("email").isNotNull()).select("user_id", "email", "age")
    return days.join(users, "user_id", "inner").select(
        "user_id", "date", "email", age_group("age").alias("user_age_group"), *MERGED_COLUMNS[4:]
    )


METRICS = ("average_heart_rate", "average_glucose", "sleep_hours", "activity_level")


def experiment_effects(merged: DataFrame) -> DataFrame:
    """Per experiment and health metric, the readings on supplement days against those on placebo days.

    A reading is a distinct value of a user's day: repeated rows and further
    intakes on the day count once, a day with both kinds of intake counts for
    both. NULL and NaN are no readings; a mean without readings is NULL, and so
    is the difference.
    """
    values = ", ".join(f"'{m}', double({m})" for m in METRICS)
    readings = merged.where("experiment_name IS NOT NULL AND is_placebo IS NOT NULL").selectExpr(
        "experiment_name", "is_placebo", "user_id", "date", f"stack({len(METRICS)}, {values}) AS (metric, value)"
    ).where("value IS NOT NULL AND NOT isnan(value)").distinct()
    groups = {"supplement": ~F.col("is_placebo"), "placebo": F.col("is_placebo")}
    return readings.groupBy("experiment_name", "metric").agg(
        *[F.count_if(which).alias(f"{name}_readings") for name, which in groups.items()],
        *[F.avg(F.when(which, F.col("value"))).alias(f"{name}_mean") for name, which in groups.items()],
    ).withColumn("difference", F.col("supplement_mean") - F.col("placebo_mean"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def health_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_health(read_table(spark, tables_dir, "user_health_data"))


def supplement_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_supplements(read_table(spark, tables_dir, "supplement_usage"), read_table(spark, tables_dir, "experiments"))


def age_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_groups(read_table(spark, tables_dir, "user_profiles"))


def health_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_daily(
        health_clean_job(spark, tables_dir),
        supplement_clean_job(spark, tables_dir),
        read_table(spark, tables_dir, "user_profiles"),
    )


def experiment_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a supplement changed its users' readings, by experiment: what the daily table is merged for."""
    return experiment_effects(health_merge_job(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_SLEEP_SQL = """CASE WHEN sleep_hours IS NULL OR lower(trim(regexp_replace(sleep_hours, '[hH]$', ''))) = 'nan' THEN NULL
     ELSE CAST(regexp_replace(sleep_hours, '[hH]$', '') AS DOUBLE) END"""

HEALTH_CLEAN_SQL = f"""
SELECT user_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, average_heart_rate, average_glucose,
       {_SLEEP_SQL} AS sleep_hours, activity_level
FROM user_health_data
"""

SUPPLEMENT_CLEAN_SQL = """
SELECT u.user_id, CAST(strptime(u.date, '%Y-%m-%d') AS DATE) AS date, u.supplement_name,
       CASE WHEN lower(regexp_replace(u.dosage_unit, '^\\s+|\\s+$', '', 'g')) = 'mg' THEN u.dosage / 1000 ELSE u.dosage END AS dosage_grams,
       CASE WHEN u.is_placebo = 'True' THEN true WHEN u.is_placebo = 'False' THEN false END AS is_placebo,
       e.name AS experiment_name
FROM supplement_usage u LEFT JOIN experiments e ON u.experiment_id = e.experiment_id
"""


def _age_group_sql(age: str) -> str:
    return (
        f"CASE WHEN {age} IS NULL THEN 'Unknown' WHEN {age} < 18 THEN 'Under 18' "
        f"WHEN {age} <= 25 THEN '18-25' WHEN {age} <= 35 THEN '26-35' WHEN {age} <= 45 THEN '36-45' "
        f"WHEN {age} <= 55 THEN '46-55' WHEN {age} <= 65 THEN '56-65' ELSE 'Over 65' END"
    )


AGE_GROUPS_SQL = f"SELECT user_id, age, {_age_group_sql('age')} AS user_age_group FROM user_profiles"

HEALTH_MERGE_SQL = f"""
WITH h AS ({HEALTH_CLEAN_SQL}), s AS ({SUPPLEMENT_CLEAN_SQL}),
d AS (
  SELECT coalesce(h.user_id, s.user_id) AS user_id, coalesce(h.date, s.date) AS date,
         s.experiment_name, coalesce(s.supplement_name, 'No intake') AS supplement_name,
         s.dosage_grams, s.is_placebo, h.average_heart_rate, h.average_glucose, h.sleep_hours, h.activity_level
  FROM h FULL OUTER JOIN s ON h.user_id = s.user_id AND h.date = s.date)
SELECT d.user_id, d.date, p.email, {_age_group_sql('p.age')} AS user_age_group,
       d.experiment_name, d.supplement_name, d.dosage_grams, d.is_placebo,
       d.average_heart_rate, d.average_glucose, d.sleep_hours, d.activity_level
FROM d LEFT JOIN user_profiles p ON d.user_id = p.user_id
WHERE d.user_id IS NOT NULL AND d.date IS NOT NULL AND p.email IS NOT NULL
"""

EXPERIMENT_EFFECTS_SQL = f"""
WITH m AS ({HEALTH_MERGE_SQL}),
r AS (
  SELECT DISTINCT experiment_name, is_placebo, user_id, date, metric, value FROM (
    {" UNION ALL ".join(f"SELECT *, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM m" for m in METRICS)}) u
  WHERE experiment_name IS NOT NULL AND is_placebo IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
SELECT *, supplement_mean - placebo_mean AS difference
FROM (
  SELECT experiment_name, metric, count(*) FILTER (WHERE NOT is_placebo) AS supplement_readings,
         count(*) FILTER (WHERE is_placebo) AS placebo_readings, avg(value) FILTER (WHERE NOT is_placebo) AS supplement_mean,
         avg(value) FILTER (WHERE is_placebo) AS placebo_mean
  FROM r GROUP BY experiment_name, metric) g
"""
