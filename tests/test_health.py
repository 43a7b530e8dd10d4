import datetime as dt
import os

import pytest

from tidewater.plans import health as H
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (H.health_clean_job, H.HEALTH_CLEAN_SQL),
        (H.supplement_clean_job, H.SUPPLEMENT_CLEAN_SQL),
        (H.age_groups_job, H.AGE_GROUPS_SQL),
        (H.health_merge_job, H.HEALTH_MERGE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_health_jobs_match_reference_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_age_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in [None, 17.9, 18.0, 25.0, 25.5, 65.0, 65.5]], "age double")
    got = [r[0] for r in df.select(H.age_group("age")).collect()]
    assert got == ["Unknown", "Under 18", "18-25", "18-25", "26-35", "56-65", "Over 65"]


def test_doses_units_and_placebo_flags(spark):
    # Made-up intakes covering unit spellings and flag texts.
    usage = spark.createDataFrame(
        [("u", "2025-01-02", "Iron", 500.0, " MG ", "True", "e1"), ("u", "2025-01-02", "Zinc", 2.0, "g", "yes", None),
         ("u", "2025-01-03", None, 10.0, "mcg", "False", "zz"), ("u", "2025-01-03", "C", 1.0, None, None, "e1")],
        "user_id string, date string, supplement_name string, dosage double, dosage_unit string, is_placebo string, experiment_id string",
    )
    experiments = spark.createDataFrame([("e1", "Sleep", "x")], "experiment_id string, name string, description string")
    got = sorted((r.dosage_grams, r.is_placebo, r.experiment_name) for r in H.clean_supplements(usage, experiments).collect())
    assert got == [(0.5, True, "Sleep"), (1.0, None, "Sleep"), (2.0, None, None), (10.0, False, None)]


def test_merge_multiplies_copies_and_keeps_days_from_either_side(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    health = spark.createDataFrame([("u", d1, 60.0, 5.0, 7.0, 3)] * 2 + [(None, d1, 1.0, 1.0, 1.0, 1)],
                                   "user_id string, date date, average_heart_rate double, average_glucose double, sleep_hours double, activity_level int")
    supp = spark.createDataFrame([("u", d1, "A", 1.0, True, "E")] * 2 + [("u", d2, None, None, None, None)],
                                 "user_id string, date date, supplement_name string, dosage_grams double, is_placebo boolean, experiment_name string")
    profiles = spark.createDataFrame([("u", "u@example.test", 30.0)], "user_id string, email string, age double")
    rows = H.merge_daily(health, supp, profiles).collect()
    assert len(rows) == 5
    assert sorted(r.supplement_name for r in rows) == ["A"] * 4 + ["No intake"]
    assert all(r.user_age_group == "26-35" for r in rows)


def test_supplement_days_against_placebo_days(spark, sf01):
    day = dt.date(2025, 1, 1)
    rows = [
        ("E", False, "u", day, 70.0, None), ("E", False, "u", day, 70.0, None),  # a second intake on the day
        ("E", False, "u", day, 80.0, None),  # another reading on the day
        ("E", True, "u", day, 70.0, float("nan")), ("E", None, "v", day, 1.0, 1.0), (None, True, "v", day, 1.0, 1.0), ("F", True, "v", day, None, 6.0),
    ]
    merged = spark.createDataFrame(rows, "experiment_name string, is_placebo boolean, user_id string, date date, average_heart_rate double, sleep_hours double")
    merged = merged.selectExpr("*", "double(null) average_glucose", "int(null) activity_level")
    assert sorted(map(tuple, H.experiment_effects(merged).collect())) == [
        ("E", "average_heart_rate", 2, 1, 75.0, 70.0, 5.0), ("F", "sleep_hours", 0, 1, None, 6.0, None)]
    assert_same_rows(H.experiment_effects_job(spark, sf01), sf01, H.EXPERIMENT_EFFECTS_SQL)
