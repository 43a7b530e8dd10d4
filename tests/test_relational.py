import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.relational import global_rank, number_within, top_ranked, with_positions


def _brute_rank(values, descending=True):
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(len(present) + 1 if descending else 1)
        elif descending:
            out.append(1 + sum(1 for w in present if w > v))
        else:
            out.append(1 + sum(1 for w in values if w is None) + sum(1 for w in present if w < v))
    return out


def test_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 5)], "id int, v int")
    got = dict(global_rank(df, "v", "r").select("id", "r").collect())
    assert got == {1: 1, 2: 1, 3: 3}


def test_rank_over_several_ranges_equals_brute_force(spark):
    rng = random.Random(7)
    # A hot value held by a third of the rows, many ties, and a few NULLs.
    values = [50] * 300 + [rng.randint(0, 200) for _ in range(600)] + [None] * 5
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    for descending in (True, False):
        got = dict(
            global_rank(df, "v", "r", descending=descending, values_per_range=17).select("id", "r").collect()
        )
        want = dict(enumerate(_brute_rank(values, descending)))
        assert got == want


def test_positions_number_the_first_rows(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 9.0), ("c", 5.0), ("d", 1.0)], "k string, v double")
    rows = with_positions(df, 3, F.col("v").desc(), F.col("k")).collect()
    assert [(r.position, r.k) for r in rows] == [(1, "b"), (2, "c"), (3, "a")]


def _window_numbers(df, group_col, *order):
    w = Window.partitionBy(group_col).orderBy(*order)
    return {(r[0], r[1]): r[2] for r in df.select(group_col, "k", F.row_number().over(w) - 1).collect()}


def test_numbering_within_groups_equals_the_window(spark):
    rng = random.Random(11)
    # One group holds a third of the rows; a NULL group and one-row groups too.
    rows = [("hot", i) for i in range(400)]
    rows += [(f"g{rng.randint(0, 30)}", 1000 + i) for i in range(700)]
    rows += [(None, 5000 + i) for i in range(20)] + [("solo", 9000)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    for order in ((F.col("k").asc(),), (F.col("k").desc(),)):
        got = number_within(df, "g", *order, number_col="n")
        assert got.columns == ["g", "k", "n"]
        numbers = {(r.g, r.k): r.n for r in got.collect()}
        assert numbers == _window_numbers(df, "g", *order)


def test_numbering_of_a_group_split_over_many_tasks(spark):
    df = spark.range(5000).select(F.lit("one").alias("g"), F.col("id").alias("k"))
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert df.orderBy("g", "k").rdd.getNumPartitions() > 1
        got = number_within(df, "g", F.col("k").desc(), number_col="n")
        assert {(r.k, r.n) for r in got.collect()} == {(k, 4999 - k) for k in range(5000)}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def test_top_ranks_equal_those_of_all_rows(spark):
    rng = random.Random(3)
    for values in ([rng.randint(0, 9) for _ in range(60)], [5] * 30 + [7, None], [None, 1, None], [None] * 3, []):
        df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
        for k in (1, 3, 40):
            expected = {(i, r) for i, r in enumerate(_brute_rank(values)) if r <= k}
            assert set(map(tuple, top_ranked(df, "v", k, "r").select("id", "r").collect())) == expected
