"""Validation and monitoring reports. Each returns a small DataFrame computed by
one distributed aggregate over the checked table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cleaning import INGEST_TS, SOURCE_TABLE


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_completeness(df: DataFrame) -> DataFrame:
    """``total_rows`` and how many rows carry ``_ingest_ts`` and ``_source_table``."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count(INGEST_TS).cast("bigint").alias("ingest_ts_count"),
        F.count(SOURCE_TABLE).cast("bigint").alias("source_table_count"),
    )


def grain_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys (a NULL key is one value) and keys held by several rows.

    Keys are counted map-side first, so even a key holding a third of the rows
    becomes one partial count per task.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
    ).select(
        F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
        "distinct_keys",
        "duplicate_keys",
    )


def compare_tables(stored: DataFrame, expected: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """One row on how ``stored`` differs from ``expected``, matched by ``keys``, NULL matching NULL.

    ``missing_rows`` are expected keys that are not stored, ``extra_rows``
    stored keys that are not expected, ``changed_rows`` keys of both where any
    other column or the number of rows differs. ``amount_difference`` is the
    stored sum of ``amount`` less the expected one; an empty sum is 0. Each
    side is reduced to one row per key first, whose shuffle the join uses.
    """
    others = [c for c in expected.columns if c not in keys]

    def per_key(df: DataFrame, side: str) -> DataFrame:
        row = F.struct(*others)
        named = [F.col(k).alias(f"{side}_{k}") for k in keys]
        state = F.struct(F.count(F.lit(1)).alias("n"), F.min(row).alias("low"), F.max(row).alias("high"))
        return df.groupBy(*named).agg(state.alias(side), F.sum(amount).alias(f"{side}_amount"))

    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"stored_{k}").eqNullSafe(F.col(f"expected_{k}"))
    both = per_key(stored, "stored").join(per_key(expected, "expected"), same_key, "full")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return both.agg(
        total("stored.n").cast("bigint").alias("stored_rows"),
        total("expected.n").cast("bigint").alias("expected_rows"),
        F.count_if(F.col("stored").isNull()).alias("missing_rows"),
        F.count_if(F.col("expected").isNull()).alias("extra_rows"),
        F.count_if(F.col("stored") != F.col("expected")).alias("changed_rows"),
        (total("stored_amount") - total("expected_amount")).alias("amount_difference"),
    ).withColumn("matches", F.col("missing_rows") + F.col("extra_rows") + F.col("changed_rows") == 0)


def reference_check(child: DataFrame, child_keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """One row on the references of ``child`` to ``parent``: all rows, those without a key, and those without a parent.

    Rows are counted per key before the join, so a key that a third of them
    hold is one row there; repeated parent rows change nothing.
    """
    named = [F.col(k).alias(f"k{i}") for i, k in enumerate(child_keys)]
    counted = child.groupBy(*named).agg(F.count(F.lit(1)).alias("n"))
    complete = F.lit(True)
    for i in range(len(child_keys)):
        complete = complete & F.col(f"k{i}").isNotNull()
    parents = parent.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(parent_keys)]).distinct().withColumn("known", F.lit(True))
    orphan = complete & F.col("known").isNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return counted.join(parents, [f"k{i}" for i in range(len(child_keys))], "left").agg(
        rows(F.lit(True)).alias("total_rows"), rows(~complete).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
    )


def schema_contract(spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per expected column: expected and actual SQL type names and whether they match.

    Only the schema is read, never the rows; names compare exactly.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(name, typ, actual.get(name), actual.get(name) == typ) for name, typ in expected]
    schema = "column_name string, expected_type string, actual_type string, matches boolean"
    return spark.createDataFrame(rows, schema)


def ingest_history(df: DataFrame) -> DataFrame:
    """Rows per ``(_source_table, _ingest_ts)`` load, newest load first."""
    return (
        df.groupBy(SOURCE_TABLE, INGEST_TS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy(F.col(INGEST_TS).desc_nulls_last(), F.col(SOURCE_TABLE).asc_nulls_first())
    )


def freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Latest ``_ingest_ts`` per named table; NULL for an empty one."""
    return _union(
        [
            df.agg(F.max(INGEST_TS).alias("latest_ingestion")).select(
                F.lit(name).alias("table_name"), "latest_ingestion"
            )
            for name, df in tables.items()
        ]
    )


def volume_check(tables: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Each named table's row count against its expected size."""
    parts = []
    for name, exp in expected.items():
        parts.append(
            tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("actual_rows")).select(
                F.lit(name).alias("table_name"),
                "actual_rows",
                F.lit(exp).cast("bigint").alias("expected_rows"),
            )
        )
    return _union(parts).select(
        "table_name",
        "actual_rows",
        "expected_rows",
        (F.col("actual_rows") - F.col("expected_rows")).alias("difference"),
        (F.col("actual_rows") == F.col("expected_rows")).alias("matches"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, present and missing counts, any-missing flag.

    One aggregate counts the NULLs of every column; the one-row result is then
    unpivoted. Empty strings and sentinel text count as present.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    stacked = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        "_rows", f"stack({len(fields)}, {stacked}) AS (position, column_name, data_type, null_count)"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        (F.col("_rows") - F.col("null_count")).cast("bigint").alias("non_null_count"),
        F.col("null_count").cast("bigint"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def read_back_counts(spark: SparkSession, outputs: Mapping[str, tuple[str, str]], **options) -> DataFrame:
    """Row count of each written output, read back from storage.

    ``outputs`` maps a name to ``(format, path)``. A missing output raises
    ``FileNotFoundError`` instead of returning rows.
    """
    from tidewater.sources.files import exists

    parts = []
    for name, (fmt, path) in outputs.items():
        if not exists(spark, path):
            raise FileNotFoundError(f"output {name!r} is missing at {path}")
        df = spark.read.format(fmt).options(**options).load(path)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("output_name"), "row_count"
            )
        )
    return _union(parts)



def table_inventory(
    spark: SparkSession, expected: Mapping[str, Sequence[str]], patterns: Mapping[str, str], root: str = ""
) -> DataFrame:
    """Per catalog schema: its tables, how many follow the naming pattern, and
    which expected tables are missing.

    ``expected`` maps each schema to the table names it must hold and
    ``patterns`` each schema to a regular expression its table names must
    match. Only tables stored under ``root`` count, if one is given, so what other loads left in
    the same schemas can neither add to the numbers nor hide a missing table.
    Temporary views are not tables and are left out. Only catalog metadata is
    read, never table rows.
    """
    stored_here = F.col("information").contains(f"{urlparse(root).path.rstrip('/')}/")
    listed = _union(
        [
            spark.sql(f"SHOW TABLE EXTENDED IN {schema} LIKE '*'").where(~F.col("isTemporary") & stored_here).select(
                F.lit(schema).alias("layer"), F.col("tableName").alias("table_name")
            )
            for schema in expected
        ]
    )
    pattern = F.lit(None).cast("string")
    for schema, regex in patterns.items():
        pattern = F.when(F.col("layer") == schema, F.lit(regex)).otherwise(pattern)
    found = listed.groupBy("layer").agg(
        F.count(F.lit(1)).cast("bigint").alias("table_count"),
        F.count_if(F.regexp_like("table_name", pattern)).cast("bigint").alias("named_ok"),
    )
    wanted = spark.createDataFrame(
        [(schema, name) for schema, names in expected.items() for name in names], "layer string, table_name string"
    )
    missing = wanted.join(listed, ["layer", "table_name"], "left_anti").groupBy("layer").agg(
        F.sort_array(F.collect_list("table_name")).alias("missing_tables")
    )
    layers = spark.createDataFrame([(schema,) for schema in expected], "layer string")
    return (
        layers.join(found, "layer", "left")
        .join(missing, "layer", "left")
        .select(
            "layer",
            F.coalesce("table_count", F.lit(0).cast("bigint")).alias("table_count"),
            F.coalesce("named_ok", F.lit(0).cast("bigint")).alias("named_ok"),
            F.coalesce("missing_tables", F.array().cast("array<string>")).alias("missing_tables"),
        )
        .withColumn(
            "passed",
            (F.size("missing_tables") == 0) & (F.col("named_ok") == F.col("table_count")),
        )
        .orderBy("layer")
    )
