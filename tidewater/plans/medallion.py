"""Medallion refresh: bronze (audited raw appends), silver (trimmed, rule-gated or
upserted) and gold (the revenue marts), each layer reading only the one before.

Every table lives under a :class:`Layout` root and is registered in schemas
``bronze``, ``silver`` and ``gold``. Streams use ``availableNow`` triggers with
checkpoints, so rerunning a layer without new source rows adds nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import line_revenue
from tidewater.operators import quality as Q
from tidewater.operators.cleaning import INGEST_TS, SOURCE_TABLE, trim_columns
from tidewater.operators.validation import compare_tables, grain_check, table_inventory
from tidewater.plans import gold
from tidewater.sources.files import exists
from tidewater.sources.tables import ensure_schema, publish_table, read_table, register_table, stream_path, stream_table, table_path
from tidewater.sources.versions import Versions
from tidewater.streaming.batches import start_batches
from tidewater.streaming.clean import RuleGate, clean_rows
from tidewater.streaming.events import RunReports, append_events, progress_events, recent_events
from tidewater.streaming.ingest import ingest_to_bronze
from tidewater.streaming.upsert import Snapshot, latest_per_key
from tidewater.workspace import run_dir


@dataclasses.dataclass(frozen=True)
class SilverSpec:
    """How one table is cleaned: text columns to trim, then rules or an upsert key."""

    trimmed: tuple[str, ...]
    rules: Mapping[str, str] = dataclasses.field(default_factory=dict)
    upsert_keys: tuple[str, ...] = ()


# Clean-layer configuration: trimmed columns, and quality rules or upsert keys.
SILVER: dict[str, SilverSpec] = {
    "customer": SilverSpec(("c_name", "c_address", "c_phone", "c_mktsegment", "c_comment"), upsert_keys=("c_custkey",)),
    "orders": SilverSpec(("o_orderstatus", "o_orderpriority", "o_clerk", "o_comment"), upsert_keys=("o_orderkey",)),
    "lineitem": SilverSpec(("l_returnflag", "l_linestatus", "l_shipinstruct", "l_shipmode", "l_comment"), Q.LINEITEM_RULES),
    "part": SilverSpec(("p_name", "p_mfgr", "p_brand", "p_type", "p_container", "p_comment"), Q.PART_RULES),
    "supplier": SilverSpec(("s_name", "s_address", "s_phone", "s_comment"), Q.SUPPLIER_RULES),
    "partsupp": SilverSpec(("ps_comment",), Q.PARTSUPP_RULES),
    "nation": SilverSpec(("n_name", "n_comment"), Q.NATION_RULES),
    "region": SilverSpec(("r_name", "r_comment"), Q.REGION_RULES),
}

TABLE_ORDER = ("customer", "orders", "lineitem", "part", "supplier", "partsupp", "nation", "region")
SOURCE_CATALOG = "tpch"


@dataclasses.dataclass(frozen=True)
class Layout:
    """Paths of every table, checkpoint and metrics log under one root."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}_raw"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}_clean"

    def gold(self, mart: str) -> str:
        return f"{self.root}/gold/{mart}"

    def checkpoint(self, layer: str, table: str) -> str:
        return f"{self.root}/_checkpoints/{layer}/{table}"

    def rejected(self, table: str) -> str:
        return f"{self.root}/quality/{table}_rejected"

    def rule_results(self) -> str:
        return f"{self.root}/quality/rule_results"

    def rule_metrics(self) -> str:
        return f"{self.root}/_metrics/silver_rules"

    def events(self) -> str:
        return f"{self.root}/_events"

    def schema_location(self, layer: str) -> str:
        return f"{self.root}/{layer}.db"


def create_schemas(spark: SparkSession, layout: Layout) -> None:
    ensure_schema(spark, "bronze", layout.schema_location("bronze"), "Raw rows as loaded, with audit columns")
    ensure_schema(spark, "silver", layout.schema_location("silver"), "Trimmed, rule-checked and upserted tables")
    ensure_schema(spark, "gold", layout.schema_location("gold"), "Business marts")
    ensure_schema(spark, "quality", layout.schema_location("quality"), "Rejected rows and rule results of the clean layer")


# ---------------------------------------------------------------------------
# Layers
# ---------------------------------------------------------------------------

def append_to_bronze(
    spark: SparkSession,
    layout: Layout,
    sources_dir: str,
    tables: Sequence[str],
    ingest_ts: _dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, int]:
    """Append the unread rows of each source table to ``bronze.<t>_raw``, all tables side by side; returns how many."""
    ingest_ts = ingest_ts or _dt.datetime.now(_dt.timezone.utc)
    events, new_rows = [], {}
    with RunReports(spark) as reports:
        queries = {
            t: ingest_to_bronze(
                stream_table(spark, sources_dir, t, max_files_per_trigger),
                f"{SOURCE_CATALOG}.{t}", layout.bronze(t), layout.checkpoint("bronze", t), ingest_ts,
            )
            for t in tables
        }
        for t, query in queries.items():
            batches = reports.of(query)
            events += progress_events(batches, "bronze", f"{t}_raw")
            new_rows[t] = sum(int(b.numInputRows or 0) for b in batches)
    append_events(spark, layout.events(), events)
    for t in tables:
        register_table(spark, f"bronze.{t}_raw", layout.bronze(t), f"Raw {t} rows, appended per load")
    return new_rows


def refresh_bronze(
    spark: SparkSession,
    layout: Layout,
    sources_dir: str,
    tables: Sequence[str],
    ingest_ts: _dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """``append_to_bronze``, returning the stored tables."""
    append_to_bronze(spark, layout, sources_dir, tables, ingest_ts, max_files_per_trigger)
    return {t: spark.table(f"bronze.{t}_raw") for t in tables}


def _silver_snapshot(spark: SparkSession, layout: Layout, table: str) -> Snapshot:
    return Snapshot(spark, layout.silver(table), SILVER[table].upsert_keys, INGEST_TS)


def _merge_trimmed(snapshot: Snapshot, trimmed: Sequence[str]):
    return lambda batch, batch_id: snapshot.merge_batch(trim_columns(batch, trimmed), batch_id)


def refresh_silver(
    spark: SparkSession, layout: Layout, raw_paths: Mapping[str, str], max_files_per_trigger: int | None = None
) -> dict[str, int]:
    """Clean the unread bronze rows of all tables side by side; returns how many rows were read of each.

    Rejected rows and the rule results of every load are written with each
    batch, so they stay right wherever a run stops. ``quality.<t>_rejected``
    and ``quality.rule_results`` show them.
    """
    tables, events, new_rows = [t for t in TABLE_ORDER if t in raw_paths], [], {}
    ruled = [t for t in tables if SILVER[t].rules]
    with RunReports(spark) as reports:
        queries, read = {}, {}
        for t in tables:
            spec = SILVER[t]
            if spec.upsert_keys:
                process = _merge_trimmed(_silver_snapshot(spark, layout, t), spec.trimmed)
            else:
                process = RuleGate(t, spec.trimmed, spec.rules, layout.silver(t), layout.rejected(t), layout.rule_metrics()).check_batch
            queries[t], read[t] = start_batches(
                stream_path(spark, raw_paths[t], max_files_per_trigger), process, layout.checkpoint("silver", t)
            )
        for t, query in queries.items():
            events += progress_events(reports.of(query), "silver", f"{t}_clean", read[t])
            new_rows[t] = sum(read[t].values())
    append_events(spark, layout.events(), events)
    for t in tables:
        if t in ruled:
            register_table(spark, f"silver.{t}_clean", layout.silver(t), f"{t} rows passing every rule", nested=True)
            register_table(spark, f"quality.{t}_rejected", layout.rejected(t), f"{t} rows failing a rule, with the names of the rules", nested=True)
        else:
            snapshot = _silver_snapshot(spark, layout, t)
            register_table(spark, f"silver.{t}_clean", snapshot.version_path(snapshot.latest_version()), f"Current {t} rows, one per key")
            snapshot.drop_superseded()
    if ruled:
        publish_rule_results(spark, layout)
    return new_rows


def publish_rule_results(spark: SparkSession, layout: Layout) -> DataFrame:
    """``quality.rule_results``: rows that each rule tested, passed and failed in every load, however it was split into batches."""
    counts = spark.read.parquet(layout.rule_metrics()).groupBy("table_name", "rule_name", "load_ts")
    results = counts.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tested", "passed", "failed")])
    comment = "Rows that each quality rule tested, passed and failed, per load of a table"
    table = publish_table(spark, results.coalesce(1), "quality.rule_results", layout.rule_results(), comment)
    Versions(spark, layout.rule_results()).drop_superseded()
    return table


# Key, revenue column and comment of every mart.
MART_KEYS = {
    "monthly_revenue_by_region": (("region", "month"), "revenue", gold.MONTHLY_REVENUE_COMMENT),
    "customer_lifetime_value": (("customer_key",), "total_revenue", gold.LIFETIME_VALUE_COMMENT),
    "top_products": (("product_key",), "total_revenue", gold.TOP_PRODUCTS_COMMENT),
}
MARTS = tuple(MART_KEYS)


def clean_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The clean tables that the marts are made from."""
    return {t: spark.table(f"silver.{t}_clean") for t in ("lineitem", "orders", "customer", "nation", "region", "part")}


# How each mart is made from the clean tables.
MART_PLANS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "monthly_revenue_by_region": lambda s: gold.monthly_revenue_by_region(s["lineitem"], s["orders"], s["customer"], s["nation"], s["region"]),
    "customer_lifetime_value": lambda s: gold.customer_lifetime_value(s["lineitem"], s["orders"], s["customer"]),
    "top_products": lambda s: gold.top_products(s["lineitem"], s["part"]),
}


def compute_marts(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts from clean tables, by name."""
    return {name: plan(clean) for name, plan in MART_PLANS.items()}


def refresh_gold(spark: SparkSession, layout: Layout, clean: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Recompute the three marts from the clean tables, side by side, and publish them together.

    Every mart is written in full before the first table is switched to its
    new version. A refresh that fails on the way publishes nothing, and the
    next one writes over what it has left.
    """
    clean = clean or clean_tables(spark)

    def write(name: str) -> str:
        return Versions(spark, layout.gold(name)).write(MART_PLANS[name](clean))

    with ThreadPoolExecutor(len(MARTS)) as pool:
        written = dict(zip(MARTS, pool.map(inheritable_thread_target(spark)(write), MARTS)))
    tables = {name: register_table(spark, f"gold.{name}", path, MART_KEYS[name][2]) for name, path in written.items()}
    for name in written:
        Versions(spark, layout.gold(name)).drop_superseded()
    return tables


def audit_marts(spark: SparkSession) -> DataFrame:
    """Each mart as it is stored, against the same mart computed from the clean tables now.

    ``matches`` is false for a mart that is stale or damaged; the other columns
    (see ``compare_tables``) tell by how much.
    """
    audits = []
    for name, expected in compute_marts(clean_tables(spark)).items():
        keys, revenue, _ = MART_KEYS[name]
        found = compare_tables(spark.table(f"gold.{name}"), expected, keys, revenue)
        audits.append(found.select(
            F.lit(name).alias("mart_name"), "stored_rows", "expected_rows", "missing_rows", "extra_rows", "changed_rows",
            F.col("amount_difference").cast("decimal(38,4)").alias("revenue_difference"), "matches",
        ))
    return audits[0].unionByName(audits[1]).unionByName(audits[2])


def validation_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every check that approves a refresh, over the layers as they are stored: ``expected``, ``actual``, ``passed``.

    Bronze tables keep the rows and columns of their sources and are fully
    stamped; silver tables keep all bronze rows; upserted tables and marts have
    one row per key; each mart has the revenue of the clean lines. A failed
    check is reported and stops nothing. Only the counts reach the driver.
    """
    sources = [t for t in TABLE_ORDER if _has_table(spark, sources_dir, t)]
    measures, columns = [], {}

    def measure(df: DataFrame, *name: str, **values: Column) -> None:
        """Add one-row aggregates of ``df``, to be computed with all others."""
        counts = df.agg(*[v.cast("decimal(38,4)").alias(k) for k, v in values.items()])
        stacked = ", ".join(f"'{k}', {k}" for k in values)
        measures.append(counts.selectExpr(f"'{'.'.join(name)}' AS of", f"stack({len(values)}, {stacked}) AS (what, value)"))

    rows = F.count(F.lit(1))
    for t in sources:
        source, raw = read_table(spark, sources_dir, t), spark.table(f"bronze.{t}_raw")
        columns[t] = len(source.columns), len(set(source.dtypes) & set(raw.dtypes))
        measure(source, "source", t, rows=rows)
        measure(raw, "bronze", t, rows=rows, stamped=F.count_if(F.col(INGEST_TS).isNotNull() & F.col(SOURCE_TABLE).isNotNull()))
        measure(spark.table(f"silver.{t}_clean"), "silver", t, rows=rows)
    grain = {("silver", f"{t}_clean"): SILVER[t].upsert_keys for t in sources if SILVER[t].upsert_keys}
    grain |= {("gold", m): keys for m, (keys, *_) in MART_KEYS.items()}
    for (layer, table), keys in grain.items():
        measure(grain_check(spark.table(f"{layer}.{table}"), keys), "grain", table, rows=F.max("total_rows"), keys=F.max("distinct_keys"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    measure(spark.table("silver.lineitem_clean"), "revenue", "lines", sum=total(line_revenue()))
    for m, (_, revenue, _) in MART_KEYS.items():
        measure(spark.table(f"gold.{m}"), "revenue", m, sum=total(revenue))
    found = {(r.of, r.what): r.value for r in reduce(DataFrame.unionByName, measures).collect()}

    checks = []
    for t in sources:
        raw = found[f"bronze.{t}", "rows"]
        checks += [
            ("bronze", f"{t}_raw", "rows", found[f"source.{t}", "rows"], raw),
            ("bronze", f"{t}_raw", "columns", *map(Decimal, columns[t])),
            ("bronze", f"{t}_raw", "audit", raw, found[f"bronze.{t}", "stamped"]),
            ("silver", f"{t}_clean", "rows", raw, found[f"silver.{t}", "rows"]),
        ]
    checks += [(layer, table, "grain", found[f"grain.{table}", "rows"], found[f"grain.{table}", "keys"]) for layer, table in grain]
    checks += [("gold", m, "revenue", found["revenue.lines", "sum"], found[f"revenue.{m}", "sum"]) for m in MARTS]
    schema = "layer string, table_name string, check_name string, expected decimal(38,4), actual decimal(38,4)"
    return spark.createDataFrame(checks, schema).withColumn("passed", F.col("expected") == F.col("actual"))


def table_counts(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """``(layer, table_name, row_count)`` for catalog tables ``<layer>.<table_name>``, in one job."""
    parts = [
        spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_layers(
    spark: SparkSession, sources_dir: str, layout: Layout, ingest_ts: _dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bronze, then silver, then gold, each going on where the last refresh of ``layout`` stopped.

    One row per written table: ``layer``, ``table_name``, the ``new_rows``
    that this refresh read (NULL for marts, which are recomputed) and the
    ``row_count`` after it.
    """
    create_schemas(spark, layout)
    sources = [t for t in TABLE_ORDER if _has_table(spark, sources_dir, t)]
    appended = append_to_bronze(spark, layout, sources_dir, sources, ingest_ts, max_files_per_trigger)
    read = refresh_silver(spark, layout, {t: layout.bronze(t) for t in sources}, max_files_per_trigger)
    refresh_gold(spark, layout)
    new_rows = {("bronze", f"{t}_raw"): n for t, n in appended.items()} | {("silver", f"{t}_clean"): n for t, n in read.items()}
    new_rows |= {("gold", m): None for m in MARTS}
    new = spark.createDataFrame([(*table, n) for table, n in new_rows.items()], "layer string, table_name string, new_rows bigint")
    return new.join(table_counts(spark, list(new_rows)), ["layer", "table_name"]).select("layer", "table_name", "new_rows", "row_count")


def medallion_refresh(
    spark: SparkSession, sources_dir: str, layout: Layout, ingest_ts: _dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``refresh_layers``, returning only the row count of every written table."""
    return refresh_layers(spark, sources_dir, layout, ingest_ts, max_files_per_trigger).drop("new_rows")


def _has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    return exists(spark, table_path(base_dir, name))


# ---------------------------------------------------------------------------
# Batch forms of the clean layer (same transformations as the streams)
# ---------------------------------------------------------------------------

def clean_table(df: DataFrame, table: str) -> DataFrame:
    """The clean-layer result for a whole bronze table, computed as one batch."""
    spec = SILVER[table]
    trimmed = trim_columns(df, spec.trimmed)
    if spec.upsert_keys:
        return latest_per_key(trimmed, spec.upsert_keys, INGEST_TS)
    return clean_rows(df, spec.trimmed, spec.rules)


def quality_rule_report(lineitem_raw: DataFrame, partsupp_raw: DataFrame) -> DataFrame:
    """Tested, passed and failed rows per rule of the line and offer tables, after trimming."""
    return Q.rule_report(trim_columns(lineitem_raw, SILVER["lineitem"].trimmed), Q.LINEITEM_RULES, "lineitem").unionByName(
        Q.rule_report(trim_columns(partsupp_raw, SILVER["partsupp"].trimmed), Q.PARTSUPP_RULES, "partsupp")
    )


def layer_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per table: bronze and silver row counts, their difference and the pass rate.

    ``pass_rate_pct`` is ``silver * 100 / bronze`` rounded half up to 2 places,
    NULL for an empty bronze table.
    """
    parts = []
    for name, bronze, silver in pairs:
        b = bronze.agg(F.count(F.lit(1)).alias("bronze_count")).withColumn("table_name", F.lit(name))
        s = silver.agg(F.count(F.lit(1)).alias("silver_count")).withColumn("table_name", F.lit(name))
        parts.append(b.join(s, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.try_divide(F.col("silver_count").cast("decimal(20,0)") * 100, F.col("bronze_count").cast("decimal(20,0)"))
    return out.select(
        "table_name",
        F.col("bronze_count").cast("bigint"),
        F.col("silver_count").cast("bigint"),
        (F.col("bronze_count") - F.col("silver_count")).cast("bigint").alias("difference"),
        F.round(rate, 2).cast("decimal(38,2)").alias("pass_rate_pct"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _layout(spark: SparkSession, job: str) -> Layout:
    layout = Layout(run_dir(spark, job))
    create_schemas(spark, layout)
    return layout


def bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the line table into ``bronze.lineitem_raw`` and return the stored rows."""
    return refresh_bronze(spark, _layout(spark, "bronze_ingest"), tables_dir, ["lineitem"])["lineitem"]


def _silver_from_raw(spark: SparkSession, tables_dir: str, table: str, job: str) -> DataFrame:
    layout = _layout(spark, job)
    refresh_silver(spark, layout, {table: table_path(tables_dir, f"{table}_raw")})
    return spark.table(f"silver.{table}_clean")


def silver_lineitem_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_from_raw(spark, tables_dir, "lineitem", "silver_lineitem_clean")


def silver_partsupp_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_from_raw(spark, tables_dir, "partsupp", "silver_partsupp_clean")


def customer_scd1_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_from_raw(spark, tables_dir, "customer", "customer_scd1_upsert")


def quality_rule_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_rule_report(read_table(spark, tables_dir, "lineitem_raw"), read_table(spark, tables_dir, "partsupp_raw"))


def silver_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean layer over the three raw tables plus the shared tables loaded as bronze rows."""
    layout = _layout(spark, "silver_refresh")
    shared = [t for t in ("orders", "part", "supplier", "nation", "region") if _has_table(spark, tables_dir, t)]
    refresh_bronze(spark, layout, tables_dir, shared)
    raw = {t: layout.bronze(t) for t in shared}
    raw.update({t: table_path(tables_dir, f"{t}_raw") for t in ("customer", "lineitem", "partsupp")})
    refresh_silver(spark, layout, raw)
    counts = table_counts(spark, [("silver", f"{t}_clean") for t in TABLE_ORDER if t in raw])
    return counts.select(F.regexp_replace("table_name", "_clean$", "").alias("table_name"), "row_count")


def medallion_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the layers stored under ``root`` and go on where they stopped; without it, start new ones."""
    return medallion_refresh(spark, tables_dir, Layout(root or run_dir(spark, "medallion")))


def _refreshed(spark: SparkSession, tables_dir: str, root: str | None, job: str) -> Layout:
    """The layers stored under ``root``; without it, those of a new refresh."""
    layout = Layout(root or run_dir(spark, job))
    if root is None:
        medallion_refresh(spark, tables_dir, layout)
    return layout


def validation_report_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate the layers that a refresh of ``root`` stores; without it, those of new layers."""
    medallion_refresh(spark, tables_dir, Layout(root or run_dir(spark, "validation_report")))
    return validation_report(spark, tables_dir)


RAW_CHECKED = ("lineitem", "partsupp")


def _check_raw_rows(spark: SparkSession, tables_dir: str, job: str) -> None:
    refresh_silver(spark, _layout(spark, job), {t: table_path(tables_dir, f"{t}_raw") for t in RAW_CHECKED})


def rule_results_by_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines and offers, and show what each rule did in every load: the way to see when a source went bad."""
    _check_raw_rows(spark, tables_dir, "rule_results_by_load")
    return spark.table("quality.rule_results").select("table_name", "rule_name", "load_ts", "tested", "passed", "failed")


def rejected_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines and offers, and list the rows set aside with their keys and failed rules, so that their source can be mended."""
    _check_raw_rows(spark, tables_dir, "rejected_rows")
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    lines = spark.table("quality.lineitem_rejected").select(
        F.lit("lineitem").alias("table_name"), F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("part_key"), F.col("l_suppkey").alias("supplier_key"), INGEST_TS, "failed_rules",
    )
    offers = spark.table("quality.partsupp_rejected").select(
        F.lit("partsupp").alias("table_name"), none("bigint", "order_key"), none("int", "line_number"),
        F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key"), INGEST_TS, "failed_rules",
    )
    return lines.unionByName(offers)


# Table names each layer must follow: ``<table>_raw`` in bronze, ``<table>_clean`` in silver.
LAYER_PATTERNS = {"bronze": r"^[a-z0-9_]+_raw$", "silver": r"^[a-z0-9_]+_clean$", "gold": r"^[a-z0-9_]+$"}


def expected_tables(sources: Sequence[str]) -> dict[str, list[str]]:
    """The tables a refresh of ``sources`` writes, per layer."""
    return {
        "bronze": [f"{t}_raw" for t in sources],
        "silver": [f"{t}_clean" for t in sources],
        "gold": list(MARTS),
    }


def table_inventory_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check that each layer's tables under ``root`` exist and are named by its pattern; without it, refresh new layers first."""
    layout = _refreshed(spark, tables_dir, root, "table_inventory")
    sources = [t for t in TABLE_ORDER if _has_table(spark, tables_dir, t)]
    return table_inventory(spark, expected_tables(sources), LAYER_PATTERNS, layout.root)


def recent_run_events_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The newest 100 micro-batch events in the run log under ``root``; without it, of a new refresh."""
    layout = _refreshed(spark, tables_dir, root, "run_events")
    return recent_events(spark.read.parquet(layout.events()), n=100)


def valid_lines_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten clean order lines for a quick look (the scan stops once ten are found)."""
    return clean_table(read_table(spark, tables_dir, "lineitem_raw"), "lineitem").limit(10)


def layer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = []
    for t in ("customer", "lineitem", "partsupp"):
        raw = read_table(spark, tables_dir, f"{t}_raw")
        pairs.append((t, raw, clean_table(raw, t)))
    return layer_counts(pairs)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _rules_sql(rules: Mapping[str, str]) -> str:
    return " AND ".join(f"coalesce(({p}), false)" for p in rules.values())


SILVER_LINEITEM_CLEAN_SQL = f"""
SELECT * FROM (
  SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
         trim(l_returnflag, ' ') AS l_returnflag, trim(l_linestatus, ' ') AS l_linestatus,
         l_shipdate, l_commitdate, l_receiptdate,
         trim(l_shipinstruct, ' ') AS l_shipinstruct, trim(l_shipmode, ' ') AS l_shipmode,
         trim(l_comment, ' ') AS l_comment, _ingest_ts, _source_table
  FROM lineitem_raw) t
WHERE {_rules_sql(Q.LINEITEM_RULES)}
"""

SILVER_PARTSUPP_CLEAN_SQL = f"""
SELECT * FROM (
  SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, trim(ps_comment, ' ') AS ps_comment,
         _ingest_ts, _source_table
  FROM partsupp_raw) t
WHERE {_rules_sql(Q.PARTSUPP_RULES)}
"""

_CUSTOMER_TRIMMED_SQL = """
  SELECT c_custkey, trim(c_name, ' ') AS c_name, trim(c_address, ' ') AS c_address, c_nationkey,
         trim(c_phone, ' ') AS c_phone, c_acctbal, trim(c_mktsegment, ' ') AS c_mktsegment,
         trim(c_comment, ' ') AS c_comment, _ingest_ts, _source_table
  FROM customer_raw
"""

_CUSTOMER_TIE_ORDER = ", ".join(
    f"({c} IS NOT NULL) DESC, {c} DESC NULLS LAST"
    for c in ("c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment", "_source_table")
)

CUSTOMER_SCD1_UPSERT_SQL = f"""
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, _ingest_ts, _source_table
FROM (
  SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY _ingest_ts DESC, {_CUSTOMER_TIE_ORDER}) AS rn
  FROM ({_CUSTOMER_TRIMMED_SQL}) t) r
WHERE rn = 1
"""


def _rule_report_sql(table: str, raw: str, trimmed_select: str, rules: Mapping[str, str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS rule_name, CAST(count(*) AS BIGINT) AS tested, "
        f"CAST(count(*) FILTER (WHERE coalesce(({p}), false)) AS BIGINT) AS passed, "
        f"CAST(count(*) - count(*) FILTER (WHERE coalesce(({p}), false)) AS BIGINT) AS failed "
        f"FROM (SELECT {trimmed_select} FROM {raw}) t"
        for name, p in rules.items()
    ]
    return "\nUNION ALL\n".join(parts)


QUALITY_RULE_REPORT_SQL = (
    _rule_report_sql("lineitem", "lineitem_raw", "*", Q.LINEITEM_RULES)
    + "\nUNION ALL\n"
    + _rule_report_sql("partsupp", "partsupp_raw", "*", Q.PARTSUPP_RULES)
)

LAYER_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'customer' AS table_name, (SELECT count(*) FROM customer_raw) AS b,
         (SELECT count(DISTINCT c_custkey) FROM customer_raw) AS s
  UNION ALL
  SELECT 'lineitem', (SELECT count(*) FROM lineitem_raw), (SELECT count(*) FROM ({SILVER_LINEITEM_CLEAN_SQL}) x)
  UNION ALL
  SELECT 'partsupp', (SELECT count(*) FROM partsupp_raw), (SELECT count(*) FROM ({SILVER_PARTSUPP_CLEAN_SQL}) y)
)
SELECT table_name, CAST(b AS BIGINT) AS bronze_count, CAST(s AS BIGINT) AS silver_count,
       CAST(b - s AS BIGINT) AS difference,
       CASE WHEN b = 0 THEN NULL ELSE CAST(round(CAST(s AS DECIMAL(38,10)) * 100 / b, 2) AS DECIMAL(38,2)) END AS pass_rate_pct
FROM c
"""

SILVER_REFRESH_SQL = f"""
SELECT 'customer' AS table_name, CAST((SELECT count(DISTINCT c_custkey) FROM customer_raw) AS BIGINT) AS row_count
UNION ALL SELECT 'orders', (SELECT count(DISTINCT o_orderkey) FROM orders)
UNION ALL SELECT 'lineitem', (SELECT count(*) FROM ({SILVER_LINEITEM_CLEAN_SQL}) x)
UNION ALL SELECT 'part', (SELECT count(*) FROM part WHERE {_rules_sql(Q.PART_RULES)})
UNION ALL SELECT 'supplier', (SELECT count(*) FROM supplier WHERE {_rules_sql(Q.SUPPLIER_RULES)})
UNION ALL SELECT 'partsupp', (SELECT count(*) FROM ({SILVER_PARTSUPP_CLEAN_SQL}) y)
UNION ALL SELECT 'nation', (SELECT count(*) FROM nation WHERE {_rules_sql(Q.NATION_RULES)})
UNION ALL SELECT 'region', (SELECT count(*) FROM region WHERE {_rules_sql(Q.REGION_RULES)})
"""

MEDALLION_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, 'customer_raw' AS table_name, CAST((SELECT count(*) FROM customer) AS BIGINT) AS row_count
UNION ALL SELECT 'bronze', 'orders_raw', (SELECT count(*) FROM orders)
UNION ALL SELECT 'bronze', 'lineitem_raw', (SELECT count(*) FROM lineitem)
UNION ALL SELECT 'bronze', 'part_raw', (SELECT count(*) FROM part)
UNION ALL SELECT 'bronze', 'supplier_raw', (SELECT count(*) FROM supplier)
UNION ALL SELECT 'bronze', 'nation_raw', (SELECT count(*) FROM nation)
UNION ALL SELECT 'bronze', 'region_raw', (SELECT count(*) FROM region)
UNION ALL SELECT 'silver', 'customer_clean', (SELECT count(DISTINCT c_custkey) FROM customer)
UNION ALL SELECT 'silver', 'orders_clean', (SELECT count(DISTINCT o_orderkey) FROM orders)
UNION ALL SELECT 'silver', 'lineitem_clean', (SELECT count(*) FROM lineitem WHERE {_rules_sql(Q.LINEITEM_RULES)})
UNION ALL SELECT 'silver', 'part_clean', (SELECT count(*) FROM part WHERE {_rules_sql(Q.PART_RULES)})
UNION ALL SELECT 'silver', 'supplier_clean', (SELECT count(*) FROM supplier WHERE {_rules_sql(Q.SUPPLIER_RULES)})
UNION ALL SELECT 'silver', 'nation_clean', (SELECT count(*) FROM nation WHERE {_rules_sql(Q.NATION_RULES)})
UNION ALL SELECT 'silver', 'region_clean', (SELECT count(*) FROM region WHERE {_rules_sql(Q.REGION_RULES)})
UNION ALL SELECT 'gold', 'monthly_revenue_by_region', (
  SELECT count(DISTINCT (n_regionkey, date_trunc('month', CAST(o_orderdate AS DATE))))
  FROM orders, customer, nation
  WHERE o_custkey = c_custkey AND c_nationkey = n_nationkey
    AND o_orderkey IN (SELECT l_orderkey FROM lineitem) AND n_regionkey IN (SELECT r_regionkey FROM region))
UNION ALL SELECT 'gold', 'customer_lifetime_value', (
  SELECT count(*) FROM customer
  WHERE c_custkey IN (SELECT o_custkey FROM orders WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem)))
UNION ALL SELECT 'gold', 'top_products', (SELECT count(*) FROM part WHERE p_partkey IN (SELECT l_partkey FROM lineitem))
"""
