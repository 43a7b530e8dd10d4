"""Streaming clean: trim text columns, keep rows that pass every quality rule, set the others aside.

Stateless: each micro-batch is cleaned on its own; exact copies stay. A batch
writes three folders of its own: the clean rows, the rejected rows with the
names of the rules they fail, and the rule counts of every load it holds. A
batch that is repeated after a crash writes the same folders again, so nothing
is lost or counted twice, whenever a run stops.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cleaning import INGEST_TS, trim_columns
from tidewater.operators.quality import Rules, failed_rules, quality_gate, rule_counts


def clean_rows(df: DataFrame, trimmed: Iterable[str], rules: Rules) -> DataFrame:
    """The batch or streaming transformation: trim first, then gate on the rules."""
    return quality_gate(trim_columns(df, trimmed), rules)


def rejected_rows(df: DataFrame, trimmed: Iterable[str], rules: Rules) -> DataFrame:
    """The rows that ``clean_rows`` drops, with all columns and the names of the ``failed_rules``."""
    return trim_columns(df, trimmed).withColumn("failed_rules", failed_rules(rules)).where(F.size("failed_rules") > 0)


@dataclasses.dataclass(frozen=True)
class RuleGate:
    """Where the batches of one table go; each gets a sub-folder ``batch=<query>-<number>``."""

    table: str
    trimmed: tuple[str, ...]
    rules: Rules
    clean_path: str
    rejected_path: str
    counts_path: str

    def check_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body. Rows without an ingest time are counted as a load of their own."""
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        folder = f"batch={self.table}-{query}-{batch_id}"
        clean, rejected = f"{self.clean_path}/{folder}", f"{self.rejected_path}/{folder}"
        clean_rows(batch, self.trimmed, self.rules).write.mode("overwrite").parquet(clean)
        rejected_rows(batch, self.trimmed, self.rules).write.mode("overwrite").parquet(rejected)
        # Counted from what was written, of which only these columns are read.
        load_ts = F.col(INGEST_TS).alias("load_ts") if INGEST_TS in batch.columns else F.lit(None).cast("timestamp").alias("load_ts")
        none = F.array().cast("array<string>").alias("failed_rules")
        checked = spark.read.parquet(clean).select(load_ts, none).union(spark.read.parquet(rejected).select(load_ts, "failed_rules"))
        counts = rule_counts(checked, self.rules, ["load_ts"]).select(F.lit(self.table).alias("table_name"), "*")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.counts_path}/{folder}")
