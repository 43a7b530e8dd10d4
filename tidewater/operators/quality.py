"""Named data-quality rules: gate rows on them and report how many rows pass.

A rule is a SQL predicate. A row passes a rule only when the predicate is
true; NULL counts as a failure, so passed + failed always equals tested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

# Quality rules of the clean layer, by table: rule name and SQL predicate.
LINEITEM_RULES: Rules = {
    "valid_lineitem_keys": "l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL",
    "valid_quantity": "l_quantity > 0",
    "valid_discount": "l_discount BETWEEN 0 AND 1",
    "valid_amounts": "l_extendedprice >= 0 AND l_tax >= 0",
}
PART_RULES: Rules = {
    "valid_part_key": "p_partkey IS NOT NULL",
    "valid_size": "p_size >= 0",
    "valid_price": "p_retailprice >= 0",
}
SUPPLIER_RULES: Rules = {
    "valid_supplier_key": "s_suppkey IS NOT NULL",
    "valid_balance": "s_acctbal IS NOT NULL",
}
PARTSUPP_RULES: Rules = {
    "valid_partsupp_keys": "ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL",
    "valid_quantity": "ps_availqty >= 0",
    "valid_supplycost": "ps_supplycost >= 0",
}
NATION_RULES: Rules = {
    "valid_nation_key": "n_nationkey IS NOT NULL",
    "valid_region_ref": "n_regionkey IS NOT NULL",
}
REGION_RULES: Rules = {
    "valid_region_key": "r_regionkey IS NOT NULL",
}


def rule_holds(predicate: str) -> Column:
    """True where the predicate is true; false where it is false or NULL."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def quality_gate(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule; works on batches and streams.

    A filter drops NULL as it drops false, so the plain rules suffice and can reach the scan.
    """
    for predicate in rules.values():
        df = df.where(predicate)
    return df


def failed_rules(rules: Rules) -> Column:
    """The names of all rules that a row fails, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(~rule_holds(rules[name]), F.lit(name)) for name in sorted(rules)]))


def rule_counts(checked: DataFrame, rules: Rules, by: Sequence[str]) -> DataFrame:
    """``(rule_name, *by, tested, passed, failed)`` from rows that carry their ``failed_rules``.

    Every rule appears for every group, those without failures included.
    """
    failures = [F.count_if(F.array_contains("failed_rules", name)).alias(f"f{i}") for i, name in enumerate(rules)]
    counts = checked.groupBy(*by).agg(F.count(F.lit(1)).alias("tested"), *failures)
    stacked = ", ".join(f"'{name}', f{i}" for i, name in enumerate(rules))
    return counts.selectExpr(*by, "tested", f"stack({len(rules)}, {stacked}) AS (rule_name, failed)").select(
        "rule_name", *by, "tested", (F.col("tested") - F.col("failed")).alias("passed"), "failed"
    )


def rule_report(df: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """``(table_name, rule_name, tested, passed, failed)``, one row per rule.

    Every rule sees every row, so one row can fail several rules. One
    aggregate computes all counts, which are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("tested")]
    aggs += [F.count_if(rule_holds(p)).alias(f"p{i}") for i, p in enumerate(rules.values())]
    counts = df.agg(*aggs)
    stacked = ", ".join(
        f"'{name}', p{i}" for i, name in enumerate(rules.keys())
    )
    return counts.selectExpr(
        "tested", f"stack({len(rules)}, {stacked}) AS (rule_name, passed)"
    ).select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        F.col("tested").cast("bigint").alias("tested"),
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("tested") - F.col("passed")).cast("bigint").alias("failed"),
    )
