"""Row and column cleaning: audit stamps, trims, sentinel drops, casts, drops by
name or position, completeness filters and imputation."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import trim_spaces

INGEST_TS = "_ingest_ts"
SOURCE_TABLE = "_source_table"


def audit_stamp(df: DataFrame, source_name: str, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Append ``_ingest_ts`` and ``_source_table``, leaving every other column as it is.

    ``ingest_ts`` is the load run's time: one value for every row of the run,
    taken from the clock when not given (pass it to make a run repeatable).
    """
    if ingest_ts is None:
        ingest_ts = _dt.datetime.now(_dt.timezone.utc)
    if ingest_ts.tzinfo is None:
        ingest_ts = ingest_ts.replace(tzinfo=_dt.timezone.utc)
    return df.withColumns(
        {
            INGEST_TS: F.lit(ingest_ts).cast("timestamp"),
            SOURCE_TABLE: F.lit(source_name).cast("string"),
        }
    )


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim outer spaces of the listed columns that exist; tabs stay; NULL stays NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: trim_spaces(c) for c in present}) if present else df


def drop_sentinel_rows(df: DataFrame, columns: Iterable[str], sentinel: str = "NA") -> DataFrame:
    """Keep rows where none of ``columns`` is NULL or the exact text ``sentinel``.

    Values are compared as text, so no cast of ``'NA'`` is ever attempted.
    """
    cond = F.lit(True)
    for c in columns:
        v = F.col(c).cast("string")
        cond = cond & v.isNotNull() & (v != F.lit(sentinel))
    return df.where(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast several columns in one projection (strict: bad text raises)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; an unknown name is an error, unlike ``DataFrame.drop``."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*names)


def drop_columns_at(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Drop columns by zero-based position in the current column order."""
    cols = df.columns
    positions = list(positions)
    bad = [p for p in positions if not 0 <= p < len(cols)]
    if bad:
        raise IndexError(f"column positions out of range: {bad}")
    return df.drop(*[cols[p] for p in positions])


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by constants."""
    return df.na.fill(dict(values))


def column_means(df: DataFrame, columns: Iterable[str]) -> dict[str, float | None]:
    """Mean of the present values of each column, in one aggregate (NULL if none present)."""
    columns = list(columns)
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def mean_impute(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill NULLs of each column with the mean of its present values.

    The means are one aggregate over the whole input (a handful of numbers
    sent to the driver); columns are cast to double first so that a mean is not
    truncated into an integer column. A column without present values stays NULL.
    """
    columns = list(columns)
    means = column_means(df, columns)
    return df.withColumns(
        {
            c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double"))
            for c in columns
        }
    )
