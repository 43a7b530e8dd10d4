"""CSV files: header row, quoted fields, optional code page, exact round trips.

Spark writes a folder of part files. Values keep their outer spaces (Spark
trims them on write unless told not to), and NULL and the empty string stay
distinct: NULL is written as an empty field, the empty string as ``""``, and
reading uses a NULL marker that cannot occur in text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NULL_MARKER = "\u0000"

# Code pages Spark accepts without the legacy charset switch.
_STANDARD_CHARSETS = {"utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _allow_charset(spark: SparkSession, encoding: str | None) -> None:
    """Spark 4 accepts other Java code pages (such as windows-1252) only behind a switch."""
    if encoding and encoding.lower() not in _STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header row; the declared ``schema`` is used when given,
    otherwise types are inferred (an extra pass over the data).

    Fields that hold line breaks need ``multi_line``. A file is then read by one
    task, however large it is; without it, Spark splits files between tasks.
    """
    _allow_charset(spark, encoding)
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "overwrite") -> None:
    """Write CSV with a header row and no row index; fields are quoted where needed."""
    _allow_charset(df.sparkSession, encoding)
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
