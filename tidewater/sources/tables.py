"""Parquet tables in a folder, one ``<name>.parquet`` per table, and catalog helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.versions import Versions


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of ``<base_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    """Schema of a stored table, read from the Parquet footer only."""
    return read_table(spark, base_dir, name).schema


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incremental scan of table ``name`` in ``base_dir``; see :func:`stream_path`."""
    return stream_path(spark, table_path(base_dir, name), max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental scan of Parquet data at ``path``: each file is read once per checkpoint.

    ``path`` may be a folder of part files or a single file; a file is streamed
    from its folder with a glob filter, since a file stream needs a folder. The
    schema is taken from the stored files, never inferred per batch.
    """
    from tidewater.sources.files import is_dir

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def ensure_schema(spark: SparkSession, schema: str, location: str, comment: str) -> None:
    """``CREATE SCHEMA IF NOT EXISTS`` with a location under the job's root."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {_sql_string(comment)} "
        f"LOCATION {_sql_string(location)}"
    )


def register_table(
    spark: SparkSession, qualified_name: str, path: str, comment: str | None = None, nested: bool = False
) -> DataFrame:
    """Point catalog table ``qualified_name`` at the Parquet data in ``path``.

    An existing external table with the same columns is switched to ``path`` in
    one step, so its name can be read at any moment; its old files stay where
    they are. A managed table is never replaced, since that would delete data.
    ``nested`` data lies in sub-folders whose names are no columns.
    """
    name, location = qualified_name, _sql_string(path)
    if spark.catalog.tableExists(name):
        if (spark.catalog.getTable(name).tableType or "").upper() == "MANAGED":
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        reader = spark.read.option("recursiveFileLookup", nested)
        if reader.parquet(path).schema.simpleString() == spark.table(name).schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            if comment:
                spark.sql(f"COMMENT ON TABLE {name} IS {_sql_string(comment)}")
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    options = "OPTIONS (recursiveFileLookup 'true') " if nested else ""
    spark.sql(f"CREATE TABLE {name} USING parquet {options}LOCATION {location}" + (f" COMMENT {_sql_string(comment)}" if comment else ""))
    return spark.table(name)


def publish_table(
    spark: SparkSession, df: DataFrame, qualified_name: str, path: str, comment: str | None = None
) -> DataFrame:
    """Write ``df`` as the next version under ``path`` and switch the table ``qualified_name`` to it.

    This is the materialized-table refresh: the whole result is recomputed.
    Readers find the old version until the new one is complete.
    """
    return register_table(spark, qualified_name, Versions(spark, path).write(df), comment)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
