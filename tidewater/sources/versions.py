"""Tables kept as numbered folders, so that a new version never touches what readers use.

A version counts once it is complete. What a failed write has left is written
over by the next one, since it has the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.files import exists, list_dirs, remove

_PREFIX = "v="

#: Folders that this process has written, oldest first; only these are ever removed.
_written: list[str] = []


class Versions:
    """The versions of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version}"

    def latest_version(self) -> int | None:
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith(_PREFIX)]
        complete = [int(n[len(_PREFIX):]) for n in names if exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        return max(complete, default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version, by default the latest one; None if there is none."""
        version = self.latest_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame) -> str:
        """Write the next version and return its folder."""
        latest = self.latest_version()
        path = self.version_path(0 if latest is None else latest + 1)
        df.write.mode("overwrite").parquet(path)
        _written.append(path)
        return path

    def drop_superseded(self, keep: int = 1) -> None:
        """Remove what this process has written here, but for the ``keep`` newest versions.

        A scan that began on an older version needs its files until it ends.
        Versions of other processes stay until whoever runs them clears them away.
        """
        own = [p for p in _written if p.rpartition("/")[0] == self.path]
        for path in own[: max(0, len(own) - keep)]:
            _written.remove(path)
            remove(self.spark, path)
