"""Where jobs keep what they write: checkpoints, tables and exported files.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster). Only a local-mode session without
that setting gets a fresh private folder, so tests and notebooks run as is.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_PRODUCT = "tidewater"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new private folder is created and set as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder is invisible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints and outputs"
            )
        root = tempfile.mkdtemp(prefix=f"{_PRODUCT}-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{_PRODUCT}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path works with Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
