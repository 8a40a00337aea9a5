"""Session settings and the shared work folder.

Jobs that stage files, cut lineage or keep streaming state write under the
folder the cluster names in ``spark.checkpoint.dir``. On a local master with
no such setting a private temporary folder is created once per process, which
is what tests use; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Start or reuse a session with the settings the library is tuned for.

    AQE stays on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; timestamps are read in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoint files of lineage cuts are removed once their data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local master without that setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _LOCAL_FALLBACK.setdefault(sc.master, tempfile.mkdtemp(prefix="quarry-"))
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared folder; ``fresh`` adds a unique leaf per call."""
    leaf = [uuid.uuid4().hex[:12]] if fresh else []
    return "/".join([checkpoint_root(spark), "quarry", *parts, *leaf])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be used by Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
