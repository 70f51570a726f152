"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, UTC wall clock for the
# zone-less timestamps, adaptive execution for runtime join selection,
# partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gannet", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set (tests)."""
    root = _configured_checkpoint_dir(spark)
    if not root:
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def fresh_path(root: str, name: str) -> str:
    """A new, unused path under ``root`` for a job's own output."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def work_root(spark: SparkSession) -> str:
    """Shared folder for a job's intermediate tables, models and stream state.

    This is the folder named by ``spark.checkpoint.dir``; where none is set,
    a folder in the session's warehouse, which the tasks share as well.
    """
    root = _configured_checkpoint_dir(spark) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    return root.rstrip("/")
