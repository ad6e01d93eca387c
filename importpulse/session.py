"""Spark session settings and the shared work folder.

Jobs that store tables or cut lineage write under the folder the cluster names
in `spark.checkpoint.dir`. Only when a session has none (a local run or a test)
is a fresh folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job in this package assumes. Top-N per group relies on
# Spark's WindowGroupLimit (a partial top-N before the shuffle), which Spark only
# plans up to spark.sql.optimizer.windowGroupLimitThreshold; the daily summary
# keeps 5000 rows per group, so the threshold is raised above that.
DEFAULT_CONF: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def build_session(
    app_name: str = "importpulse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A SparkSession with this package's settings (caller settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_window_group_limit(spark: SparkSession, n: int) -> None:
    """Let Spark plan a partial top-n before the shuffle for ranks up to n."""
    current = int(spark.conf.get(WINDOW_GROUP_LIMIT_KEY, "1000") or "1000")
    if current < n:
        spark.conf.set(WINDOW_GROUP_LIMIT_KEY, str(n))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _set_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = _get_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    local = tempfile.mkdtemp(prefix="importpulse-")
    _set_checkpoint_dir(spark, local)
    return local


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir()


def _set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
