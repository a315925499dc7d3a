"""Session settings and shared work folders.

Jobs that cut lineage or write intermediate tables do so under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The library reads that
setting from the session and never picks a machine-local folder itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, switch to broadcast only when a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps have no zone; keep any zone-aware function neutral.
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the reports assume (idempotent)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write snapshots, "
            "streams and checkpoints need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "txlens", *parts)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path for a new snapshot (never written in place)."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")
