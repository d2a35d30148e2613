"""Session construction and shared-storage locations.

Jobs read ``spark.checkpoint.dir`` from the session for lineage cuts and streaming
state, so on a cluster they land on the shared storage the cluster names there. A local
default is only set when the session has none (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "lotline", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC timestamps; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


class MissingCheckpointDir(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A folder configured as ``spark.checkpoint.dir`` is used as it is. Only a local-mode
    session without one gets a fresh local folder; on a cluster a machine-local folder
    would not be shared by the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="lotline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "lotline", f"{purpose}-{uuid.uuid4().hex}")
    return path
