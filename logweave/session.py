"""Session construction and shared working folders.

Jobs that write intermediate or output folders (stream sinks, checkpoints,
exports) place them under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so
reruns never collide and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # streaming state (running totals per word, message or page) lives in RocksDB on local disk,
    # not on the JVM heap, and only changes are uploaded with each checkpoint
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    ``conf`` overrides the defaults; on a cluster, leave ``master`` unset and
    let the launcher supply it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a private temporary folder is
    created and registered as the checkpoint folder. On a cluster the setting
    is required, because executors must all see the same folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="logweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)  # DataFrame.checkpoint() writes under the context's folder
    return base.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/logweave/{purpose}-{uuid.uuid4().hex[:12]}"
