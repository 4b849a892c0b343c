"""Session settings and shared working folders.

All timestamps in this library are UTC wall-clock values without a zone
(``timestamp_ntz``).  Spark's hour and day truncation goes through the session
time zone, so every job pins the zone to UTC before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object that repeats a key keeps its last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Streaming state (seen transfer keys, running hourly groups) grows with the data;
# the RocksDB store keeps it on local disk with checkpointed snapshots instead of
# executor heap.  It must be chosen before a query first starts from a checkpoint.
STREAMING_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings and a RocksDB state store."""
    # The web UI is a server; jobs here report through logs and event logs instead.
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass", STREAMING_STATE_STORE))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  A local session
    without that setting gets a fresh temporary folder; a cluster session
    without it is refused, because a machine-local folder is not visible to
    other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            # DataFrame.checkpoint() writes under the context's folder; keep it on the shared one.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master == "local" or master.startswith("local["):
        local = tempfile.mkdtemp(prefix="ledgerlake-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"
