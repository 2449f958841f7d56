"""Session helper and shared work folders.

Jobs that write intermediate tables (histories, serving tables, stream
checkpoints) put them under the session's checkpoint folder, which on a cluster
is a shared location named by ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream de-duplication keeps keys without a watermark; RocksDB holds that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "qualitymeter",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and the UI off.

    Object-store credentials and endpoints are passed in ``conf`` by the caller;
    nothing is assumed about storage here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one (tests, single-machine runs) gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for the cluster")
        configured = tempfile.mkdtemp(prefix="qualitymeter-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reusable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder for several later reads.

    For results that a job reads more than once and that are costly to derive
    (for example task rows parsed from event logs). The lineage is cut, so a
    lost executor re-reads the checkpoint files instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
