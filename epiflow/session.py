"""Spark session helpers and the shared work folder.

Jobs that publish tables need a folder every executor can reach.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the
library reads it from the session and never invents a machine-local path.
A caller may override the publish root with ``spark.epiflow.zone.root``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ZONE_ROOT_CONF = "spark.epiflow.zone.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"

# Settings a job on this workload wants; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the records seen; RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "epiflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def zone_root(spark: SparkSession) -> str:
    """Root folder for published zones (trusted, refined, state).

    ``spark.epiflow.zone.root`` wins; otherwise an ``epiflow`` folder inside
    the shared checkpoint folder; otherwise inside the SQL warehouse folder,
    where Spark itself keeps managed tables.  A machine-local temporary
    folder is never chosen, as other executors could not see it.
    """
    explicit = spark.conf.get(ZONE_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark) or spark.conf.get(WAREHOUSE_CONF, None)
    if not shared:
        raise RuntimeError(
            f"set {ZONE_ROOT_CONF} or {CHECKPOINT_CONF} to a folder shared by all executors")
    return shared.rstrip("/") + "/epiflow"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point SparkContext checkpoints at the configured shared folder."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared)
    return shared


def new_run_id() -> str:
    """A unique, sortable-enough identifier for one job run."""
    return uuid.uuid4().hex[:12]
