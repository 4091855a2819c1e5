"""Session set-up and the shared scratch folder used for staged tables and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "kvshift", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session or build one with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only when neither is
    set, as in a single-machine session, a fresh local folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="kvshift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, with its lineage cut.

    For an intermediate that several later branches read: each branch then reads the saved rows
    instead of recomputing the plan, and a lost executor costs a re-read, not a recomputation from
    the sources.  The rows are held in storage only while the checkpoint is written, so the plan
    runs once rather than once for the action and again for the checkpoint.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
