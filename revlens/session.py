"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every revlens job relies on: naive UTC times, adaptive execution
# (runtime broadcast of small sides, partition coalescing, skew splitting)
# and Arrow for the few pandas boundaries.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "revlens", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that stage data, keep stream checkpoints or cut lineage write below
    it.  It must be set by whoever runs the cluster; no default is invented.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/revlens/{purpose}/{uuid.uuid4().hex}"


def open_folder(path: str):
    """The file system of a shared folder, for tasks that write single files, and the folder's path in it."""
    from pyarrow import fs

    # Spark writes file:/x for what others call file:///x.
    uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path
    return fs.FileSystem.from_uri(uri)
