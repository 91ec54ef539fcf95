"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "dqforge", cores: str = "*", shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session configured the way the library expects to run.

    On a cluster, build the session with the cluster's own settings instead;
    the library only relies on UTC session time, AQE and a shared
    ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming progress write below this folder.
    On a cluster it must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), as a machine-local folder would not
    survive the loss of an executor. A session that runs in one process gets a
    temporary folder if none is set.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[.*\])?", context.master):
            root = tempfile.mkdtemp(prefix="dqforge-checkpoints-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/dqforge-{purpose}-{uuid.uuid4().hex[:12]}"
