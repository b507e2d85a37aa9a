"""Session helpers: a sensible local session and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; only a local session without it gets
a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "paywatch") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the master is local, a new temporary folder is created and used; a
    cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="paywatch-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work area for one job run."""
    root = checkpoint_root(spark)
    local = root.startswith("file:") or ":" not in root.split("/", 1)[0]
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    path = root.rstrip("/") + f"/work/{label}-{uuid.uuid4().hex[:12]}"
    if local:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts lineage like a checkpoint, so work redone after a lost executor
    starts from these files, while later steps keep Parquet's column
    pruning and vectorised reads.
    """
    path = work_folder(df.sparkSession, label) + "/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
