"""Session helpers: a sensible local session and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "fleetcast") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session from the cluster's own configuration
    instead; the jobs only rely on standard Spark settings.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that every executor
    can read them.  In local mode an unset folder is replaced by a fresh
    temporary one; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcast-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetcast/{name}-{uuid.uuid4().hex[:12]}"
