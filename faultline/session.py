"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local paths on a cluster: written tables and
checkpoints live under ``spark.checkpoint.dir`` (a shared, reliable folder
named by the cluster) unless ``spark.faultline.output.dir`` names another
shared folder. Only a local-mode session without either setting gets a
private temporary folder, which is what tests and laptops want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.faultline.output.dir"


def build_session(master: str | None = None, app_name: str = "faultline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    Adaptive execution is on so that Spark coalesces small shuffle
    partitions and splits skewed ones (one brand may hold a large share of
    all complaints). Timestamps are handled in UTC throughout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). If neither exists and the session runs in local mode, a
    private folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running faultline jobs")
        configured = tempfile.mkdtemp(prefix="faultline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the registered jobs."""
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return os.path.join(_strip_scheme_safe(checkpoint_dir(spark)), "faultline-output")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's outputs; ``fresh`` gives a new, unique folder."""
    path = f"{output_root(spark)}/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def _strip_scheme_safe(path: str) -> str:
    # Spark reports local checkpoint folders as file: URIs; keep them usable
    # as plain paths for readers and writers alike.
    return path[len("file:"):] if path.startswith("file:") else path
