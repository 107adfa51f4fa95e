"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_KEY = "spark.trialframe.output.dir"


def build_session(master: str = "local[*]", app: str = "trialframe", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; shuffle partitions as the cluster sets them by default."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every task
    runs in this process, a fresh private folder is created when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialframe-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``.

    The base is ``spark.trialframe.output.dir`` when set, else a folder under
    the checkpoint directory. Every run gets its own sub-folder, so nothing
    is overwritten and nothing needs deleting.
    """
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/outputs"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
