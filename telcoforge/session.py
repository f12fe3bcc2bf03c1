"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins at run time: it turns a
# sort-merge join into a broadcast join only when the measured shuffle output of
# one side is below the broadcast threshold, coalesces small partitions and
# splits skewed ones (the fleet account carries a large share of usage rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(master: str = "local[*]", app_name: str = "telcoforge") -> SparkSession.Builder:
    """A session builder with the recommended settings (UI off)."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; the jobs never fall back
    to a machine-local folder there. In local mode an unset value is filled with
    a fresh temporary folder so that tests can run.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="telcoforge-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/telcoforge/{purpose}/{uuid.uuid4().hex}"
