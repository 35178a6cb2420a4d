"""Session settings and the shared folder that jobs write their tables and checkpoints under.

Jobs that cut lineage, keep streaming checkpoints or write result tables place them below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
(HDFS, S3, ...) on a cluster.  Only a local-mode session without that setting gets a private
temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is designed for; ``recommended_conf`` returns them for a session builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``).  When it is
    unset and the master is local, a fresh temporary folder is registered as the checkpoint
    directory.  On a cluster an unset directory is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="flightlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder.

    Every run gets its own folder, so a fresh start never reuses another run's checkpoint and
    no earlier output is removed.
    """
    return f"{shared_root(spark)}/flightlens/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back (cuts lineage).

    Used where one costly intermediate result feeds several branches of a plan, which Spark
    would otherwise compute once per branch.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
