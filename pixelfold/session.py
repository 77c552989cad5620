"""Where jobs may put the folders they write.

Jobs that persist intermediate or final tables write them under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach. Only a local-mode session without that setting gets a fresh folder under the
system temporary directory, because in local mode that folder is visible to every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for written tables and stream checkpoints."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pixelfold-"))
        return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")
    raise RuntimeError(
        f"set {CHECKPOINT_CONF} to a folder on shared storage; jobs write their tables there"
    )


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
