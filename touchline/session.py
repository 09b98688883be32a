"""Session settings and the shared work folder.

Jobs that cut lineage or keep intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# measured sizes (broadcasting only what is measured small) and splits skewed
# partitions; timestamps are zoneless, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "touchline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; a local session without one gets a fresh
    temporary folder, which is then registered as its checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return spark.sparkContext.getCheckpointDir()


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the work root, new for each call."""
    return join_path(work_root(spark), f"touchline-{purpose}-{uuid.uuid4().hex[:12]}")


def pinned(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in a new folder under the work root and returns a frame reading it.

    This cuts lineage like a checkpoint, survives the loss of executors, and
    gives later joins the table's real size.
    """
    path = new_work_dir(df.sparkSession, "pinned")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts, keeping a URI scheme such as ``file:`` or ``hdfs:``."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]]) if "://" in base or base.startswith("file:") \
        else os.path.join(base, *parts)
