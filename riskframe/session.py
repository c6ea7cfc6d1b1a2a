"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "riskframe") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# The work folder of each running local application that set none itself.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and streaming checkpoints below it,
    so that every executor can read them and a lost executor does not lose
    them. Without the setting, the folder given to
    ``SparkContext.setCheckpointDir`` is used; a local session that has neither
    gets one temporary folder, the same for all its calls. A cluster session
    must name a folder.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        known = _LOCAL_FOLDERS.get(context.applicationId)
        base = known or context.getCheckpointDir()
        if not base:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="riskframe-")
        _LOCAL_FOLDERS[context.applicationId] = base
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` below the shared folder (a new one per call by default)."""
    run = run or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "riskframe", job, run)


def written(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: later stages start from files that survive the loss
    of an executor, and an expensive input is computed once however often it is used.
    """
    path = job_dir(spark, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
