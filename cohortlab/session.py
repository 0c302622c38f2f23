"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# The JVM interprets longer methods instead of compiling them, which takes several times as long.
COMPILED_BYTECODE = 8000


def compile_wide_plans(spark: SparkSession) -> None:
    """Keeps the code that Spark generates for tables with many columns short enough to be compiled.

    A session that sets the limit itself keeps its own."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, COMPILED_BYTECODE)


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one (the shared folder
    of a cluster). Only a local-mode session without that setting gets a fresh
    folder of its own, so that tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cohortlab-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def result_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint root that every run of a job on one input writes to."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of an iterative result (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
