"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gatetake.storage import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"gatetake-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatetake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return paths.join(
        get_checkpoint_dir(spark), _RUN_FOLDER, f"{label}-{uuid.uuid4().hex}"
    )


def report_path(spark: SparkSession, label: str) -> str:
    """Return a unique default path for a report. Unlike scratch data, reports are retained after the run."""
    return paths.join(
        get_checkpoint_dir(spark), "gatetake-reports", f"{label}-{uuid.uuid4().hex}"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    filesystem, scratch_dir = paths.resolve(
        spark, paths.join(get_checkpoint_dir(spark), _RUN_FOLDER)
    )
    filesystem.delete(scratch_dir, True)


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and get accurate size statistics."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, collecting aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics), label), observation.get
