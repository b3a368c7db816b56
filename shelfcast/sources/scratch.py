"""Checkpoints and scratch folders on shared storage, so intermediate data survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, setting it on the SparkContext if unset.

    Falls back to a local temporary folder only in local mode.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return ManagedFolder(Location(spark, get_checkpoint_folder(spark)), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, so plans that reuse it do not recompute it."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
