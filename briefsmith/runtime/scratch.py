"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from briefsmith.errors import BriefsmithError
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise BriefsmithError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="briefsmith-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that exists for the lifetime of the application."""
    return filesystem.make_temporary_folder(spark, get_checkpoint_folder(spark), label)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so later actions do not recompute it."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_partitioned(frame: DataFrame, partition_col: str) -> DataFrame:
    """Materialize a DataFrame by `partition_col` so later reads can use partition pruning."""
    return save(
        frame,
        create_scratch_folder(frame.sparkSession, "copy"),
        partition_by=[partition_col],
    )
