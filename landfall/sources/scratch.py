"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import re
import tempfile

from pyspark.sql import SparkSession

from landfall.errors import SettingError
from landfall.sources import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    current_dir = spark.sparkContext.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise SettingError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="landfall-")
    if not current_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint directory, deleted when the application exits."""
    return paths.create_session_temp_folder(
        spark, ensure_checkpoint_dir(spark), "landfall"
    )
