"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.location import Location, TemporaryFolder
from ledgerhawk.plans.parallelism import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, TemporaryFolder] = {}
_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return Location(spark, folder)
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    temp_folder = TemporaryFolder(Location(spark, f"file://{tempfile.gettempdir()}"))
    sc.setCheckpointDir(str(temp_folder))
    return temp_folder


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique scratch location. Its data is retained until scratch space is released."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _app_scratch_folders:
            _app_scratch_folders[app_id] = TemporaryFolder(get_checkpoint_folder(spark))
        return Location(spark, f"{_app_scratch_folders[app_id]}/{uuid.uuid4().hex}")


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space now instead of at exit.

    Long-lived sessions can call this between jobs, provided that the results of earlier jobs
    have already been consumed.
    """
    with _lock:
        if folder := _app_scratch_folders.pop(spark.sparkContext.applicationId, None):
            folder.remove()
