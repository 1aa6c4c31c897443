"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import threading
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tenura.errors import MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tenura-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not shared_dir and not sc.master.startswith("local"):
                raise MissingInputError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(shared_dir or _local_temp_dir().name)
        return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame to avoid recomputing it on reuse."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
