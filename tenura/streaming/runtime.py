"""Shared source, checkpoint and trigger configuration for the streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenura.sources.schemas import DATASET_SCHEMAS, to_ddl
from tenura.sources.store import Store

# State never expires and would outgrow the heap, so keep it in RocksDB on the executors' disks.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming source for one dataset's incoming Parquet files.

    Attributes:
        path: the input folder, or a glob of folders.
        files_per_batch: maximum number of files per micro-batch; the rest are deferred to later batches.
        interval: the trigger interval, such as "1 minute". If unset, the job processes all
            available files and stops.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Return a streaming DataFrame with the dataset's declared schema."""
        reader = spark.readStream.schema(to_ddl(DATASET_SCHEMAS[dataset]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB settings that the session has not already set.

    A query copies the configuration when it starts, so the settings can be unset afterwards.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, source: Inbox, store: Store, name: str
) -> StreamingQuery:
    """Start a streaming query, checkpointing to the same store as its output."""
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    checkpoint = store.folder / "streams" / name / "checkpoint"
    with _use_rocksdb_state_store(store.spark):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )


def _sink_path(store: Store, name: str) -> str:
    return (store.folder / "streams" / name / "rows").path


def start_append_stream(
    df: DataFrame, source: Inbox, store: Store, name: str
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's log commits each batch atomically and exactly once."""
    writer = df.writeStream.format("parquet").option("path", _sink_path(store, name))
    return start(writer, source, store, name)


def read_committed_rows(store: Store, name: str) -> DataFrame:
    """Read all rows committed by `start_append_stream` under the given name."""
    return store.spark.read.parquet(_sink_path(store, name))
