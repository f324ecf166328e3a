"""Shared streaming infrastructure: job directories, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptally.session import using_settings
from shoptally.sources.storage import (
    Folder,
    empty_dataframe,
    read_parquet,
    overwrite_table,
)

# Stored events are grouped into id ranges of this size; a batch reads only the ranges it touches.
IDS_PER_RANGE = 2**20

# These jobs can never evict state, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and output in one directory.

    On restart, Spark retries the unfinished batch with the same batch id. ``publish`` must be
    idempotent so that no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including stateful ones."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output with one micro-batch of the stream returned by ``prepare``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the published output."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Resume from the checkpoint, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.publish)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )
        with using_settings(self.spark, _STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class BatchTable:
    """A table partitioned by batch id, in which a retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        Folder(spark, path).create()

    def append(
        self, df: DataFrame, batch_id: int, folder_by: str | None = None
    ) -> None:
        """Write one batch, optionally subpartitioned by the ``folder_by`` column."""
        overwrite_table(df, f"{self._path}/stream_batch={batch_id}", folder_by)

    def read(self) -> DataFrame:
        """Read all rows, with each row's batch id in ``stream_batch``."""
        return read_parquet(
            self._spark, self._path, f"{self._schema}, stream_batch bigint"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        if not Folder(self._spark, self._path).has(f"stream_batch={batch_id}"):
            return empty_dataframe(self._spark, self._schema)
        return read_parquet(
            self._spark, f"{self._path}/stream_batch={batch_id}", self._schema
        )
