"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans.iteration import session_settings
from linkloom.plans.scratch import store, temporary_tables

STREAM_SETTINGS = {
    # Use RocksDB because state can outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # No job waits for the watermark before emitting, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under `folder`.

    After a restart, Spark may replay the last micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        Without a `trigger_interval`, the query processes all available data and stops. `partitions`
        overrides the session's shuffle partitions; the state store keeps the count from the first run.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        with session_settings(self.spark, STREAM_SETTINGS | shuffle_settings):
            return writer.start()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            # Materialize stateful batches, even on replay: state only advances if the batch is fully computed once.
            self.apply(
                store(batch_df).frame if self.output_mode == "update" else batch_df,
                batch_id,
            )
