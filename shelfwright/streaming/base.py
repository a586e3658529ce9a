"""Shared infrastructure for streaming jobs: output folder, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwright.session import configured
from shelfwright.sinks.versions import Run, publish_table
from shelfwright.streaming.sightings import filter_new_events

# Streaming state retains every ID seen, so it would outgrow the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Table writes
    are idempotent per batch tag, so a job recreated on the same folder neither loses nor
    duplicates data.
    """

    # Tables the job reads as streams, in the order `start` expects them.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, **parameters: object):
        self.spark = spark
        self.folder = folder
        # Static inputs are preprocessed and materialized once to avoid recomputing them for every batch.
        self._prepared = Run(
            spark, folder, "prepared", job=type(self).__name__, **parameters
        )

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, e.g. `"1 minute"`.

        Without an interval, the query processes all available data and stops. State is kept in RocksDB
        unless the session configures another store. `partitions` sets the number of state partitions
        and defaults to the session's shuffle partitions. Neither the store nor the partition count can
        change after the first start.
        """
        writer = (
            self._transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        state_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        with configured(self.spark, state_conf | shuffle_conf):
            return writer.start()

    def publish(self) -> DataFrame:
        """Publish the current `result` to the job's folder as a plain table for downstream readers."""
        return publish_table(self.result(), self.folder, "result")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for the stateful plan. That plan is fixed by now, so AQE can be re-enabled.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self._write(batch, f"batch-{batch_id}")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    @abstractmethod
    def _transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def _write(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch so it is computed only once for all of its output tables."""
    batch.persist()
    try:
        # A join may skip one side when the other is empty, but state is committed only on a full read.
        batch.write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def cached_new_events(batch: DataFrame, id_column: str) -> Iterator[DataFrame]:
    """Cache and yield the new events in a batch produced by `with_seen_keys`."""
    with cached(batch), cached(filter_new_events(batch, id_column)) as events:
        yield events
