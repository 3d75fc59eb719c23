"""Start streaming queries with idempotent writes to topics and tables, so replayed micro-batches add no duplicates."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitsift.sources import storage
from visitsift.sources.batch_tables import KeyedTable, SnapshotTable
from visitsift.sources.topics import Topic

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless the session is configured otherwise.

    Per-visit or per-user state outgrows the heap. RocksDB keeps it on disk and checkpoints only each batch's changes.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. ``name`` is unique across streams and, like ``number``, is stable across replays."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an interval such as ``"10 seconds"`` the query runs until stopped. Without one it processes all available
    input and terminates.
    """

    checkpoint: str
    every: str | None = None

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``process_batch`` must be idempotent, as a batch may be replayed after a crash."""
        run_id = storage.get_or_create_run_id(df.sparkSession, self.checkpoint)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    MicroBatch(batch_df, batch_id, f"{run_id}-{batch_id:08d}")
                )
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def publish(self, messages: DataFrame, topic: Topic) -> StreamingQuery:
        """Append a stream of ``payload`` rows to a topic."""
        return self._write_each_once(
            messages, lambda batch: topic.publish(batch.rows, batch.name)
        )

    def append(self, df: DataFrame, folder: str) -> StreamingQuery:
        """Append a stream to a directory of Parquet files."""
        spark = df.sparkSession
        storage.ensure_folder(spark, folder)
        return self._write_each_once(
            df,
            lambda batch: storage.write_once(
                spark, f"{folder}/{batch.name}", batch.rows.write.parquet
            ),
        )

    def maintain(
        self, aggregated_df: DataFrame, table: KeyedTable | SnapshotTable
    ) -> StreamingQuery:
        """Materialize a streaming aggregate: upsert changed rows into a keyed table, or overwrite a snapshot table."""
        self.reserve(aggregated_df.sparkSession, table.folder)
        output_mode = "update" if isinstance(table, KeyedTable) else "complete"
        return self._write_each_once(
            aggregated_df,
            lambda batch: table.commit(batch.rows, batch.number),
            output_mode,
        )

    def reserve(self, spark: SparkSession, folder: str) -> None:
        """Reserve ``folder`` for this stream. Batches from another checkpoint would restart at 0 and be skipped."""
        storage.reserve(
            spark,
            folder,
            f"the stream {storage.get_or_create_run_id(spark, self.checkpoint)}",
        )

    def _write_each_once(
        self,
        df: DataFrame,
        write_if_new: Callable[[MicroBatch], bool],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            if not write_if_new(batch):
                # The sink already has this batch, but Spark only commits state for a batch that is evaluated.
                batch.rows.write.format("noop").mode("append").save()

        return self.for_each_batch(df, process_batch, output_mode)
