"""Run streaming jobs so that each micro-batch is committed exactly once."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.books import Books, Step
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.table import Table

# Keys are never evicted from the state store, so use RocksDB to keep it on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Base class for jobs that process a stream in micro-batches.

    The checkpoint is stored in the `Books` folder under the job's `name` and must stay with those
    tables. On restart Spark replays the last batch, which is skipped if its `Step` has
    already been committed.
    """

    name: ClassVar[str]
    # Each batch adds small folders to the partitions it writes; compact once this many accumulate.
    compact_every = 16

    def __init__(self, books: Books, stream: DataFrame):
        self.books, self.stream = books, stream

    def process(self, batch: DataFrame) -> list[Table]:
        """Process a materialized batch and return the updated tables."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        raise NotImplementedError

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at an `interval` like '1 minute'."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            idempotency_key = Step(self.name, batch_id)
            with scratch_scope(self.books.spark):
                # The state store requires every batch to be read exactly once, even on a replay.
                rows = materialize(batch, self.books.spark)
                if not self.books.has_committed(idempotency_key):
                    tables = self.process(rows)
                    compacted = (
                        table.compacted(self.compact_every, self.name)
                        for table in tables
                    )
                    self.books.commit(*compacted, step=idempotency_key)

        writer = (
            self.stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                str(self.books.folder / "_checkpoints" / self.name),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
        )
        with _apply_state_defaults(self.books.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
