"""Helpers for writing streams to keyed stores with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from phreatic.frames import without_scratch
from phreatic.sources.store import KeyedStore


@dataclass(frozen=True)
class StreamingJob:
    """The stream ``writers`` that maintain a table, and a ``table`` function that reads its current snapshot."""

    writers: Sequence[DataStreamWriter]
    table: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Process new files every ``interval`` until the returned queries are stopped."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def for_each_new_batch(
    updates_df: DataFrame,
    store: KeyedStore,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its ID, unless ``store`` has that version.

    As its last step, ``process_batch`` must write to the store with the batch ID as the version.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.version():
            with without_scratch():
                process_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated, or its state updates would be missing from the next batch.
            batch_df.write.format("noop").mode("append").save()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        process_batch_once
    )
    return writer.option("checkpointLocation", f"{store.folder}/checkpoint")


def upsert(updates_df: DataFrame, folder: str, keys: Sequence[str]) -> StreamingJob:
    """Build a job that upserts an update-mode stream into a store, keeping the latest row per key."""
    store = KeyedStore(
        updates_df.sparkSession, folder, updates_df.schema, keys, one_row_per_key=True
    )
    return StreamingJob(
        [for_each_new_batch(updates_df, store, store.replace)], store.read
    )
