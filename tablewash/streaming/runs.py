"""Start streaming queries that can stop and resume from a checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewash.sinks.keyed_tables import KeyedTable
from tablewash.sinks.tables import Table

# Without a watermark, state is unbounded and would exhaust the heap, so use RocksDB unless the session overrides it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Streaming query configuration. Restarting from the same checkpoint neither loses nor duplicates input.

    Attributes:
        checkpoint: A shared folder for the query's progress and state.
        interval: The trigger interval, such as "1 minute". If None, the query processes the
            available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Append the stream's rows to a table with exactly-once semantics."""
        table.create_if_absent(stream.sparkSession, stream.schema)
        with self._writer(stream) as writer:
            return writer.format("parquet").toTable(table.name)

    def upsert_into(self, aggregates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the aggregates that changed in each micro-batch.

        They are totals rather than increments, so retrying a batch is idempotent.
        """
        table.create_if_absent(aggregates.sparkSession, aggregates.schema)
        with self._writer(aggregates) as writer:
            return (
                writer.outputMode("update")
                .foreachBatch(lambda batch_df, _: table.upsert(batch_df))
                .start()
            )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its ID. After a failure, it receives the same batch again."""
        with self._writer(stream) as writer:
            return writer.foreachBatch(handler).start()

    @contextmanager
    def _writer(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a configured writer, then restore the session config, since a query copies it on start."""
        conf = stream.sparkSession.conf
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
            yield (
                writer.trigger(processingTime=self.interval)
                if self.interval
                else writer.trigger(availableNow=True)
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
