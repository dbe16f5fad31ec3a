"""Helpers for reading tables as streams and running checkpointed queries that resume after a restart."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flatgauge.operators.tasks import pickle_module_by_value
from flatgauge.session import scoped_settings
from flatgauge.sources import files
from flatgauge.sources.schemas import LISTING_FEED_SCHEMA, PRICE_REQUESTS_SCHEMA, to_ddl
from flatgauge.sources.scratch import scratch_scope
from flatgauge.sources.tables import table_path
from flatgauge.sources.workspace import Workspace

pickle_module_by_value(__name__)

# Unless the session overrides these, state is stored on disk and each micro-batch uploads only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH_BYTES_PER_PARTITION = 32 << 20


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    With an ``interval``, such as "1 minute", the query polls for new files at that interval until it is stopped.
    Without one, it terminates after processing the files available at startup.

    A batch reads ``files_per_batch`` files or, by default, ``BATCH_BYTES_PER_PARTITION`` per shuffle partition.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def _deduplicate_within_batches(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def _deduplicate_partition(
    key: str, order: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first row per key in a partition, compacting the buffer whenever it doubles in size."""

    def compact(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(chunks).sort_by(order)
        return sorted_batch.take(
            np.unique(
                sorted_batch[key].dictionary_encode("encode").indices, return_index=True
            )[1]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [compact(buffer)]
    if buffer:
        yield compact(buffer)


def deduplicate_stream(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per key across the whole stream. Null keys are treated as equal.

    Spark's stateful deduplication looks up only the keys in a micro-batch, but keeps an arbitrary row for each. The
    batch is therefore first reduced to the row with the lowest ``order`` per key, before and after the shuffle.
    """
    deduplicate = partial(_deduplicate_partition, key, order)
    partitioned_df = df.mapInArrow(deduplicate, df.schema).repartition(key)
    return partitioned_df.mapInArrow(deduplicate, df.schema).dropDuplicates([key])


class Stream:
    """A streaming query in a workspace. Its progress and state are checkpointed under ``streams/<name>``."""

    def __init__(self, workspace: Workspace, name: str, pace: Pace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.name = name
        self.pace = pace

    def read_feed(self, data_dir: str) -> DataFrame:
        return self._read(data_dir, "listing_feed", LISTING_FEED_SCHEMA)

    def read_requests(self, data_dir: str) -> DataFrame:
        return self._read(data_dir, "price_requests", PRICE_REQUESTS_SCHEMA)

    def _read(self, data_dir: str, table: str, schema: Mapping[str, str]) -> DataFrame:
        if not files.exists(self.spark, table_path(data_dir, table)):
            raise FileNotFoundError(table_path(data_dir, table))
        reader = self.spark.readStream.schema(to_ddl(schema))
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            reader = reader.option(
                "maxBytesPerTrigger", n_partitions * BATCH_BYTES_PER_PARTITION
            )
        # The braces make the path a glob pattern, which unlike a plain path can also refer to a single file.
        return reader.parquet(table_path(data_dir, "{" + table + "}"))

    def first_deliveries(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate redelivered rows by key, however late they arrive.

        Streaming deduplication has no map-side step, so each task drops local duplicates before the shuffle.
        This prevents an endlessly redelivered message from overloading one state partition.
        """
        return df.mapInArrow(
            partial(_deduplicate_within_batches, key), df.schema
        ).dropDuplicates([key])

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.workspace.root}/streams/{self.name}"
        ).trigger(**trigger)
        defaults = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with scoped_settings(self.spark, defaults):
            return writer.start()

    def batch_writer(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``handler(batch_df, label)``. A batch replayed on restart has the same label."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, f"batch-{batch_id}")

        return df.writeStream.foreachBatch(process_batch)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> None:
        wait_for(self.start(self.batch_writer(df, handler)))

    def append(self, df: DataFrame) -> DataFrame:
        """Append each row exactly once to the table named after the stream, and return that table."""
        path = f"{self.workspace.root}/tables/{self.name}"
        wait_for(self.start(df.writeStream.format("parquet").option("path", path)))
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_current(self, aggregated_df: DataFrame) -> DataFrame:
        """Overwrite the table named after the stream with a small aggregate after each micro-batch, and return it."""
        table = self.workspace.table(self.name)

        def overwrite_table(batch_df: DataFrame, _: str) -> None:
            table.replace(batch_df)
            table.retire_own_versions()

        wait_for(
            self.start(
                self.batch_writer(aggregated_df, overwrite_table).outputMode("complete")
            )
        )
        return table.read_or_empty(aggregated_df.schema)


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, raising its exception if it failed. Always stop all queries on exit."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
