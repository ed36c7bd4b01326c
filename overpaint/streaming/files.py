"""Shared streaming utilities: the file source, query startup and deduplication.

No job uses a watermark, because late rows must never be dropped. Each micro-batch cleans up its scratch space.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from overpaint.runtime import cached, session_defaults, temporary_scratch
from overpaint.sources import storage
from overpaint.sources.tables import write_parquet

# State grows with the number of keys, so store it on disk in RocksDB instead of on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark ignores a file that is a week older than the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A directory of incoming Parquet files, and the checkpoint directory that tracks a job's progress.

    ``every`` is the trigger interval, such as ``"30 seconds"``. Without it, the job processes the available files and
    stops.
    """

    location: str
    checkpoint: str
    files_per_batch: int = 10_000
    every: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        # The file source requires a directory or a glob, so a single file is passed as a glob that matches only it.
        single_file_glob = f"{self.location[:-1]}[{self.location[-1]}]"
        source_path = (
            single_file_glob if storage.is_file(spark, self.location) else self.location
        )
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(source_path)

    def append_to(self, stream_df: DataFrame, location: str) -> StreamingQuery:
        """Start appending a stream to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", location),
        )

    def append_each_batch(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        location: str,
    ) -> StreamingQuery:
        """Start writing each transformed micro-batch to its own directory, which is overwritten on replay."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(batch_df.sparkSession), cached(batch_df):
                write_parquet(transform(batch_df), f"{location}/batch={batch_id}")

        storage.create_if_absent(stream_df.sparkSession, f"{location}/_started")
        return self._start(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(write_batch)
        )

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start calling ``batch_fn`` on each micro-batch of new or updated rows. A restart may replay the last batch."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with temporary_scratch(batch_df.sparkSession):
                batch_fn(batch_df)

        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config on start, so the original values can be restored immediately.
        with session_defaults(spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.option("checkpointLocation", self.checkpoint).start()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer key, however late duplicates arrive. The state holds only the keys.

    Spark's streaming deduplication has no map-side combine, so duplicates are first reduced within each task.
    Otherwise a hot key would skew one shuffle partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
