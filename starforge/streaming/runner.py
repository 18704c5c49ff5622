"""Shared file source, sinks and startup logic for the streaming jobs.

A job stores its checkpoint and tables in one folder. Restarting it on that folder resumes from the
checkpoint with exactly-once semantics. No job sets a watermark, because lines and responses must
be processed however late they arrive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starforge.schemas import TABLES
from starforge.session import scoped_settings
from starforge.sources.versioned import AppendLog, KeyedTable
from starforge.storage.files import join_path

BYTES_PER_BATCH = 64 * 1024**3

# State never expires and would outgrow the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session's settings at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, with a ``read`` callable that returns its output table.

    The number of state partitions is fixed when the job first starts. It defaults to the cluster's
    core count, since every partition is loaded and committed in every micro-batch.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, interval: str = "1 minute", partitions: int | None = None
    ) -> StreamingQuery:
        """Process new files at the given trigger interval until the returned query is stopped."""
        return self._start(partitions, processingTime=interval)

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all available files, then stop."""
        self._start(partitions, availableNow=True).awaitTermination()

    def _start(self, partitions: int | None, **trigger) -> StreamingQuery:
        partitions = partitions or self.spark.sparkContext.defaultParallelism
        settings = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
        with _QUERY_START_LOCK, scoped_settings(self.spark, settings):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=join_path(self.folder, "checkpoint")
            )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate of a hot key to one task, whereas partial
    aggregation combines duplicates before the shuffle. A key is new if it has been seen in only
    one batch. Requires update output mode.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def commit_batch(table: AppendLog, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently commit a micro-batch as table version ``batch_id + 1``."""
    if not table.commit(batch_df, batch_id + 1):
        # Already committed, but the batch must still run to rebuild the streaming state.
        batch_df.write.format("noop").mode("append").save()


def create_upsert_job(
    aggregated_df: DataFrame, folder: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts a streaming aggregate's changed rows into ``<folder>/table``."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, join_path(folder, "table"), aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: commit_batch(table, batch_df, batch_id)
    )
    return StreamJob(spark, folder, writer, table.read)
