"""Shared helpers for streaming jobs: the file source, the trigger and skew-tolerant deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from stayflow.feeds import Feed
from stayflow.session import default_settings, run_concurrently
from stayflow.storage import join
from stayflow.targets import Targets

# By default, the file source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Applied unless overridden in the session. RocksDB keeps state on disk because it outgrows the heap, and no job
# needs no-data micro-batches.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_feed_stream(
    spark: SparkSession, feed: Feed, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's rows from the Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(feed.row_schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation collapses
    duplicates before the shuffle. A row is new if the first and last batch containing it are the same.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_available_now(
    spark: SparkSession, targets: Targets, **writers: DataStreamWriter
) -> None:
    """Run the writers concurrently until all available data is processed. Each keyword names its checkpoint.

    A failed query does not stop the others; its error is raised after all queries have terminated.
    """
    queries = []
    try:
        # A query copies the session config when it starts, so the defaults are only needed during startup.
        with default_settings(spark, STREAM_DEFAULTS):
            for name, writer in writers.items():
                checkpoint_dir = join(targets.state, "checkpoints", name)
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
        run_concurrently(spark, lambda query: query.awaitTermination(), queries)
    finally:
        for query in queries:
            query.stop()
