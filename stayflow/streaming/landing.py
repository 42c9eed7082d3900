"""Incremental ingestion of daily files from the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayflow.feeds import FEEDS, Feed
from stayflow.operators.combine import union_by_name
from stayflow.plans.daily import BOTH_TABLES, run_feeds
from stayflow.plans.load import DestinationFactory
from stayflow.session import run_concurrently
from stayflow.sinks.warehouse import FeedTable
from stayflow.sources.lines import scanned_file_name
from stayflow.storage import join
from stayflow.streaming.base import (
    UNLIMITED_FILE_AGE,
    run_available_now,
    foreach_batch_writer,
)
from stayflow.targets import Targets

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
FILES_PER_BATCH = 1000


def ingest_landing(
    spark: SparkSession,
    landing: str,
    targets: Targets,
    feeds: Sequence[Feed] = FEEDS,
    files_per_batch: int = FILES_PER_BATCH,
    into: Sequence[DestinationFactory] = BOTH_TABLES,
) -> None:
    """Load, archive and retire each daily file that has landed since the last call, exactly once.

    Each feed has its own stream and checkpoint, so a bad file does not block other feeds. The stream contains only
    the names of new files. Each micro-batch reads those files the same way as the daily job, so large files are
    still split across tasks and duplicates are still detected per file.
    """

    def ingest_feed(feed: Feed) -> None:
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
            "ignoreMissingFiles": True,
        }
        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        file_names_df = reader.load(
            join(landing, f"{feed.name}-*.csv"), **options
        ).select(scanned_file_name())

        def process_batch(batch_df: DataFrame, _: int) -> None:
            run_feeds(
                spark,
                landing,
                targets,
                [feed],
                names={row[0] for row in batch_df.collect()},
                into=into,
            )

        try:
            run_available_now(
                spark,
                targets,
                **{
                    f"landing_{feed.name}": foreach_batch_writer(
                        file_names_df, process_batch
                    )
                },
            )
        finally:
            # Loaded files have been retired, so anything left still needs processing: a corrected file whose name the
            # stream has already seen, a folder that was completed later, or a file blocked by a failed batch.
            run_feeds(spark, landing, targets, [feed], into=into)

    run_concurrently(spark, ingest_feed, feeds)


def summarize_loaded_records(
    spark: SparkSession, targets: Targets, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the row count and the first and last feed date for each record ID in the feeds' warehouse tables."""
    records_df = union_by_name(
        FeedTable(spark, targets.warehouse, feed)
        .read()
        .select(
            lit(feed.name).alias("feed"), col(feed.key).alias("record_id"), "feed_date"
        )
        for feed in feeds
    )
    return records_df.groupBy("feed", "record_id").agg(
        count("*").alias("loaded_rows"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )
