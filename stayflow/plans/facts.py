"""Jobs that read the fact tables and reload corrected files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from stayflow.feeds import FEEDS, Feed
from stayflow.functions.numbers import is_finite
from stayflow.operators.combine import union_by_name
from stayflow.plans.daily import BOTH_TABLES, run_feeds
from stayflow.plans.load import DestinationFactory, fact_table
from stayflow.schemas import BIGINT, DATE, STRING, columns
from stayflow.sinks.archive import archived_contents
from stayflow.sinks.warehouse import FactTable
from stayflow.sources.literals import create_local_df
from stayflow.storage import Storage
from stayflow.targets import Targets

ARCHIVE_REPORT_SCHEMA = columns(
    feed=STRING, feed_date=DATE, action=STRING, archive_bytes=BIGINT
)


def union_fact_tables(
    spark: SparkSession, targets: Targets, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the feeds' fact tables, with the table name in a leading ``fact_table`` column. Missing columns are null."""
    return union_by_name(
        FactTable(spark, targets, feed)
        .declared()
        .select(lit(feed.fact.table).alias("fact_table"), "*")
        for feed in feeds
    )


def reload_corrections(
    spark: SparkSession,
    landing_dir: str,
    targets: Targets,
    feeds: Sequence[Feed] = FEEDS,
    into: Sequence[DestinationFactory] = BOTH_TABLES,
) -> DataFrame:
    """Load the landed files, each fully replacing any earlier file of the same name, and report on every archived date.

    ``action`` is kept (no file landed), added, unchanged (an identical file landed) or replaced. Each date's
    ``quarantined_rows``, ``loaded_rows`` and ``loaded_total`` (the sum of finite prices, amounts or ratings) are
    read from the fact table and its quarantine. ``archive_bytes`` is the uncompressed size of the archive.
    """

    def snapshot_archive() -> dict:
        contents_by_feed = {
            feed.name: archived_contents(spark, feed, targets.archive) for feed in feeds
        }
        return {
            (feed_name, feed_date): content
            for feed_name, by_date in contents_by_feed.items()
            for feed_date, content in by_date.items()
        }

    Storage(spark).make_folder(targets.archive)
    previous_snapshot = snapshot_archive()
    landed_keys = {
        (row.feed, row.feed_date)
        for row in run_feeds(spark, landing_dir, targets, feeds, into=into).collect()
    }

    def classify_action(file_key: tuple, content) -> str:
        if file_key not in landed_keys:
            return "kept"
        if file_key not in previous_snapshot:
            return "added"
        return "unchanged" if content == previous_snapshot[file_key] else "replaced"

    report_rows = [
        (*file_key, classify_action(file_key, content), content.size)
        for file_key, content in snapshot_archive().items()
    ]
    summary_df = union_by_name(
        _summarize_fact_table(spark, targets, feed) for feed in feeds
    )
    metric_cols = [
        zeroifnull(name).alias(name)
        for name in ("quarantined_rows", "loaded_rows", "loaded_total")
    ]
    report_df = create_local_df(spark, report_rows, ARCHIVE_REPORT_SCHEMA).join(
        summary_df, ["feed", "feed_date"], "left"
    )
    return report_df.select(
        "feed", "feed_date", "action", *metric_cols, "archive_bytes"
    )


def _summarize_fact_table(
    spark: SparkSession, targets: Targets, feed: Feed
) -> DataFrame:
    destination = fact_table(spark, targets, feed)
    finite_value = when(is_finite(feed.measure), col(feed.measure)).otherwise(0.0)
    combined_df = union_by_name(
        [
            destination.table.read().select("feed_date", finite_value.alias("value")),
            destination.quarantine.read(),
        ]
    )
    return combined_df.groupBy(lit(feed.name).alias("feed"), "feed_date").agg(
        count_if(isnull("value")).alias("quarantined_rows"),
        count("value").alias("loaded_rows"),
        F.sum("value").alias("loaded_total"),
    )
