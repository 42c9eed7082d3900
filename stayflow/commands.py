"""CLI commands. Each function's name, parameters and docstring define its subcommand, arguments and help text."""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.feeds import BOOKINGS, PAYMENTS, Feed
from stayflow.functions.dates import date_in
from stayflow.plans import (
    backfill,
    daily,
    dimensions,
    facts,
    history,
    merges,
    refresh,
    replay,
)
from stayflow.plans.load import fact_table, feed_table
from stayflow.plans.reconcile import reconcile as reconcile_targets
from stayflow.plans.release import reprocess_quarantine
from stayflow.quality.landing import check_headers, find_malformed_records
from stayflow.queries import QUERIES
from stayflow.schemas import CALENDAR_DAYS, LISTINGS
from stayflow.sources.records import read_folder_records
from stayflow.sources.tables import Tables
from stayflow.storage import join
from stayflow.streaming.city_totals import update_city_totals
from stayflow.streaming.landing import ingest_landing
from stayflow.streaming.matching import PaymentMatcher
from stayflow.streaming.payments import forward_new_payments
from stayflow.streaming.ratings import update_listing_ratings
from stayflow.targets import Targets

Days = list[date] | None


def headers(spark: SparkSession, landing: str) -> DataFrame:
    """Check the header of every file in the landing folder."""
    return check_headers(read_folder_records(spark, landing))


def malformed(spark: SparkSession, landing: str) -> DataFrame:
    """List malformed landing records that a load would pad, truncate or parse as nulls."""
    return find_malformed_records(read_folder_records(spark, landing))


def load(
    spark: SparkSession, feed: Feed, source: str, days: Days, targets: Targets
) -> DataFrame:
    """Load one feed's daily files into the warehouse, quarantining invalid rows."""
    return daily.load_feed(spark, feed, source, targets, days)


def run(
    spark: SparkSession, landing: str, feeds: list[Feed], days: Days, targets: Targets
) -> DataFrame:
    """Load all feeds' landing files into the feed and fact tables, then archive them and clear them from landing."""
    return daily.run_feeds(spark, landing, targets, feeds, days)


def reload(
    spark: SparkSession, landing: str, feeds: list[Feed], targets: Targets
) -> DataFrame:
    """Process the landing files, then report whether each archived date was replaced and what it now contains."""
    return facts.reload_corrections(spark, landing, targets, feeds)


def release(spark: SparkSession, feeds: list[Feed], targets: Targets) -> DataFrame:
    """Reprocess corrected rows from the fact tables' quarantine."""
    return reprocess_quarantine(spark, targets, feeds)


def ingest(
    spark: SparkSession, landing: str, feeds: list[Feed], targets: Targets
) -> None:
    """Load and archive each new landing file exactly once, then clear it from landing."""
    ingest_landing(spark, landing, targets, feeds)


def archive(
    spark: SparkSession, landing: str, feeds: list[Feed], targets: Targets
) -> None:
    """Archive the landing files and clear them from landing without loading them."""
    daily.archive_landing(spark, landing, targets, feeds)


def reconcile(
    spark: SparkSession,
    feeds: list[Feed],
    days: Days,
    feed_tables: bool,
    targets: Targets,
) -> DataFrame:
    """Reconcile the fact tables and their quarantine against the archived files."""
    return reconcile_targets(
        spark, targets, feeds, days, feed_table if feed_tables else fact_table
    )


def rebuild(spark: SparkSession, feed: Feed, targets: Targets) -> DataFrame:
    """Rebuild a feed's fact table from the archive."""
    return replay.replay_archive(spark, feed, targets)


def refresh_tables(
    spark: SparkSession,
    landing: str,
    data_dir: str,
    feeds: list[Feed],
    targets: Targets,
) -> None:
    """Refresh the stored tables from the archive, the dimension folders and the landing folder."""
    refresh.refresh_tables(spark, landing, targets, data_dir, feeds)


def load_history(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    days: Days,
    rerun: bool,
    targets: Targets,
) -> DataFrame:
    """Backfill a feed from its stored history, skipping completed dates by default."""
    history_df = Tables(spark, data_dir).delivered(feed)
    backfill.backfill(
        history_df, feed, days or backfill.get_feed_dates(history_df), targets, rerun
    )
    return backfill.summarize_targets(spark, feed, targets)


def load_facts(
    spark: SparkSession, feed: Feed, data_dir: str, days: Days, targets: Targets
) -> DataFrame:
    """Append a feed's stored history to its fact table, optionally filtered to the given dates."""
    history_df = Tables(spark, data_dir).delivered(feed)
    return history.load_facts(
        history_df.filter(date_in(days)) if days else history_df, feed, targets
    )


def merge_payments(
    spark: SparkSession, source: str, data_dir: str, targets: Targets
) -> DataFrame:
    """Merge landed payment files into the current payments table, initializing it from stored history if needed."""
    if not merges.current_payments_table(spark, targets).exists():
        merges.initialize_current_payments(
            Tables(spark, data_dir).delivered(PAYMENTS), targets
        )
    return merges.merge_landed_payments(spark, source, targets)


def declare_dimensions(spark: SparkSession, targets: Targets) -> DataFrame:
    """Register external tables over the warehouse's dimension folders and profile their columns."""
    return dimensions.describe_dimension_tables(spark, targets)


def extend_calendar(spark: SparkSession, data_dir: str, targets: Targets) -> DataFrame:
    """Extend the calendar dimension to cover the bookings' date range."""
    bookings_df = Tables(spark, data_dir).delivered(BOOKINGS)
    return dimensions.fill_calendar_gaps(
        bookings_df, join(targets.dimensions, CALENDAR_DAYS.name)
    )


def sql(spark: SparkSession, statement: str, targets: Targets) -> DataFrame:
    """Run a Spark SQL statement on the warehouse's fact and dimension tables."""
    return dimensions.query_warehouse(spark, targets, statement)


def stream_cities(
    spark: SparkSession, bookings: str, data_dir: str, targets: Targets
) -> DataFrame:
    """Update the daily totals per city with new bookings."""
    return update_city_totals(
        spark, bookings, Tables(spark, data_dir).dimension(LISTINGS, "city_id"), targets
    )


def stream_payments(spark: SparkSession, payments: str, targets: Targets) -> DataFrame:
    """Deduplicate incoming payments and forward those not seen before."""
    return forward_new_payments(spark, payments, targets)


def stream_matches(
    spark: SparkSession, bookings: str, payments: str, end_waits: bool, targets: Targets
) -> DataFrame:
    """Match incoming bookings and payments."""
    matcher = PaymentMatcher(spark, targets)
    matcher.update(bookings, payments)
    if end_waits:
        matcher.end_waits()
    return matcher.read()


def stream_ratings(spark: SparkSession, reviews: str, targets: Targets) -> DataFrame:
    """Update the listing ratings with new reviews."""
    return update_listing_ratings(spark, reviews, targets)


def query(
    spark: SparkSession, name: str, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Run a load, audit, report or model on the stored tables. Without targets, any writes are temporary."""
    query_fn = QUERIES[name]
    accepts_targets = "targets" in inspect.signature(query_fn).parameters
    return (
        query_fn(spark, data_dir, targets=targets)
        if accepts_targets
        else query_fn(spark, data_dir)
    )


def queries() -> None:
    """List the available queries."""
    width = max(map(len, QUERIES))
    for name, query_fn in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (
    headers,
    malformed,
    load,
    run,
    reload,
    release,
    ingest,
    archive,
    reconcile,
    rebuild,
    refresh_tables,
    load_history,
    load_facts,
    merge_payments,
    declare_dimensions,
    extend_calendar,
    sql,
    stream_cities,
    stream_payments,
    stream_matches,
    stream_ratings,
    query,
    queries,
)
