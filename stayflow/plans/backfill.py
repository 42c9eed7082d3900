"""Idempotent, resumable backfills across multiple feed dates."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from stayflow.feeds import Feed
from stayflow.functions.dates import date_in
from stayflow.functions.numbers import is_finite
from stayflow.operators.combine import union_by_name
from stayflow.plans.load import feed_table, validate_and_load
from stayflow.sinks.ledger import Ledger
from stayflow.sinks.warehouse import DailyTable
from stayflow.storage import join
from stayflow.targets import Targets


def get_backfill_ledger(spark: SparkSession, targets: Targets, feed: Feed) -> Ledger:
    """Return the ledger of dates whose quarantine and warehouse writes both completed, with their input row counts."""
    return Ledger(spark, join(targets.state, "backfill", feed.name))


def get_feed_dates(df: DataFrame) -> list[date]:
    """Return the distinct feed dates in ascending order."""
    return sorted(row.feed_date for row in df.select("feed_date").distinct().collect())


def backfill(
    df: DataFrame,
    feed: Feed,
    feed_dates: Collection[date],
    targets: Targets,
    rerun: bool = False,
    table: DailyTable | None = None,
) -> list[date]:
    """Load the pending ``feed_dates``, or all of them if ``rerun`` is set, and return the dates loaded.

    All dates are processed in one job and marked complete only after both writes succeed. Each write overwrites
    only its own dates, so restarts and reruns never lose or duplicate rows. ``table`` overrides the feed's
    warehouse table and must have the same overwrite semantics.
    """
    spark = df.sparkSession
    ledger = get_backfill_ledger(spark, targets, feed)
    pending_dates = sorted(
        set(feed_dates) if rerun else set(feed_dates) - ledger.finished().keys()
    )
    if pending_dates:
        ledger.reopen(pending_dates)
        destination = feed_table(spark, targets, feed)
        counts_by_date = validate_and_load(
            df.filter(date_in(pending_dates)),
            replace(destination, table=table or destination.table),
            pending_dates,
        )
        ledger.finish(
            {
                feed_date: counts.rows_read
                for feed_date, counts in counts_by_date.items()
            }
        )
    return pending_dates


def summarize_targets(spark: SparkSession, feed: Feed, targets: Targets) -> DataFrame:
    """Count quarantined and loaded rows per ``feed_date``, and sum the feed's finite monetary amounts, if any."""
    destination = feed_table(spark, targets, feed)
    quarantined_df = destination.quarantine.read().select("feed_date")
    loaded_df = destination.table.read().withColumn("is_loaded", lit(True))
    agg_exprs = [
        count_if(isnull("is_loaded")).alias("quarantined_rows"),
        count("is_loaded").alias("loaded_rows"),
    ]
    if feed.money:
        finite_amount = when(is_finite(feed.money), col(feed.money)).otherwise(0.0)
        agg_exprs.append(F.sum(finite_amount).alias(f"loaded_{feed.money}"))
    return (
        union_by_name([quarantined_df, loaded_df]).groupBy("feed_date").agg(*agg_exprs)
    )
