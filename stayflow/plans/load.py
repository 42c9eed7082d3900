"""Shared step for all per-date loads: quarantine invalid rows, then write valid rows to the target table."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.feeds import Feed
from stayflow.operators.gate import accepted, count_rows_by_feed_date, rejected
from stayflow.operators.rules import Rule
from stayflow.session import default_settings
from stayflow.sinks.quarantine import DailyQuarantine
from stayflow.sinks.warehouse import DailyTable, FactTable, FeedTable, facts_folder
from stayflow.targets import Targets


@dataclass(frozen=True)
class Destination:
    """A target table, its validation rules, and the quarantine for invalid rows."""

    table: DailyTable
    rules: Sequence[Rule]
    quarantine: DailyQuarantine


DestinationFactory = Callable[[SparkSession, Targets, Feed], Destination]


def feed_table(spark: SparkSession, targets: Targets, feed: Feed) -> Destination:
    """Build the destination for the feed's warehouse table, which includes derived columns."""
    quarantine = DailyQuarantine(spark, targets.quarantine, feed)
    return Destination(
        FeedTable(spark, targets.warehouse, feed), feed.rules, quarantine
    )


def fact_table(spark: SparkSession, targets: Targets, feed: Feed) -> Destination:
    """Build the destination for the feed's fact table, which also enforces NOT NULL constraints."""
    quarantine = DailyQuarantine(
        spark, facts_folder(targets.quarantine), feed, feed.fact.table
    )
    return Destination(FactTable(spark, targets, feed), feed.fact_rules, quarantine)


@dataclass(frozen=True)
class ValidationCounts:
    """Validation row counts for one feed date, including duplicates."""

    rows_read: int = 0
    invalid_rows: int = 0

    @property
    def passing_rows(self) -> int:
        return self.rows_read - self.invalid_rows


@contextmanager
def parsed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache parsed CSV rows for the count and all writes. Partitions lost with an executor are parsed again.

    Cache compression is disabled: IDs and timestamps compress poorly, and it costs almost as much as parsing.
    """
    with default_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def quarantine_invalid_rows(
    rows: DataFrame,
    rules: Sequence[Rule],
    quarantine: DailyQuarantine,
    feed_dates: Iterable[date] = (),
) -> dict[date, ValidationCounts]:
    """Overwrite the quarantine for every date in ``rows`` and in ``feed_dates``, which may include empty deliveries."""
    counts_by_date = dict.fromkeys(feed_dates, ValidationCounts())
    for row in count_rows_by_feed_date(rows, rules).collect():
        counts_by_date[row.feed_date] = ValidationCounts(
            row.rows_read, row.invalid_rows
        )
    quarantine.write(
        rejected(rows, rules),
        {
            feed_date: counts.invalid_rows
            for feed_date, counts in counts_by_date.items()
        },
    )
    return counts_by_date


def validate_and_load(
    rows: DataFrame, destination: Destination, feed_dates: Iterable[date] = ()
) -> dict[date, ValidationCounts]:
    """Quarantine the invalid rows and write the valid rows to the table. The load fails if either write fails."""
    counts_by_date = quarantine_invalid_rows(
        rows, destination.rules, destination.quarantine, feed_dates
    )
    valid_row_counts = {
        feed_date: counts.passing_rows for feed_date, counts in counts_by_date.items()
    }
    destination.table.write(accepted(rows, destination.rules), valid_row_counts)
    return counts_by_date
