"""Running booking totals per city and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from stayflow.sinks.versions import VersionedTable
from stayflow.storage import join
from stayflow.streaming.base import (
    run_available_now,
    foreach_batch_writer,
    read_feed_stream,
)
from stayflow.streaming.seen import SeenRowStore
from stayflow.targets import Targets

ALLOWED_LATENESS_DAYS = 7
CITY_TOTALS_SCHEMA = columns(
    booking_day=DATE,
    city_id=STRING,
    on_time_rows=BIGINT,
    on_time_revenue=DOUBLE,
    late_rows=BIGINT,
)


def update_city_totals(
    spark: SparkSession,
    source_dir: str,
    listing_cities_df: DataFrame,
    targets: Targets,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new bookings from ``source_dir`` to the stored totals and return the updated totals.

    Each distinct usable row is counted once per feed date, regardless of arrival order. Rows delivered more than
    ``ALLOWED_LATENESS_DAYS`` after the booking day are counted as late and excluded from revenue.
    ``listing_cities_df`` must have one ``city_id`` per ``listing_id``.
    """
    totals_table = VersionedTable(
        spark, join(targets.warehouse, "city_daily_bookings"), CITY_TOTALS_SCHEMA
    )
    seen_bookings = SeenRowStore(
        spark, join(targets.state, "counted_bookings"), BOOKINGS.row_schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = seen_bookings.add(batch_df, batch_id)
        increments_df = (
            _aggregate_by_listing(new_df)
            .join(listing_cities_df, "listing_id", "left")
            .select(*CITY_TOTALS_SCHEMA.names)
        )
        sum_exprs = (
            F.sum(metric).alias(metric) for metric in CITY_TOTALS_SCHEMA.names[2:]
        )
        totals_table.commit(
            batch_id,
            totals_table.latest(before=batch_id)
            .union(increments_df)
            .groupBy(*CITY_TOTALS_SCHEMA.names[:2])
            .agg(*sum_exprs),
        )

    bookings_df = read_feed_stream(spark, BOOKINGS, source_dir, files_per_batch).filter(
        BOOKINGS.is_usable()
    )
    run_available_now(
        spark,
        targets,
        city_daily_bookings=foreach_batch_writer(bookings_df, process_batch),
    )
    return totals_table.latest()


def _aggregate_by_listing(bookings_df: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per listing and day so that high-volume listings do not skew the join."""
    is_late = datediff("feed_date", stays.booking_day()) > ALLOWED_LATENESS_DAYS
    return bookings_df.groupBy(
        "listing_id", stays.booking_day().alias("booking_day")
    ).agg(
        count_if(~is_late).alias("on_time_rows"),
        F.sum(when(is_late, 0.0).otherwise(col("price"))).alias("on_time_revenue"),
        count_if(is_late).alias("late_rows"),
    )
