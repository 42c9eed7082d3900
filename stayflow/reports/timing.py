"""Reports on booking pace before arrival and revenue restatements after the booking month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import month_start
from stayflow.operators.combine import lookup_join
from stayflow.operators.latest import max_row_per_key
from stayflow.schemas import LISTINGS
from stayflow.sources.tables import Tables

PACE_DAYS = (180, 90, 60, 30, 14, 7, 0)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookings and revenue at or above each lead-time threshold, per city and arrival month.

    Returns one row per ``city_id``, ``arrival_month`` and ``PACE_DAYS`` value. ``booked_share`` is the fraction
    of that month's bookings to date, so past months provide a baseline for upcoming ones.
    """
    tables = Tables(spark, data_dir)

    def build_pace_metrics(days_ahead: int) -> Column:
        meets_lead_time = col("lead_days") >= days_ahead
        return struct(
            lit(days_ahead).alias("days_ahead"),
            count_if(meets_lead_time).alias("booking_count"),
            F.sum(when(meets_lead_time, col("price")).otherwise(0.0)).alias("revenue"),
            (count_if(meets_lead_time) / count("*")).alias("booked_share"),
        )

    bookings = tables.current(BOOKINGS).select(
        "listing_id",
        "price",
        month_start(stays.check_in_day()).alias("arrival_month"),
        stays.lead_time_days().alias("lead_days"),
    )
    return (
        lookup_join(bookings, tables.dimension(LISTINGS, "city_id"), "listing_id")
        .groupBy("city_id", "arrival_month")
        .agg(array(*map(build_pace_metrics, PACE_DAYS)).alias("curve"))
        .select("city_id", "arrival_month", inline("curve"))
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue adjustments per booking month and feed month, to explain changes to closed periods.

    Each ``feed_month`` closes on the latest version of every booking as of month end. A new booking is added.
    A booking whose price or month changed since the previous close is reversed at its old values and added at
    its new ones. The last ``revenue_at_close`` of a ``booking_month`` is its current revenue.
    """
    usable_bookings = (
        Tables(spark, data_dir).delivered(BOOKINGS).filter(BOOKINGS.is_usable())
    )
    month_end_versions = max_row_per_key(
        usable_bookings.withColumn("feed_month", month_start("feed_date")),
        ["booking_id", "feed_month"],
        BOOKINGS.precedence,
    )
    entry = struct(stays.booking_month().alias("booking_month"), "price")
    previous_entry = lag(entry).over(
        Window.partitionBy("booking_id").orderBy("feed_month")
    )
    postings = (
        month_end_versions.select(
            "feed_month", entry.alias("added"), previous_entry.alias("reversed")
        )
        .filter(~col("added").eqNullSafe(col("reversed")))
        .unpivot("feed_month", ["added", "reversed"], "kind", "entry")
        .filter(isnotnull("entry"))
        .select("feed_month", "kind", "entry.*")
    )
    agg_exprs = []
    for kind in ("added", "reversed"):
        is_kind = col("kind") == kind
        agg_exprs.append(count_if(is_kind).alias(f"bookings_{kind}"))
        agg_exprs.append(
            F.sum(when(is_kind, col("price")).otherwise(0.0)).alias(f"revenue_{kind}")
        )
    cumulative_window = Window.partitionBy("booking_month").orderBy("feed_month")
    balances = {
        f"{metric}_at_close": F.sum(
            col(f"{metric}_added") - col(f"{metric}_reversed")
        ).over(cumulative_window)
        for metric in ("bookings", "revenue")
    }
    return (
        postings.groupBy("booking_month", "feed_month")
        .agg(*agg_exprs)
        .withColumns(balances)
    )
