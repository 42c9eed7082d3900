"""Cross-row data quality checks for bookings: late arrivals, overlapping stays and price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    posexplode,
    struct,
    when,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import utc_date
from stayflow.operators.combine import lookup_join
from stayflow.operators.hot_groups import (
    HOT_KEY_THRESHOLD,
    apply_with_skew_handling,
    find_hot_keys,
)
from stayflow.operators.running import compute_exact_percentiles, add_running_totals
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

MIN_BOOKINGS_FOR_MEDIAN = 5
OUTLIER_FACTOR = 5


def late_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay until each booking's first valid delivery, by booking day, to show when a day is complete."""
    arrival = struct("feed_date", stays.booking_day().alias("booking_day"))
    first_arrivals_df = (
        Tables(spark, data_dir)
        .delivered(BOOKINGS)
        .filter(BOOKINGS.is_valid())
        .groupBy("booking_id")
        .agg(F.min(arrival).alias("first"))
        .select("first.*")
    )
    delay_days = datediff("feed_date", "booking_day")
    return first_arrivals_df.groupBy("booking_day").agg(
        count("*").alias("booking_count"),
        count_if(delay_days <= 0).alias("on_time"),
        count_if(delay_days.between(1, 7)).alias("within_week"),
        count_if(delay_days.between(8, 30)).alias("within_month"),
        count_if(delay_days > 30).alias("over_month"),
        F.max(delay_days).alias("max_delay_days"),
    )


def double_bookings(
    spark: SparkSession, data_dir: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return current bookings that overlap other stays at the same listing, with the exact overlap count.

    A sweep line avoids a self-join: a stay's overlap count is the number of stays that start before it ends, minus
    those that have ended by the time it starts, minus itself. Both terms are running counts over the listing's
    timeline. Back-to-back stays do not overlap, and zero-length stays are excluded. Listings with more than
    ``hot_rows`` rows are split across tasks to mitigate skew.
    """
    tables = Tables(spark, data_dir)
    bookings = tables.current(
        BOOKINGS, "booking_id", "listing_id", "check_in_time", "check_out_time"
    )
    bookings = bookings.filter(col("check_in_time") < col("check_out_time"))
    hot_keys = find_hot_keys(tables.delivered(BOOKINGS), "listing_id", hot_rows)
    return apply_with_skew_handling(
        bookings, hot_keys, _count_overlaps, _count_overlaps_by_day
    ).filter(col("overlap_count") > 0)


def _count_overlaps(bookings: DataFrame) -> DataFrame:
    """Count overlaps with one window partition per listing. On equal timestamps, check-outs sort before check-ins."""
    events_df = bookings.select(
        "*", posexplode(array("check_out_time", "check_in_time")).alias("starts", "at")
    )
    running_window = (
        Window.partitionBy("listing_id")
        .orderBy("at", "starts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    started_count = F.sum("starts").over(running_window)
    ended_count = F.sum(1 - col("starts")).over(running_window)
    terms_df = events_df.withColumn(
        "term", when(col("starts") == 1, -ended_count).otherwise(started_count)
    )
    return terms_df.groupBy(*bookings.columns).agg(
        (F.sum("term") - 1).alias("overlap_count")
    )


def _count_overlaps_by_day(bookings: DataFrame) -> DataFrame:
    """Count overlaps for hot keys: aggregate per timestamp, compute running totals in daily buckets, and join back."""
    event_counts_df = (
        bookings.select(
            "listing_id",
            posexplode(array("check_in_time", "check_out_time")).alias("end", "at"),
        )
        .groupBy("listing_id", "at")
        .agg(
            count_if(col("end") == 0).alias("starts"),
            count_if(col("end") == 1).alias("ends"),
        )
    )
    timeline_df = add_running_totals(
        event_counts_df, ["listing_id"], utc_date("at"), "at", ["starts", "ends"]
    ).select(
        "listing_id",
        "at",
        struct(
            "starts_before", (col("ends_before") + col("ends")).alias("ends_so_far")
        ).alias("counts"),
    )
    joined_df = bookings
    for event_type in ("check_in", "check_out"):
        lookup_df = timeline_df.toDF(
            "listing_id", f"{event_type}_time", f"at_{event_type}"
        )
        joined_df = lookup_join(
            joined_df, lookup_df, "listing_id", f"{event_type}_time", how="inner"
        )
    overlap_count = (
        col("at_check_out.starts_before") - col("at_check_in.ends_so_far") - 1
    )
    return joined_df.select(*bookings.columns, overlap_count.alias("overlap_count"))


def booking_price_outliers(
    spark: SparkSession, data_dir: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return current bookings priced far from their listing's median nightly price, such as amounts sent in cents.

    The median is exact. Listings with more than ``hot_rows`` rows are split across tasks to mitigate skew.
    """
    tables = Tables(spark, data_dir)
    priced = (
        tables.current(BOOKINGS)
        .filter(stays.stay_nights() > 0)
        .select(
            "booking_id", "listing_id", stays.nightly_price().alias("nightly_price")
        )
    )
    hot_keys = find_hot_keys(tables.delivered(BOOKINGS), "listing_id", hot_rows)
    price = col("nightly_price")
    median = col("median_nightly_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price < median / OUTLIER_FACTOR, "low"
    )
    return (
        apply_with_skew_handling(
            priced, hot_keys, _add_medians, _add_medians_by_price_bucket
        )
        .withColumn("direction", direction)
        .filter(
            (col("value_count") >= MIN_BOOKINGS_FOR_MEDIAN) & isnotnull("direction")
        )
        .drop("value_count")
    )


def _add_medians(priced: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("listing_id")
    return priced.withColumns(
        {
            "value_count": count("*").over(listing_window),
            "median_nightly_price": F.median("nightly_price").over(listing_window),
        }
    )


def _add_medians_by_price_bucket(priced: DataFrame) -> DataFrame:
    medians_df = compute_exact_percentiles(
        priced, ["listing_id"], "nightly_price", median_nightly_price=0.5
    )
    return lookup_join(priced, materialize(medians_df), "listing_id", how="inner")
