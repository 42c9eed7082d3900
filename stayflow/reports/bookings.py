"""Booking reports: denormalized attributes, conversion funnel and stay patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    lit,
    when,
)

from stayflow.feeds import BOOKINGS, PAYMENTS, REVIEWS
from stayflow.functions import stays
from stayflow.functions.dates import is_weekend
from stayflow.operators.combine import lookup_join
from stayflow.operators.running import compute_exact_percentiles
from stayflow.schemas import (
    CALENDAR_DAYS,
    CITIES,
    COUNTRIES,
    GUESTS,
    LISTINGS,
    PROPERTY_TYPES,
)
from stayflow.scratch import materialize
from stayflow.sinks.warehouse import overwrite_table
from stayflow.sources.tables import Tables
from stayflow.targets import Targets

REVIEW_WINDOW_DAYS = 30


def booking_star(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Write and return one denormalized row per booking with its listing, location, guest and calendar attributes.

    Unmatched lookups yield nulls; the joins never drop or duplicate a booking.
    """
    tables = Tables(spark, data_dir)
    name_cols = {
        PROPERTY_TYPES: "property_type_name",
        CITIES: "city_name",
        COUNTRIES: "country_name",
    }
    listing_cols = ["host_id", "neighborhood", "number_of_bedrooms"]
    listings = tables.dimension(
        LISTINGS, *listing_cols, *(dimension.key for dimension in name_cols)
    )
    for dimension, name_col in name_cols.items():
        listings = lookup_join(
            listings, tables.dimension(dimension, name_col), dimension.key
        ).drop(dimension.key)
    guests = tables.dimension(GUESTS, "guest_name", "country", "joined_on")
    calendar = tables.dimension(CALENDAR_DAYS, "day_name", "month_name", "year_no")

    wide_df = tables.current(BOOKINGS).select(
        "booking_id",
        "listing_id",
        "guest_id",
        "booking_date",
        "price",
        stays.booking_day().alias("calendar_date"),
    )
    wide_df = lookup_join(wide_df, listings, "listing_id")
    wide_df = lookup_join(
        wide_df, guests.withColumnRenamed("country", "guest_country"), "guest_id"
    )
    wide_df = lookup_join(wide_df, calendar, "calendar_date").drop("calendar_date")
    return overwrite_table(
        wide_df, (targets or Targets.trial(spark)).warehouse, "booking_star"
    )


def booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's bookings at each successive funnel stage: booked, paid, stayed and reviewed.

    A booking is paid if it has any payment, stayed if its check-out date is on or before the latest feed date,
    and reviewed if its guest reviewed its listing within ``REVIEW_WINDOW_DAYS`` after check-out.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["guest_id", "listing_id"]
    as_of_date = tables.delivered(BOOKINGS).agg(F.max("feed_date")).scalar()
    paid_ids = (
        tables.current(PAYMENTS, "booking_id").distinct().withColumn("paid", lit(True))
    )
    reviews = tables.current(REVIEWS, *join_keys, "feed_date").dropna()
    # Each set is bounded by the number of calendar days, however many reviews a guest-listing pair has.
    review_days = reviews.groupBy(*join_keys).agg(
        collect_set("feed_date").alias("days")
    )
    bookings = tables.current(
        BOOKINGS, "booking_id", *join_keys, "booking_date", "check_out_time"
    ).select(
        "booking_id",
        *join_keys,
        stays.booking_month().alias("booking_month"),
        stays.check_out_day().alias("departure"),
    )
    has_review = exists(
        "days", lambda day: datediff(day, "departure").between(0, REVIEW_WINDOW_DAYS)
    )
    return (
        lookup_join(
            bookings.join(paid_ids, "booking_id", "left"), review_days, *join_keys
        )
        .withColumn("stayed", col("paid") & (col("departure") <= as_of_date))
        .withColumn("reviewed", col("stayed") & has_review)
        .groupBy("booking_month")
        .agg(
            count("*").alias("booked"),
            *(count_if(step).alias(step) for step in ("paid", "stayed", "reviewed")),
        )
    )


def stay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday bookings per property type on lead time, length of stay and price per guest."""
    tables = Tables(spark, data_dir)
    group_cols = ["property_type_id", "is_weekend_booking"]
    bookings = materialize(
        lookup_join(
            tables.current(BOOKINGS),
            tables.dimension(LISTINGS, "property_type_id"),
            "listing_id",
        ).select(
            "property_type_id",
            is_weekend(stays.booking_day()).alias("is_weekend_booking"),
            stays.lead_time_days().cast("double").alias("lead_days"),
            stays.stay_hours().alias("hours"),
            when(col("no_of_guests") > 0, stays.price_per_guest()).alias(
                "price_per_guest"
            ),
        )
    )
    totals = bookings.groupBy(*group_cols).agg(
        count("*").alias("booking_count"),
        avg("price_per_guest").alias("mean_price_per_guest"),
    )
    unpivoted = bookings.unpivot(group_cols, ["lead_days", "hours"], "measure", "value")
    output_stats = [("median", "lead_days"), ("median", "hours"), ("p90", "hours")]
    percentiles = (
        compute_exact_percentiles(
            unpivoted, [*group_cols, "measure"], "value", median=0.5, p90=0.9
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(when(col("measure") == measure, col(stat))).alias(
                    f"{stat}_{measure}"
                )
                for stat, measure in output_stats
            )
        )
    )
    property_types = tables.dimension(PROPERTY_TYPES, "property_type_name")
    return lookup_join(
        lookup_join(totals, percentiles, *group_cols),
        property_types,
        "property_type_id",
    ).select(
        *group_cols,
        "property_type_name",
        "booking_count",
        "median_lead_days",
        "median_hours",
        "p90_hours",
        "mean_price_per_guest",
    )
