"""Nightly occupancy and vacancy reports.

A stay covers the nights from its check-in date (inclusive) to its check-out date (exclusive). Stays are aggregated
by listing and date before windowing, so even the busiest listing's partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import date_range
from stayflow.schemas import LISTINGS
from stayflow.sources.tables import Tables

STAY_COLUMNS = ("listing_id", "check_in_time", "check_out_time")


def city_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stay, guest and occupied listing counts and the occupancy rate for each city and night with a stay.

    Each stay produces one check-in and one check-out event, regardless of its length. Running sums of these
    deltas give the nightly metrics, so only city-level totals are exploded to one row per night.
    """
    tables = Tables(spark, data_dir)
    listings = tables.dimension(LISTINGS, "city_id").dropna()
    stay_events = create_map(
        lit(1), stays.check_in_day(), lit(-1), stays.check_out_day()
    )
    listing_deltas = (
        tables.current(BOOKINGS, *STAY_COLUMNS, "no_of_guests")
        .filter(stays.stay_nights() > 0)
        .withColumn("party", greatest("no_of_guests", lit(0)))
        .select("listing_id", "party", explode(stay_events).alias("sign", "day"))
        .groupBy("listing_id", "day")
        .agg(
            F.sum("sign").alias("stay_count"),
            F.sum(col("sign") * col("party")).alias("people"),
        )
    )
    active_stays = F.sum("stay_count").over(
        Window.partitionBy("listing_id").orderBy("day")
    )
    occupied_delta = (active_stays > 0).cast("int") - (
        active_stays > col("stay_count")
    ).cast("int")

    metrics = ("stay_count", "occupied_listings", "people")
    city_window = Window.partitionBy("city_id").orderBy("day")
    intervals = (
        listing_deltas.withColumn("occupied_listings", occupied_delta)
        .join(listings, "listing_id")
        .groupBy("city_id", "day")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .withColumns({metric: F.sum(metric).over(city_window) for metric in metrics})
        .withColumn("last_night", date_sub(lead("day").over(city_window), 1))
        .filter(col("stay_count") > 0)
    )
    listing_counts = listings.groupBy("city_id").agg(count("*").alias("listing_count"))
    return intervals.join(listing_counts, "city_id").select(
        "city_id",
        explode(date_range("day", "last_night")).alias("night_date"),
        *metrics,
        (col("occupied_listings") / col("listing_count")).alias("occupancy"),
    )


def listing_vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of consecutive vacant nights between a listing's stays. Stays may overlap or nest."""
    prior_stays_window = (
        Window.partitionBy("listing_id")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        Tables(spark, data_dir)
        .current(BOOKINGS, *STAY_COLUMNS)
        .filter(stays.stay_nights() > 0)
        .groupBy("listing_id", stays.check_in_day().alias("arrival"))
        .agg(F.max(stays.check_out_day()).alias("departure"))
        .withColumn("gap_start", F.max("departure").over(prior_stays_window))
        .filter(col("gap_start") < col("arrival"))
        .select(
            "listing_id",
            "gap_start",
            date_sub("arrival", 1).alias("gap_end"),
            datediff("arrival", "gap_start").alias("vacant_nights"),
        )
    )
