"""Booked and earned revenue reports by listing, location, host and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    dayofmonth,
    desc,
    explode,
    extract,
    greatest,
    grouping_id,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    weekofyear,
    when,
    zeroifnull,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import date_range, is_weekend, month_index, month_start
from stayflow.functions.numbers import round_to_cents
from stayflow.operators.combine import lookup_join
from stayflow.operators.latest import top_n_per_key
from stayflow.schemas import CITIES, LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

TOP_N_LISTINGS = 10


def revenue_by_listing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earned revenue, nightly rate and occupancy per listing and month, prorating prices by night.

    A same-day stay counts as one night. Each stay is exploded to one row per month rather than per night. Its
    nights are encoded as a day-of-month bitmask, so overlapping stays are merged with a bitwise OR.
    """
    stay_ranges = (
        Tables(spark, data_dir)
        .current(BOOKINGS)
        .select(
            "listing_id",
            "price",
            stays.check_in_day().alias("first"),
            greatest(stays.stay_nights(), lit(1)).alias("nights"),
        )
    )
    last_night = date_add("first", col("nights") - 1)
    first_in_month = dayofmonth(greatest("first", "stay_month"))
    last_in_month = dayofmonth(least(last_night, last_day("stay_month")))
    nights_in_month = last_in_month - first_in_month + 1
    night_bitmask = (F.pow(2, last_in_month) - F.pow(2, first_in_month - 1)).cast(
        "bigint"
    )
    return (
        stay_ranges.withColumn(
            "nth",
            explode(sequence(lit(0), month_index(last_night) - month_index("first"))),
        )
        .withColumn("stay_month", add_months(month_start("first"), col("nth")))
        .groupBy("listing_id", "stay_month")
        .agg(
            F.count("*").alias("booking_count"),
            F.sum(nights_in_month).alias("nights_sold"),
            F.sum(col("price") * (nights_in_month / col("nights"))).alias("revenue"),
            bit_count(bit_or(night_bitmask)).alias("occupied_days"),
        )
        .withColumn("average_nightly_rate", col("revenue") / col("nights_sold"))
        .withColumn(
            "occupancy", col("occupied_days") / dayofmonth(last_day("stay_month"))
        )
        .drop("occupied_days")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly booked revenue by country, city and property type, with subtotals.

    ``depth`` is the number of ID columns a row is grouped by, which distinguishes a subtotal from a null ID.
    """
    tables = Tables(spark, data_dir)
    rollup_cols = ["country_id", "city_id", "property_type_id"]
    bookings = lookup_join(
        tables.current(BOOKINGS), tables.dimension(LISTINGS, *rollup_cols), "listing_id"
    )
    grouping_sets = [
        ["booking_month", *rollup_cols[:depth]] for depth in range(len(rollup_cols) + 1)
    ]
    return (
        bookings.groupBy(
            stays.booking_month().alias("booking_month"), *rollup_cols, "guest_id"
        )
        .agg(F.count("*").alias("bookings"), F.sum("price").alias("spend"))
        .groupingSets(grouping_sets, "booking_month", *rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("bookings").alias("booking_count"),
            count_distinct("guest_id").alias("guest_count"),
            F.sum("spend").alias("revenue"),
        )
        .select(
            "booking_month",
            "depth",
            *rollup_cols,
            "booking_count",
            "guest_count",
            "revenue",
        )
    )


def weekly_booking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled ISO-week bookings and revenue, with week-over-week ratio and rolling four-week revenue."""
    booking_day = stays.booking_day()
    weekly_totals = (
        Tables(spark, data_dir)
        .current(BOOKINGS)
        .groupBy(trunc(booking_day, "week").alias("busy_week"))
        .agg(
            struct(
                F.count("*").alias("booking_count"),
                F.sum("price").alias("revenue"),
                avg(is_weekend(booking_day).cast("double")).alias("weekend_share"),
            ).alias("totals")
        )
    )
    # Unpartitioned windows are safe here because there is at most one row per calendar week.
    next_active_week = lead("busy_week").over(Window.orderBy("busy_week"))
    totals = when(col("week_start") == col("busy_week"), col("totals"))
    week_window = Window.orderBy("week_start")
    return (
        weekly_totals.withColumn(
            "quiet_until", coalesce(date_sub(next_active_week, 7), "busy_week")
        )
        .withColumn(
            "week_start", explode(date_range("busy_week", "quiet_until", step=7))
        )
        .select(
            "week_start",
            extract(lit("YEAROFWEEK"), "week_start").alias("iso_year"),
            weekofyear("week_start").alias("week_of_year"),
            zeroifnull(totals["booking_count"]).alias("booking_count"),
            zeroifnull(totals["revenue"]).alias("revenue"),
            totals["weekend_share"].alias("weekend_share"),
        )
        .withColumn(
            "revenue_ratio", try_divide("revenue", lag("revenue").over(week_window))
        )
        .withColumn(
            "revenue_four_weeks", F.sum("revenue").over(week_window.rowsBetween(-3, 0))
        )
    )


def top_listings_per_city(
    spark: SparkSession, data_dir: str, count: int = TOP_N_LISTINGS
) -> DataFrame:
    """Return each city's top ``count`` listings by booked revenue, with their share of the city's revenue."""
    tables = Tables(spark, data_dir)
    listing_totals = materialize(
        tables.current(BOOKINGS)
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("booking_count"),
            round_to_cents(F.sum("price")).alias("revenue"),
        )
        .join(tables.dimension(LISTINGS, "city_id").dropna(), "listing_id")
    )
    city_totals = (
        listing_totals.groupBy("city_id")
        .agg(F.sum("revenue").alias("city_revenue"))
        .join(tables.dimension(CITIES, "city_name"), "city_id", "left")
    )
    top_listings = top_n_per_key(
        listing_totals, ["city_id"], [desc("revenue"), "listing_id"], count
    )
    return top_listings.join(city_totals, "city_id").select(
        "city_id",
        "rank_no",
        "city_name",
        "listing_id",
        "booking_count",
        "revenue",
        try_divide("revenue", "city_revenue").alias("city_share"),
    )


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings, bookings, guests, revenue and ratings per host.

    Bookings and reviews are aggregated separately before the join to avoid fan-out.
    """
    tables = Tables(spark, data_dir)
    listing_hosts = tables.dimension(LISTINGS, "host_id").dropna()
    bookings = tables.current(BOOKINGS)
    booking_totals = bookings.groupBy("listing_id").agg(
        F.count("*").alias("bookings"), F.sum("price").alias("revenue")
    )
    review_totals = (
        tables.current_ratings()
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count("rating").alias("ratings"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    guest_counts = (
        lookup_join(bookings, listing_hosts, "listing_id", how="inner")
        .groupBy("host_id")
        .agg(count_distinct("guest_id").alias("guest_count"))
    )
    host_totals = (
        listing_hosts.join(booking_totals, "listing_id", "left")
        .join(review_totals, "listing_id", "left")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.count("bookings").alias("booked_listings"),
            F.sum("bookings").alias("booking_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("mean_rating"),
        )
    )
    metric_cols = ("booking_count", "guest_count", "revenue", "review_count")
    return host_totals.join(guest_counts, "host_id", "left").select(
        "host_id",
        "listing_count",
        "booked_listings",
        *(zeroifnull(name).alias(name) for name in metric_cols),
        "mean_rating",
    )
