"""Guest reports: lifetime value, cohort retention and travel flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    sort_array,
    struct,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import month_index, month_start
from stayflow.functions.numbers import round_to_cents
from stayflow.functions.text import normalize_text
from stayflow.operators.combine import lookup_join
from stayflow.operators.running import compute_value_ranks
from stayflow.schemas import COUNTRIES, GUESTS, LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables


def summarize_guest_activity(bookings: DataFrame) -> DataFrame:
    """Return each guest's booking count, unrounded spend, first and last booking day, and recency in days.

    Recency is measured against the latest booking day across all guests.
    """
    guests = materialize(
        bookings.groupBy("guest_id").agg(
            count("*").alias("booking_count"),
            F.sum("price").alias("total_spend"),
            F.min(stays.booking_day()).alias("first_booking_day"),
            F.max(stays.booking_day()).alias("last_booking_day"),
        )
    )
    as_of_date = guests.agg(F.max("last_booking_day")).first()[0]
    return guests.withColumn(
        "recency_days", datediff(lit(as_of_date), "last_booking_day")
    )


def guest_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's recency, frequency, total spend and exact spend decile, where 1 is the highest.

    Ties share a decile. Deciles are assigned from each decile's minimum spend, which avoids a global sort of
    the guests.
    """
    guests = summarize_guest_activity(Tables(spark, data_dir).current(BOOKINGS))
    guests = guests.withColumn("total_spend", round_to_cents(col("total_spend")))
    decile = expr("int(1 + 10 * (rows_total - rows_before - rows) div rows_total)")
    thresholds = (
        compute_value_ranks(guests, [], "total_spend")
        .groupBy(decile.alias("decile"))
        .agg(F.min("total_spend").alias("least_spend"))
        .agg(sort_array(collect_list(struct("decile", "least_spend"))))
    )
    thresholds_met = F.filter(
        "floors", lambda threshold: col("total_spend") >= threshold["least_spend"]
    )
    return (
        guests.withColumn("floors", thresholds.scalar())
        .withColumn("spend_decile", thresholds_met[0]["decile"])
        .drop("floors")
    )


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that books in the signup month and in each later month."""
    tables = Tables(spark, data_dir)
    guests = tables.dimension(GUESTS, "joined_on").dropna()
    guests = guests.select("guest_id", month_start("joined_on").alias("cohort_month"))
    cohort_sizes = guests.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = (
        tables.current(BOOKINGS)
        .groupBy("guest_id", stays.booking_month().alias("booking_month"))
        .agg(F.sum("price").alias("revenue"))
        .join(guests, "guest_id")
        .withColumn(
            "month_offset", month_index("booking_month") - month_index("cohort_month")
        )
        .filter(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(count("*").alias("active_guests"), F.sum("revenue").alias("revenue"))
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_guests",
        (col("active_guests") / col("cohort_size")).alias("retention"),
        "revenue",
    )


def guest_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings by guest country (origin) and listing country (destination). Unknown countries are null.

    The guest's country is free text, so names are matched ignoring case and surrounding spaces.
    """
    tables = Tables(spark, data_dir)
    countries = (
        tables.dimension(COUNTRIES, "country_name")
        .dropna()
        .groupBy(normalize_text("country_name").alias("plain_name"))
        .agg(F.min("country_id").alias("origin_country_id"))
    )
    guests = tables.dimension(GUESTS, "country").select(
        "guest_id", normalize_text("country").alias("plain_name")
    )
    origins = lookup_join(guests, countries, "plain_name", how="inner").drop(
        "plain_name"
    )
    destinations = tables.dimension(LISTINGS, "country_id").toDF(
        "listing_id", "destination_country_id"
    )
    trips = lookup_join(
        lookup_join(tables.current(BOOKINGS), destinations, "listing_id"),
        origins,
        "guest_id",
    )
    origin_total = F.sum("booking_count").over(Window.partitionBy("origin_country_id"))
    return (
        trips.groupBy("origin_country_id", "destination_country_id")
        .agg(
            count("*").alias("booking_count"),
            count_distinct("guest_id").alias("guest_count"),
            F.sum("price").alias("revenue"),
        )
        .withColumn("origin_share", col("booking_count") / origin_total)
    )
