"""Review reports. A null rating is never treated as zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    datediff,
    floor,
    isnull,
    posexplode_outer,
    size,
    when,
)

from stayflow.feeds import BOOKINGS, REVIEWS
from stayflow.functions import stays
from stayflow.functions.text import terms
from stayflow.operators.asof import asof_join
from stayflow.sources.tables import Tables

MIN_REVIEWS_PER_TERM = 5
LOW_RATING_THRESHOLD = 2


def mean_rating_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and a histogram of whole-star ratings for each reviewed listing."""
    reviews = Tables(spark, data_dir).current_ratings()
    return reviews.groupBy("listing_id").agg(
        count("*").alias("review_count"),
        count_if(isnull("rating")).alias("unrated_count"),
        avg("rating").alias("mean_rating"),
        *(
            count_if(floor("rating") == stars).alias(f"stars_{stars}")
            for stars in range(1, 6)
        ),
    )


def review_stay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each review to the guest's latest completed stay at the listing, as verified, no_stay or anonymous."""
    tables = Tables(spark, data_dir)
    join_keys = ["guest_id", "listing_id"]
    reviews = tables.current(
        REVIEWS, "review_id", *join_keys, "feed_date"
    ).withColumnRenamed("feed_date", "day")
    bookings = tables.current(BOOKINGS, *join_keys, "check_out_time", "booking_id")
    check_outs = bookings.withColumn("day", stays.check_out_day())
    status = (
        when(isnull("guest_id"), "anonymous")
        .when(isnull("event"), "no_stay")
        .otherwise("verified")
    )
    return asof_join(reviews, check_outs, join_keys, "day").select(
        "review_id",
        "event.booking_id",
        datediff("day", "event.day").alias("days_after_stay"),
        status.alias("status"),
    )


def review_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for each term that appears in at least ``MIN_REVIEWS_PER_TERM`` reviews.

    Each review emits one row per distinct term for the ratings and one per occurrence for the term frequency.
    Both are partially aggregated by term on the map side, so the exploded rows are never shuffled.
    """
    reviews = (
        Tables(spark, data_dir)
        .current(REVIEWS)
        .dropna(subset=["rating", "review_text"])
    )
    tokenized = reviews.select("rating", terms("review_text").alias("terms"))
    exploded_terms = tokenized.select(
        "rating",
        size("terms").alias("length"),
        concat("terms", array_distinct("terms")).alias("mentions"),
    ).select("rating", "length", posexplode_outer("mentions").alias("position", "term"))
    is_occurrence = col("position") < col("length")
    term_rating = when(~is_occurrence, col("rating"))
    return (
        exploded_terms.groupBy("term")
        .agg(
            count(term_rating).alias("review_count"),
            count_if(is_occurrence).alias("occurrence_count"),
            avg(term_rating).alias("mean_rating"),
            avg((term_rating <= LOW_RATING_THRESHOLD).cast("double")).alias(
                "low_rating_share"
            ),
        )
        .filter(col("review_count") >= MIN_REVIEWS_PER_TERM)
    )
