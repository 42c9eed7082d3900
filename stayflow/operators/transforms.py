"""Transformations applied to valid rows before the warehouse load. Use with ``DataFrame.transform``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, dayofweek, lit, weekofyear

from stayflow.functions import stays
from stayflow.functions.dates import is_weekend
from stayflow.functions.text import unicode_lower

DEFAULT_RATING = 0.0


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def enrich_bookings(bookings: DataFrame) -> DataFrame:
    """Truncate ``booking_date`` to a date and add stay duration in hours, calendar columns and price per guest."""
    booking_date = stays.booking_day()
    return bookings.withColumns(
        {
            "booking_date": booking_date,
            "booking_duration": stays.stay_hours(),
            "week_of_year": weekofyear(booking_date),
            "day_of_week": dayofweek(booking_date),
            "price_per_guest": stays.price_per_guest(),
            "is_weekend_booking": is_weekend(booking_date),
        }
    )


def normalize_payments(payments: DataFrame) -> DataFrame:
    """Convert the payment method to lowercase."""
    return payments.withColumn("payment_method", unicode_lower("payment_method"))


def fill_reviews(reviews: DataFrame) -> DataFrame:
    """Fill null text with an empty string and null ratings with ``DEFAULT_RATING``, which averages must exclude."""
    return reviews.withColumns(
        {
            "review_text": coalesce("review_text", lit("")),
            "rating": coalesce("rating", lit(DEFAULT_RATING)),
        }
    )


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Fill nulls and add a lowercase copy of the review text for searching."""
    return fill_reviews(reviews).withColumn(
        "review_text_lowercase", unicode_lower("review_text")
    )
