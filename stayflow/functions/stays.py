"""Per-booking metrics derived from the columns of the bookings feed."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, try_divide, unix_seconds

from stayflow.functions.dates import SECONDS_PER_HOUR, month_start, utc_date


def booking_day() -> Column:
    return utc_date("booking_date")


def booking_month() -> Column:
    return month_start(booking_day())


def check_in_day() -> Column:
    return utc_date("check_in_time")


def check_out_day() -> Column:
    return utc_date("check_out_time")


def lead_time_days() -> Column:
    """Return the days from booking to check-in; negative if booked after the check-in date."""
    return datediff(check_in_day(), booking_day())


def stay_nights() -> Column:
    """Return the number of nights between the check-in and check-out dates."""
    return datediff(check_out_day(), check_in_day())


def stay_hours() -> Column:
    """Return the hours from check-in to check-out, with both timestamps truncated to whole seconds."""
    return (
        unix_seconds("check_out_time") - unix_seconds("check_in_time")
    ) / SECONDS_PER_HOUR


def nightly_price() -> Column:
    """Return the price per night, or null for a zero-night stay."""
    return try_divide("price", stay_nights())


def price_per_guest() -> Column:
    """Return the price per guest, or null if the guest count is zero or null."""
    return try_divide("price", "no_of_guests")
