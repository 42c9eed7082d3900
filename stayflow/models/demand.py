"""Daily booking demand forecasts per city."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.dates import date_range
from stayflow.operators.combine import lookup_join
from stayflow.schemas import LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

FIRST_FORECAST_DAY = date(2026, 11, 2)
FORECAST_HORIZON_DAYS = 28

# Weekly exponential decay factors for the overall level and for the city and weekday shares.
LEVEL_DECAY = 0.5
SHARE_DECAY = 0.95


def city_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each city's daily bookings for four weeks from ``first_day``, alongside the actuals."""
    tables = Tables(spark, data_dir)
    bookings = tables.current(BOOKINGS, "listing_id", "booking_date")
    daily_bookings = materialize(
        lookup_join(
            bookings,
            tables.dimension(LISTINGS, "city_id").dropna(),
            "listing_id",
            how="inner",
        )
        .groupBy("city_id", stays.booking_day().alias("day"))
        .agg(count("*").alias("bookings"))
    )
    forecast = forecast_demand(daily_bookings.filter(col("day") < first_day), first_day)
    return forecast.join(daily_bookings, ["city_id", "day"], "left").select(
        "city_id",
        col("day").alias("forecast_day"),
        zeroifnull("bookings").alias("actual_bookings"),
        "forecast_bookings",
    )


def forecast_demand(history: DataFrame, first_day: date) -> DataFrame:
    """Return ``forecast_bookings`` per ``city_id`` and ``day``, based on daily ``bookings`` before ``first_day``.

    The forecast is the recent weekly level across all cities, times the city's share, times the weekday's share.
    A single city's daily counts are mostly noise, so the level pools all cities and the shares pool many weeks.
    """
    age_days = datediff(lit(first_day), "day")
    age_weeks = floor((age_days - 1) / 7)
    # Sum of the decay weights for all weeks since the first booking; missing days count as zero bookings.
    total_level_weight = (1 - F.pow(LEVEL_DECAY, F.max(age_days) / 7)) / (
        1 - LEVEL_DECAY
    )
    weighted_bookings = col("bookings") * F.pow(SHARE_DECAY, age_weeks)
    weekly_level, total, *weekday_totals = history.agg(
        zeroifnull(
            F.sum(col("bookings") * F.pow(LEVEL_DECAY, age_weeks)) / total_level_weight
        ),
        zeroifnull(F.sum(weighted_bookings)),
        *(
            zeroifnull(F.sum(when(F.weekday("day") == weekday, weighted_bookings)))
            for weekday in range(7)
        ),
    ).first()

    def share_of_total(subtotal: Column) -> Column:
        return zeroifnull(try_divide(subtotal, lit(total)))

    forecast_days = date_range(
        lit(first_day), lit(first_day + timedelta(FORECAST_HORIZON_DAYS - 1))
    )
    forecast = (
        weekly_level
        * col("city_share")
        * share_of_total(get(lit(weekday_totals), F.weekday("day")))
    )
    return (
        history.groupBy("city_id")
        .agg(share_of_total(F.sum(weighted_bookings)).alias("city_share"))
        .withColumn("day", explode(forecast_days))
        .select("city_id", "day", forecast.alias("forecast_bookings"))
    )
