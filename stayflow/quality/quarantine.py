"""Quarantine invalid rows, track their recovery and sample them for review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
    xxhash64,
)

from stayflow.feeds import BOOKINGS, PAYMENTS, REVIEWS, Feed
from stayflow.functions.dates import month_start
from stayflow.operators.latest import top_n_per_key
from stayflow.plans.load import quarantine_invalid_rows
from stayflow.sinks.quarantine import DailyQuarantine
from stayflow.sources.tables import Tables
from stayflow.targets import Targets

SAMPLE_SIZE = 25


def quarantine_history(
    rows: DataFrame, feed: Feed, targets: Targets | None = None
) -> DataFrame:
    """Overwrite the quarantine for every feed date in ``rows``, then read back and return its contents."""
    spark = rows.sparkSession
    quarantine = DailyQuarantine(
        spark, (targets or Targets.trial(spark)).quarantine, feed
    )
    quarantine_invalid_rows(rows, feed.rules, quarantine)
    return quarantine.read()


def bookings_quarantine(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Quarantine bookings with a missing value, non-positive price or check-in after check-out, with the reason."""
    return quarantine_history(
        Tables(spark, data_dir).delivered(BOOKINGS), BOOKINGS, targets
    )


def payments_quarantine(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Quarantine payments with a missing value or non-positive amount, with the reason."""
    return quarantine_history(
        Tables(spark, data_dir).delivered(PAYMENTS), PAYMENTS, targets
    )


def reviews_quarantine(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Quarantine reviews with a missing id or a rating outside 1 to 5, with the reason. Review text is preserved."""
    return quarantine_history(
        Tables(spark, data_dir).delivered(REVIEWS), REVIEWS, targets
    )


def _flag_valid_records(feed: Feed, rows: DataFrame) -> DataFrame:
    keyed_rows = rows.filter(col(feed.key).isNotNull())
    return keyed_rows.select(
        col(feed.key).alias("record_id"), "feed_date", feed.is_valid().alias("is_valid")
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each rejected id recovered with a valid row, or null if it is still unresolved.

    Only valid rows delivered on or after the day of the first rejection count as a recovery. Pre-aggregation
    limits the window's input to one row per id and day.
    """
    daily_validity = (
        Tables(spark, data_dir)
        .for_each_feed(_flag_valid_records)
        .groupBy("feed", "record_id", "feed_date")
        .agg(
            count_if(~col("is_valid")).alias("invalid_rows"),
            bool_or("is_valid").alias("has_valid"),
        )
    )
    invalid_date = when(col("invalid_rows") > 0, col("feed_date"))
    return (
        daily_validity.withColumn(
            "first_invalid_date",
            F.min(invalid_date).over(Window.partitionBy("feed", "record_id")),
        )
        .filter(col("feed_date") >= col("first_invalid_date"))
        .groupBy("feed", "record_id")
        .agg(
            F.sum("invalid_rows").alias("invalid_rows"),
            F.min("first_invalid_date").alias("first_invalid_date"),
            F.min(when(col("has_valid"), col("feed_date"))).alias("recovered_date"),
        )
        .withColumn("days_to_recover", datediff("recovered_date", "first_invalid_date"))
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rejected ids per feed and month for manual review.

    Ids are ranked by a seeded hash, so the sample is deterministic regardless of partitioning or row order.
    """
    group_cols = ["feed", "feed_month"]
    invalid_ids = (
        Tables(spark, data_dir)
        .for_each_feed(_flag_valid_records)
        .filter(~col("is_valid"))
        .select("feed", month_start("feed_date").alias("feed_month"), "record_id")
        .distinct()
    )
    sample = top_n_per_key(
        invalid_ids,
        group_cols,
        [xxhash64(lit(seed), *group_cols, "record_id"), "record_id"],
        size,
    )
    counts = invalid_ids.groupBy(*group_cols).agg(count("*").alias("invalid_ids"))
    return sample.join(counts, group_cols).select(
        *group_cols, col("rank_no").alias("sample_no"), "record_id", "invalid_ids"
    )
