"""Jobs that load a feed's historical data into the warehouse.

Each job writes to ``targets`` and returns the loaded table. If ``targets`` is omitted, the job does a trial run
that writes to empty scratch directories.
"""

from pyspark.sql import DataFrame, SparkSession

from stayflow.feeds import BOOKINGS, PAYMENTS, REVIEWS, Feed
from stayflow.operators.gate import accepted, rejected
from stayflow.plans.load import fact_table, validate_and_load
from stayflow.sinks.quarantine import AppendQuarantine
from stayflow.sources.tables import Tables
from stayflow.storage import join
from stayflow.targets import Targets


def append_valid(
    df: DataFrame, feed: Feed, targets: Targets | None = None
) -> DataFrame:
    """Quarantine invalid rows and append the deduplicated valid rows, untransformed, to the ``<feed>_valid`` table."""
    spark = df.sparkSession
    targets = targets or Targets.trial(spark)
    table_name = f"{feed.name}_valid"
    AppendQuarantine(spark, targets.quarantine, feed, table_name).append(
        rejected(df, feed.rules)
    )
    accepted(df, feed.rules).write.mode("append").parquet(
        join(targets.warehouse, table_name)
    )
    return spark.read.schema(feed.row_schema).parquet(
        join(targets.warehouse, table_name)
    )


def load_facts(df: DataFrame, feed: Feed, targets: Targets | None = None) -> DataFrame:
    """Load ``df`` into the feed's fact table, overwriting any of its feed dates that were already loaded.

    Rows that would violate a NOT NULL constraint are also quarantined.
    """
    spark = df.sparkSession
    destination = fact_table(spark, targets or Targets.trial(spark), feed)
    validate_and_load(df, destination)
    return destination.table.declared()


def preview(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the transformed rows that a load would write, without writing anything."""
    return feed.transform(accepted(df, feed.rules))


def bookings_valid_append(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Append valid bookings, deduplicated per delivery, without derived columns."""
    return append_valid(Tables(spark, data_dir).delivered(BOOKINGS), BOOKINGS, targets)


def payments_valid_append(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Append valid payments, deduplicated per delivery, without normalizing the payment method."""
    return append_valid(Tables(spark, data_dir).delivered(PAYMENTS), PAYMENTS, targets)


def reviews_valid_append(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Append valid reviews, deduplicated per delivery, without filling nulls."""
    return append_valid(Tables(spark, data_dir).delivered(REVIEWS), REVIEWS, targets)


def bookings_fact_load(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Load the Booking fact table. Unlike feed validation, this rejects bookings with a null guest count."""
    return load_facts(Tables(spark, data_dir).delivered(BOOKINGS), BOOKINGS, targets)


def payments_fact_load(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Load the Payments fact table, with lowercase payment methods."""
    return load_facts(Tables(spark, data_dir).delivered(PAYMENTS), PAYMENTS, targets)


def reviews_fact_load(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Load the Reviews fact table, filling null ratings with 0 and null text with an empty string."""
    return load_facts(Tables(spark, data_dir).delivered(REVIEWS), REVIEWS, targets)


def bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bookings history as the daily load would write it, with derived stay and calendar columns."""
    return preview(Tables(spark, data_dir).delivered(BOOKINGS), BOOKINGS)


def payments_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payments history as the daily load would write it, with lowercase payment methods."""
    return preview(Tables(spark, data_dir).delivered(PAYMENTS), PAYMENTS)


def reviews_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reviews history as the daily load would write it, with nulls filled and lowercase text added."""
    return preview(Tables(spark, data_dir).delivered(REVIEWS), REVIEWS)
