"""Upserts for the current bookings and payments tables, and the SCD Type 2 history of bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least, row_number, struct, when

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.functions.dates import date_in
from stayflow.operators.latest import max_row_per_key
from stayflow.operators.rules import finite
from stayflow.operators.transforms import normalize_payments
from stayflow.plans.load import parsed_once, quarantine_invalid_rows
from stayflow.schemas import DATE
from stayflow.scratch import materialized
from stayflow.sinks.keyed_table import KeyedTable
from stayflow.sinks.quarantine import DailyQuarantine
from stayflow.sinks.warehouse import overwrite_table
from stayflow.sources.changes import Fingerprints, detect_changes
from stayflow.sources.feed_files import read_feed_files
from stayflow.sources.landing import find_daily_files
from stayflow.sources.tables import Tables
from stayflow.storage import join
from stayflow.targets import Targets

CURRENT_BOOKINGS = "current_bookings"
CURRENT_PAYMENTS = "current_payments"
RECENT_DELIVERY_LIMIT = 30


def current_bookings_table(spark: SparkSession, targets: Targets) -> KeyedTable:
    schema = BOOKINGS.row_schema.add("first_feed_date", DATE)
    return KeyedTable(
        spark, join(targets.warehouse, CURRENT_BOOKINGS), schema, BOOKINGS.key
    )


def current_payments_table(spark: SparkSession, targets: Targets) -> KeyedTable:
    return KeyedTable(
        spark,
        join(targets.warehouse, CURRENT_PAYMENTS),
        PAYMENTS.row_schema,
        PAYMENTS.key,
    )


def merge_bookings(
    table: KeyedTable,
    deliveries_df: DataFrame,
    delete_keys_df: DataFrame | None = None,
    marks: Fingerprints | None = None,
) -> None:
    """Upsert deliveries into the current bookings, keeping each id's latest usable row and earliest feed date.

    Both are a max or min over all rows seen, so the merge is idempotent and order-independent. Stored rows for the
    ids in ``delete_keys_df`` are deleted first. The fingerprints in ``marks`` are committed together with the rows.
    """
    incoming_df = BOOKINGS.current(deliveries_df, first_feed_date=F.min("feed_date"))
    if table.exists():
        table.merge(incoming_df, _resolve_booking_upsert, delete_keys_df, marks)
    else:
        table.create(incoming_df, marks)


def _resolve_booking_upsert(pairs: DataFrame) -> DataFrame:
    stored = col("stored")
    incoming = col("incoming")
    stored_rank, incoming_rank = (
        struct(*(side[name] for name in BOOKINGS.precedence))
        for side in (stored, incoming)
    )
    latest = when(stored_rank > incoming_rank, stored).otherwise(incoming)
    first_feed_date = least(stored["first_feed_date"], incoming["first_feed_date"])
    return pairs.withColumn(
        "merged", latest.withField("first_feed_date", first_feed_date)
    )


def bookings_upsert(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Incrementally update the current bookings table (one row per booking) from the feed history and return it.

    Only new and corrected days are merged. A booking whose stored row or first feed date came from a corrected day is
    recomputed from its full history, so the result matches a full rebuild. Any backlog is committed before the last
    ``RECENT_DELIVERY_LIMIT`` deliveries are merged, so a failure on recent data preserves most of the progress.
    """
    deliveries_df = Tables(spark, data_dir).delivered(BOOKINGS)
    table = current_bookings_table(spark, targets or Targets.trial(spark))
    changes = detect_changes(deliveries_df, table.note())
    if changes.corrected:
        is_corrected = date_in(changes.corrected)
        stale_df = table.read().filter(
            is_corrected | date_in(changes.corrected, "first_feed_date")
        )
        with materialized(stale_df.select(BOOKINGS.key)) as stale_ids_df:
            reprocess_df = deliveries_df.filter(is_corrected).union(
                deliveries_df.join(stale_ids_df, BOOKINGS.key, "left_semi")
            )
            merge_bookings(
                table, reprocess_df, stale_ids_df, changes.marks_without(changes.added)
            )
    backlog_days = changes.added[:-RECENT_DELIVERY_LIMIT]
    recent_days = changes.added[-RECENT_DELIVERY_LIMIT:]
    for batch_days, pending_days in ((backlog_days, recent_days), (recent_days, [])):
        if batch_days:
            merge_bookings(
                table,
                deliveries_df.filter(date_in(batch_days)),
                marks=changes.marks_without(pending_days),
            )
    return table.read()


def initialize_current_payments(history_df: DataFrame, targets: Targets) -> None:
    """Create the current payments table from the feed history."""
    table = current_payments_table(history_df.sparkSession, targets)
    table.create(normalize_payments(PAYMENTS.current(history_df)))


def merge_landed_payments(
    spark: SparkSession, source: str, targets: Targets
) -> DataFrame:
    """Upsert landed payment files into the current payments, so a re-sent payment is not counted twice.

    The latest usable landed row for each id replaces the stored one, and unusable rows are quarantined.
    Returns the merged table with ``merge_action``: inserted, updated, unchanged or kept.
    """
    table = current_payments_table(spark, targets)
    files = find_daily_files(spark, PAYMENTS, source)
    rules = (*PAYMENTS.rules, finite("not_finite", PAYMENTS.money))
    quarantine = DailyQuarantine(spark, targets.quarantine, PAYMENTS, CURRENT_PAYMENTS)
    with parsed_once(read_feed_files(spark, PAYMENTS, files)) as landed_df:
        quarantine_invalid_rows(
            landed_df, rules, quarantine, [file.feed_date for file in files]
        )
        changes_df = table.merge(
            normalize_payments(PAYMENTS.current(landed_df)), _resolve_payment_upsert
        )
    merged_df = table.read().join(
        changes_df.select(PAYMENTS.key, "merge_action"), PAYMENTS.key, "left"
    )
    return merged_df.drop("feed_date").fillna({"merge_action": "kept"})


def _resolve_payment_upsert(pairs: DataFrame) -> DataFrame:
    stored = col("stored")
    incoming = col("incoming")
    action = (
        when(stored.isNull(), "inserted")
        .when(
            stored.dropFields("feed_date") == incoming.dropFields("feed_date"),
            "unchanged",
        )
        .otherwise("updated")
    )
    return pairs.withColumns({"merged": incoming, "merge_action": action})


def booking_version_history(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of bookings, with each version's validity range in feed dates.

    Rows are deduplicated to the maximum usable row per booking and day before windowing. That row starts a new
    version if it differs from the previous one: an unchanged redelivery does not, but reverting to older values does.
    """
    key, *value_cols = BOOKINGS.schema.names
    usable_df = Tables(spark, data_dir).delivered(BOOKINGS).filter(BOOKINGS.is_usable())
    booking_window = Window.partitionBy(key).orderBy("feed_date")
    value_struct = struct(*value_cols)
    history_df = (
        max_row_per_key(usable_df, [key, "feed_date"], value_cols)
        .withColumn(
            "is_repeat", value_struct.eqNullSafe(lag(value_struct).over(booking_window))
        )
        .filter(~col("is_repeat"))
        .select(
            key,
            *value_cols,
            row_number().over(booking_window).alias("version_no"),
            col("feed_date").alias("valid_from"),
            lead("feed_date").over(booking_window).alias("valid_to"),
        )
    )
    return overwrite_table(
        history_df,
        (targets or Targets.trial(spark)).warehouse,
        "booking_version_history",
    )
