"""Match the booking stream with the payment stream.

Events are stored in a table organized by date, and each micro-batch reads back only the dates near its own. A
stream-stream join would key its state by ``booking_id``, permanently skewing all payments with a placeholder ID
onto one task, and would drop events that arrive behind the watermark.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    isnull,
    lit,
    unix_date,
    when,
)

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.functions.dates import date_in
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.schemas import DATE, DOUBLE, STRING, columns
from stayflow.sinks.versions import VersionedTable
from stayflow.storage import join
from stayflow.streaming.base import (
    run_available_now,
    foreach_batch_writer,
    read_feed_stream,
)
from stayflow.streaming.seen import SeenRowStore
from stayflow.targets import Targets

MATCH_DAYS_BEFORE = 3
MATCH_DAYS_AFTER = 14
GRACE_DAYS = 3

# Booking events have a null payment_id.
EVENT_SCHEMA = columns(
    booking_id=STRING, payment_id=STRING, amount=DOUBLE, feed_date=DATE
)
MATCH_SCHEMA = columns(
    booking_id=STRING,
    booking_feed_date=DATE,
    payment_id=STRING,
    amount=DOUBLE,
    payment_feed_date=DATE,
)
BOOKING_EVENT_COLUMNS = MATCH_SCHEMA.names[:2]


class PaymentMatcher:
    """Matches each booking event with its payments from 3 days before to 14 days after its feed date.

    A match is written in the first batch where both sides have arrived. An unmatched booking is written with null
    payment columns once the latest payment date is more than ``grace_days`` past its match window. If a matching
    payment arrives after that, the unpaid row is retracted, so the final result does not depend on arrival order.
    """

    def __init__(
        self, spark: SparkSession, targets: Targets, grace_days: int = GRACE_DAYS
    ):
        self._spark = spark
        self._targets = targets
        self._wait = MATCH_DAYS_AFTER + grace_days
        self._events = SeenRowStore(
            spark,
            join(targets.state, "booking_payment_events"),
            EVENT_SCHEMA,
            _is_booking(),
        )
        output_dir = join(targets.warehouse, "booking_payments")
        self._settled = VersionedTable(spark, join(output_dir, "settled"), MATCH_SCHEMA)
        self._withdrawn = VersionedTable(
            spark, join(output_dir, "withdrawn"), MATCH_SCHEMA[:2]
        )
        self._ended = VersionedTable(spark, join(output_dir, "ended"), MATCH_SCHEMA)

    def update(
        self, bookings_dir: str, payments_dir: str, files_per_batch: int | None = None
    ) -> None:
        """Match the new bookings and payments in the two source folders."""
        events_df = union_by_name(
            read_feed_stream(self._spark, feed, source_dir, files_per_batch).filter(
                feed.is_valid()
            )
            for feed, source_dir in ((BOOKINGS, bookings_dir), (PAYMENTS, payments_dir))
        )
        run_available_now(
            self._spark,
            self._targets,
            booking_payments=foreach_batch_writer(
                events_df.select(*EVENT_SCHEMA.names), self._match
            ),
        )

    def end_waits(self) -> None:
        """Flush pending unmatched bookings as unpaid. They become pending again if more data is processed."""
        for batch_id in list(self._settled.committed())[-1:]:
            pending_dates = _ordinals_to_dates(self._settled.note()["waiting"])
            events_df = self._events.before(
                batch_id + 1,
                _expand_date_window(pending_dates, MATCH_DAYS_BEFORE, MATCH_DAYS_AFTER),
            )
            self._ended.commit(
                batch_id, _find_unpaid_bookings(events_df, date_in(pending_dates))
            )

    def read(self) -> DataFrame:
        """Return all matches and unpaid bookings written so far, excluding retracted rows."""
        settled_versions = self._settled.committed()
        flushed_version = self._ended.committed().get(
            max(settled_versions, default=None)
        )
        results_df = self._settled.read(
            [*settled_versions.values(), *filter(None, [flushed_version])]
        )
        retractions_df = self._withdrawn.all(
            max(settled_versions, default=-1) + 1
        ).withColumn("payment_id", lit(None).cast(STRING))
        return lookup_join(
            results_df,
            retractions_df,
            *BOOKING_EVENT_COLUMNS,
            "payment_id",
            how="left_anti"
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's new matches, retractions and expired unpaid bookings. Days are tracked as date ordinals."""
        new_df, booking_days, payment_days = self._remember(batch_df, batch_id)
        prev_state = self._settled.note(before=batch_id)
        prev_cutoff = prev_state.get("due_before", 0)
        prev_pending_days = set(prev_state.get("waiting", ()))
        cutoff = max(prev_cutoff, max(payment_days, default=0) - self._wait)
        pending_days = {
            day for day in prev_pending_days | booking_days if day >= cutoff
        }
        expiring_dates = _ordinals_to_dates(prev_pending_days - pending_days)

        affected_dates = _expand_date_window(
            [*_ordinals_to_dates(booking_days), *expiring_dates],
            MATCH_DAYS_BEFORE,
            MATCH_DAYS_AFTER,
        )
        affected_dates |= _expand_date_window(
            _ordinals_to_dates(payment_days), MATCH_DAYS_AFTER, MATCH_DAYS_BEFORE
        )
        history_df = self._events.before(batch_id, affected_dates)
        events_df = new_df.withColumn("is_new", lit(True)).union(
            history_df.withColumn("is_new", lit(False))
        )
        matches_df = _find_new_matches(events_df)
        expired_dates = [day for day in affected_dates if day.toordinal() < prev_cutoff]
        if payment_days and min(payment_days) - MATCH_DAYS_AFTER < prev_cutoff:
            late_matches_df = matches_df.withColumn(
                "feed_date", col("booking_feed_date")
            ).filter(date_in(expired_dates))
            self._withdrawn.commit(
                batch_id, late_matches_df.select(*BOOKING_EVENT_COLUMNS).distinct()
            )
        is_due = date_in(expiring_dates) | (
            col("is_new") & date_in(_ordinals_to_dates(booking_days - pending_days))
        )
        state = {"due_before": cutoff, "waiting": sorted(pending_days)}
        self._settled.commit(
            batch_id, matches_df.union(_find_unpaid_bookings(events_df, is_due)), state
        )

    def _remember(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, set[int], set[int]]:
        """Store the batch's new events and return them with the date ordinals of their bookings and payments."""
        observation = Observation()
        ordinal = unix_date("feed_date") + date(1970, 1, 1).toordinal()
        booking_days = collect_set(when(_is_booking(), ordinal)).alias("booked")
        payment_days = collect_set(when(~_is_booking(), ordinal)).alias("paid")
        new_df = self._events.add(
            batch_df,
            batch_id,
            lambda df: df.observe(observation, booking_days, payment_days),
        )
        # Spark may optimize the observation out of a plan that produces no rows.
        if not new_df.inputFiles():
            return new_df, set(), set()
        return new_df, set(observation.get["booked"]), set(observation.get["paid"])


def _ordinals_to_dates(ordinals: Iterable[int]) -> list[date]:
    return sorted(map(date.fromordinal, ordinals))


def _expand_date_window(
    dates: Iterable[date], days_before: int, days_after: int
) -> set[date]:
    return {
        day + timedelta(offset)
        for day in dates
        for offset in range(
            max(-days_before, (date.min - day).days),
            min(days_after, (date.max - day).days) + 1,
        )
    }


def _is_booking() -> Column:
    return isnull("payment_id")


def _is_in_match_window() -> Column:
    return datediff("payment_feed_date", "booking_feed_date").between(
        -MATCH_DAYS_BEFORE, MATCH_DAYS_AFTER
    )


def _select_bookings(events_df: DataFrame) -> DataFrame:
    column_mapping = {"feed_date": "booking_feed_date", "is_new": "is_new_booking"}
    return (
        events_df.filter(_is_booking())
        .drop("payment_id", "amount")
        .withColumnsRenamed(column_mapping)
    )


def _select_payments(events_df: DataFrame) -> DataFrame:
    return events_df.filter(~_is_booking()).withColumnRenamed(
        "feed_date", "payment_feed_date"
    )


def _find_new_matches(events_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        _select_payments(events_df),
        _select_bookings(events_df),
        "booking_id",
        how="inner",
    )
    return joined_df.filter(
        _is_in_match_window() & (col("is_new") | col("is_new_booking"))
    ).select(*MATCH_SCHEMA.names)


def _find_unpaid_bookings(events_df: DataFrame, is_due: Column) -> DataFrame:
    payment_dates_df = (
        _select_payments(events_df)
        .select(col("booking_id").alias("paid_id"), "payment_feed_date")
        .distinct()
    )
    is_paid = (col("booking_id") == col("paid_id")) & _is_in_match_window()
    unpaid_df = _select_bookings(events_df.filter(is_due)).join(
        payment_dates_df, is_paid, "left_anti"
    )
    null_payment_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in MATCH_SCHEMA[2:]
    )
    return unpaid_df.select(*BOOKING_EVENT_COLUMNS, *null_payment_columns)
