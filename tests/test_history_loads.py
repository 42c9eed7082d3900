from dataclasses import replace
from pathlib import Path

import pytest

from stayflow.feeds import BOOKINGS, PAYMENTS, REVIEWS
from stayflow.plans.backfill import (
    backfill,
    get_backfill_ledger,
    get_feed_dates,
    summarize_targets,
)
from stayflow.plans.history import append_valid, load_facts
from stayflow.plans.load import fact_table, validate_and_load
from stayflow.quality.quarantine import quarantine_history
from stayflow.sinks.quarantine import AppendQuarantine, DailyQuarantine
from stayflow.targets import Connector
from tests.builders import (
    INFINITY,
    make_booking,
    day,
    make_df,
    make_payment,
    read_csv_folder,
    make_review,
)
from tests.compare import assert_rows_equal
from tests.odd_tables import TEXTS


class FailingTable:
    def write(self, df, daily_row_counts):
        raise ConnectionError("the warehouse is down")


@pytest.fixture
def deliveries(spark):
    rows = [
        make_booking(),
        make_booking(),
        make_booking("B2", price=INFINITY),
        make_booking("B3", price=0.0),
    ]
    return make_df(
        spark,
        "bookings",
        [row | {"feed_date": day(day_num)} for day_num in (1, 2, 3) for row in rows],
    )


def test_append_preserves_existing_rows(spark, targets):
    append_valid(
        make_df(spark, "payments", [make_payment(), make_payment(amount=None)]),
        PAYMENTS,
        targets,
    )
    result_df = append_valid(
        make_df(spark, "payments", [make_payment("P2", feed_date=day(2))]),
        PAYMENTS,
        targets,
    )
    assert_rows_equal(
        result_df,
        [make_payment().values(), make_payment("P2", feed_date=day(2)).values()],
    )
    quarantined_df = AppendQuarantine(
        spark, targets.quarantine, PAYMENTS, "payments_valid"
    ).read()
    assert_rows_equal(
        quarantined_df, [(*make_payment(amount=None).values(), "missing_value")]
    )


def test_load_supports_custom_warehouse_connector(spark, targets):
    connector = Connector(
        "csv", {"header": "true", "path": targets.warehouse + "/{feed}"}
    )
    payments_df = make_df(spark, "payments", [make_payment(), make_payment(None)])
    counts = validate_and_load(
        payments_df, fact_table(spark, replace(targets, connector=connector), PAYMENTS)
    )
    assert [
        row["paymentId"] for row in read_csv_folder(Path(targets.warehouse, "payments"))
    ] == ["P1"]
    assert (counts[day(1)].rows_read, counts[day(1)].invalid_rows) == (2, 1)


def test_fact_load_creates_table_once_and_is_idempotent_per_day(spark, targets):
    targets = replace(targets, database="rentals")
    rows = [make_booking(no_of_guests=0), make_booking("B2", no_of_guests=None)]
    for day_num in (1, 2, 2):
        load_facts(
            make_df(
                spark, "bookings", [row | {"feed_date": day(day_num)} for row in rows]
            ),
            BOOKINGS,
            targets,
        )
    assert_rows_equal(
        spark.sql("SELECT bookingId, typeof(noOfGuests) FROM rentals.Booking"),
        [("B1", "bigint")] * 2,
    )
    quarantined_df = fact_table(spark, targets, BOOKINGS).quarantine.read()
    assert_rows_equal(
        quarantined_df.select("booking_id", "failure_reasons"),
        [("B2", "not_null_constraint")] * 2,
    )


def test_fact_load_does_not_modify_daily_quarantine(spark, targets):
    quarantine_history(
        make_df(spark, "bookings", [make_booking("free", price=0.0)]), BOOKINGS, targets
    )
    load_facts(
        make_df(spark, "bookings", [make_booking(no_of_guests=None)]), BOOKINGS, targets
    )
    assert_rows_equal(
        DailyQuarantine(spark, targets.quarantine, BOOKINGS)
        .read()
        .select("booking_id"),
        [("free",)],
    )


def test_quarantined_text_round_trips_with_spark_and_csv_readers(spark, targets):
    rows = [
        make_review(str(i), review_text=text, rating=9.0)
        for i, text in enumerate([*TEXTS, None])
    ]
    for _ in range(2):
        quarantined_df = quarantine_history(
            make_df(spark, "reviews", rows), REVIEWS, targets
        )
    assert_rows_equal(
        quarantined_df, [(*row.values(), "invalid_rating") for row in rows]
    )
    csv_rows = read_csv_folder(
        Path(targets.quarantine, "reviews", "reviews-invalid-2026-03-01.csv")
    )
    assert sorted(row["review_text"] for row in csv_rows) == sorted([*TEXTS, ""])


def test_backfill_restart_processes_only_failed_day(spark, deliveries, targets):
    feed_dates = get_feed_dates(deliveries)
    assert backfill(deliveries, BOOKINGS, feed_dates[:2], targets) == [day(1), day(2)]
    with pytest.raises(ConnectionError):
        backfill(deliveries, BOOKINGS, feed_dates, targets, table=FailingTable())
    assert get_backfill_ledger(spark, targets, BOOKINGS).finished() == {
        day(1): 4,
        day(2): 4,
    }
    assert (day(3), 1, 0, 0.0) in summarize_targets(spark, BOOKINGS, targets).collect()

    assert backfill(deliveries, BOOKINGS, feed_dates, targets) == [day(3)]
    assert backfill(deliveries, BOOKINGS, feed_dates, targets) == []
    assert_rows_equal(
        summarize_targets(spark, BOOKINGS, targets),
        [(dt, 1, 2, 200.0) for dt in feed_dates],
    )


def test_backfill_rerun_is_idempotent_and_preserves_other_partitions(
    spark, deliveries, targets
):
    feed_dates = get_feed_dates(deliveries)
    backfill(deliveries, BOOKINGS, feed_dates, targets)

    def get_later_partition_mtimes():
        root = Path(targets.warehouse).parent
        return {
            path: path.stat().st_mtime_ns
            for path in root.glob("*/bookings/*2026-03-0[23]*/part-*")
        }

    mtimes_before = get_later_partition_mtimes()
    backfill(deliveries, BOOKINGS, feed_dates[:1], targets, rerun=True)
    assert get_later_partition_mtimes() == mtimes_before != {}
    assert_rows_equal(
        summarize_targets(spark, BOOKINGS, targets),
        [(dt, 1, 2, 200.0) for dt in feed_dates],
    )


def test_failed_rerun_marks_day_unfinished(spark, deliveries, targets):
    backfill(deliveries, BOOKINGS, [day(1)], targets)
    with pytest.raises(ConnectionError):
        backfill(
            deliveries, BOOKINGS, [day(1)], targets, rerun=True, table=FailingTable()
        )
    assert get_backfill_ledger(spark, targets, BOOKINGS).finished() == {}
