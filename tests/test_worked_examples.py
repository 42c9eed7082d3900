"""Edge-case tests for audit and report rules, using small datasets and hand-computed expected results."""

from datetime import date

from stayflow.quality.bookings import double_bookings
from stayflow.quality.consistency import double_charges
from stayflow.quality.drift import feed_value_drift
from stayflow.quality.keys import id_repair_candidates
from stayflow.reports.bookings import booking_funnel
from stayflow.reports.payments import receivables_aging
from stayflow.reports.revenue import revenue_by_listing_month
from stayflow.reports.timing import booking_pace, revenue_restatements
from tests.builders import (
    timestamp_at,
    make_booking,
    day,
    make_listing,
    make_payment,
    make_review,
    make_stay,
)
from tests.compare import assert_rows_equal

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))


def test_nested_stays_overlap_but_adjacent_stays_do_not(spark, data_dir):
    stays = [
        make_stay("long", 1, 10),
        make_stay("inside", 2, 4),
        make_stay("next", 4, 6),
        make_stay("after", 10, 12),
        make_stay("none", 3, 3),
    ]
    overlaps_df = double_bookings(
        spark,
        data_dir(bookings=[*stays, make_stay("elsewhere", 1, 10, listing_id="L2")]),
    )
    assert_rows_equal(
        overlaps_df.select("booking_id", "overlap_count"),
        [("long", 2), ("inside", 1), ("next", 1)],
    )


def test_equal_instalments_are_not_flagged_as_double_charges(spark, data_dir):
    instalments = [
        make_payment(payment_id, amount=100.0) for payment_id in ("P1", "P2")
    ]
    duplicate_charges = [
        make_payment(payment_id, booking_id="B2") for payment_id in ("P3", "P4")
    ]
    folder = data_dir(
        bookings=[make_booking(), make_booking("B2")],
        payments=instalments + duplicate_charges,
    )
    assert_rows_equal(double_charges(spark, folder), [("B2", 200.0, 2, day(1), 200.0)])


def test_unit_change_to_cents_is_detected_as_drift(spark, data_dir):
    amounts_by_month = {
        MARCH: [100, 110, 10, None],
        APRIL: [105, 10, 10, None],
        JUNE: [10_500, 1000],
    }
    rows = [
        make_payment(amount=amount, feed_date=month)
        for month, amounts in amounts_by_month.items()
        for amount in amounts
    ]
    assert_rows_equal(
        feed_value_drift(spark, data_dir(payments=rows)).drop("feed", "column_name"),
        [(MARCH, 4, None, None), (APRIL, 4, MARCH, 0.25), (JUNE, 2, APRIL, 1.0)],
    )


def test_id_repair_requires_exactly_one_matching_key(spark, data_dir):
    foreign_keys = ["L1", " l1 ", " l1 ", "Ab ", "unknown", " ", None]
    folder = data_dir(
        bookings=[make_booking(listing_id=value) for value in foreign_keys],
        listings=[make_listing(key) for key in ("L1", "L1", "ab", "AB", "")],
    )
    assert_rows_equal(
        id_repair_candidates(spark, folder),
        [("bookings", "listing_id", " l1 ", 2, "L1")],
    )


def test_funnel_counts_reviews_within_thirty_days_after_checkout(spark, data_dir):
    checkout_days = {
        "too long ago": 9,
        "last day": 10,
        "same day": 40,
        "left later": 41,
        "still to come": 51,
    }
    stays = [
        make_stay(booking_id, 1, checkout_day, feed_date=day(50))
        for booking_id, checkout_day in checkout_days.items()
    ]
    folder = data_dir(
        bookings=[*stays, make_stay("unpaid", 1, 20)],
        payments=[
            make_payment(booking_id, booking_id=booking_id)
            for booking_id in checkout_days
        ],
        reviews=[
            make_review(feed_date=day(40)),
            make_review("R2", guest_id=None, feed_date=day(45)),
        ],
    )
    assert_rows_equal(booking_funnel(spark, folder), [(MARCH, 6, 5, 4, 2)])


def test_receivable_moves_through_aging_buckets_until_paid(spark, data_dir):
    folder = data_dir(
        bookings=[make_booking(feed_date=month) for month in (MARCH, APRIL, MAY, JUNE)],
        payments=[
            make_payment(amount=50.0, feed_date=APRIL),
            make_payment("P2", amount=150.0, feed_date=JUNE),
        ],
    )
    assert_rows_equal(
        receivables_aging(spark, folder),
        [
            (day(31), "0-30", 1, 200.0),
            (day(61), "31-60", 1, 150.0),
            (day(92), "91+", 1, 150.0),
        ],
    )


def test_revenue_is_prorated_for_stay_spanning_two_months(spark, data_dir):
    folder = data_dir(
        bookings=[
            make_stay("B1", 30, 34, price=400.0),
            make_stay("within a day", 31, 31, price=40.0),
        ]
    )
    assert_rows_equal(
        revenue_by_listing_month(spark, folder),
        [
            ("L1", MARCH, 2, 3, 240.0, 80.0, 2 / 31),
            ("L1", APRIL, 1, 2, 200.0, 100.0, 2 / 30),
        ],
    )


def test_booking_pace_counts_bookings_at_or_above_each_lead_time(spark, data_dir):
    stays = [
        make_stay(f"B{lead_days}", 40, 41, booking_date=timestamp_at(40 - lead_days))
        for lead_days in (30, 29, 0, -1)
    ]
    pace_df = booking_pace(
        spark, data_dir(bookings=stays, listings=[make_listing()])
    ).filter("days_ahead IN (0, 14, 30, 60)")
    expected_curve = [
        (0, 3, 600.0, 0.75),
        (14, 2, 400.0, 0.5),
        (30, 1, 200.0, 0.25),
        (60, 0, 0.0, 0.0),
    ]
    assert_rows_equal(pace_df, [("C1", APRIL, *point) for point in expected_curve])


def test_correction_restates_revenue_for_booking_month(spark, data_dir):
    versions = [
        make_booking(price=900.0),
        make_booking(price=200.0, feed_date=day(2)),
        make_booking(price=200.0, no_of_guests=3, feed_date=APRIL),
        make_booking(price=250.0, feed_date=MAY),
        make_booking(price=250.0, booking_date=timestamp_at(32), feed_date=JUNE),
    ]
    assert_rows_equal(
        revenue_restatements(spark, data_dir(bookings=versions)),
        [
            (MARCH, MARCH, 1, 200.0, 0, 0.0, 1, 200.0),
            (MARCH, MAY, 1, 250.0, 1, 200.0, 1, 250.0),
            (MARCH, JUNE, 0, 0.0, 1, 250.0, 0, 0.0),
            (APRIL, JUNE, 1, 250.0, 0, 0.0, 1, 250.0),
        ],
    )
