from datetime import date, datetime, timezone

import pytest

from stayflow.feeds import BOOKINGS, FEEDS, PAYMENTS, REVIEWS
from stayflow.operators.gate import accepted, rejected
from stayflow.plans.history import preview
from stayflow.sources.tables import Tables
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    make_booking,
    day,
    make_df,
    make_payment,
    make_review,
)
from tests.compare import assert_rows_equal

VALIDATION_CASES = {
    BOOKINGS: [
        (make_booking(), None),
        (make_booking(price=NAN), None),
        (make_booking(price=INFINITY), None),
        (make_booking(listing_id="  "), None),
        (make_booking(no_of_guests=None), None),
        (make_booking(no_of_guests=0), None),
        (make_booking(check_out_time=timestamp_at(10, 15)), None),
        (make_booking(price=0.0), "invalid_price"),
        (make_booking(price=-INFINITY), "invalid_price"),
        (make_booking(price=None), "missing_value"),
        (make_booking(check_in_time=None), "missing_value"),
        (make_booking(check_in_time=timestamp_at(13)), "invalid_dates"),
        (
            make_booking(None, price=-1.0, check_in_time=timestamp_at(13)),
            "missing_value,invalid_price,invalid_dates",
        ),
    ],
    PAYMENTS: [
        (make_payment(amount=0.01), None),
        (make_payment(amount=NAN), None),
        (make_payment(payment_method=""), None),
        (make_payment(amount=-0.0), "invalid_amount"),
        (make_payment(amount=None), "missing_value"),
        (
            make_payment(payment_method=None, amount=-1.0),
            "missing_value,invalid_amount",
        ),
    ],
    REVIEWS: [
        (make_review(rating=1.0), None),
        (make_review(rating=5.0), None),
        (make_review(rating=None, guest_id=None, review_text=None), None),
        (make_review(rating=0.99), "invalid_rating"),
        (make_review(rating=NAN), "invalid_rating"),
        (make_review(listing_id=None, rating=5.01), "missing_value,invalid_rating"),
    ],
}
parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


@parametrize_feeds
def test_validation_rules_on_boundary_values(spark, feed):
    expected_reasons = {
        day(number): reason for number, (_, reason) in enumerate(VALIDATION_CASES[feed])
    }
    df = make_df(
        spark,
        feed.name,
        [
            row | {"feed_date": feed_date}
            for (row, _), feed_date in zip(VALIDATION_CASES[feed], expected_reasons)
        ],
    )

    rejected_rows = (
        rejected(df, feed.rules).select("feed_date", "failure_reasons").collect()
    )
    accepted_rows = accepted(df, feed.rules).collect()

    assert (
        dict(rejected_rows) | {row.feed_date: None for row in accepted_rows}
        == expected_reasons
    )
    assert len(rejected_rows) + len(accepted_rows) == len(expected_reasons)


@parametrize_feeds
def test_accepted_equals_input_minus_rejected_and_is_idempotent(spark, odd_dir, feed):
    df = Tables(spark, odd_dir).delivered(feed)
    accepted_df = accepted(df, feed.rules)
    assert_rows_equal(
        accepted_df, df.subtract(rejected(df, feed.rules).drop("failure_reasons"))
    )
    assert_rows_equal(accepted(accepted_df, feed.rules), accepted_df)


def test_deduplicates_only_valid_rows_within_a_feed_date(spark):
    valid_row = make_payment(amount=NAN)
    invalid_row = make_payment(amount=0.0)
    df = make_df(
        spark,
        "payments",
        [
            valid_row,
            valid_row,
            valid_row | {"feed_date": day(2)},
            invalid_row,
            invalid_row,
        ],
    )
    assert_rows_equal(
        accepted(df, PAYMENTS.rules).select("feed_date"), [(day(1),), (day(2),)]
    )
    assert rejected(df, PAYMENTS.rules).count() == 2


def test_bookings_are_enriched_with_stay_and_calendar_columns(spark):
    new_year = datetime(2027, 1, 1, 0, 30, tzinfo=timezone.utc)
    rows = [
        make_booking("sunday", booking_date=timestamp_at(1, 0)),
        make_booking("saturday", booking_date=timestamp_at(7, 23.9), no_of_guests=0),
        make_booking("week 53", booking_date=new_year, no_of_guests=None),
        make_booking(
            "instant",
            check_in_time=timestamp_at(5, 0.9 / 3600),
            check_out_time=timestamp_at(5, 1.1 / 3600),
            no_of_guests=-4,
        ),
    ]
    derived_columns = [
        "booking_duration",
        "week_of_year",
        "day_of_week",
        "price_per_guest",
        "is_weekend_booking",
    ]
    assert_rows_equal(
        preview(make_df(spark, "bookings", rows), BOOKINGS).select(
            "booking_id", "booking_date", *derived_columns
        ),
        [
            ("sunday", day(1), 44.0, 9, 1, 100.0, True),
            ("saturday", day(7), 44.0, 10, 7, None, True),
            ("week 53", date(2027, 1, 1), 44.0, 53, 6, None, False),
            ("instant", day(1), 1 / 3600, 9, 1, -50.0, True),
        ],
    )


def test_payment_methods_are_lowercased_after_deduplication(spark):
    rows = [
        make_payment(payment_method=method)
        for method in (" CHÈQUE", " CHÈQUE", " Chèque")
    ]
    assert_rows_equal(
        preview(make_df(spark, "payments", rows), PAYMENTS).select("payment_method"),
        [(" chèque",)] * 2,
    )


def test_reviews_get_null_defaults_and_lowercase_text_column(spark):
    rows = [
        make_review(guest_id=None, review_text=None, rating=None),
        make_review(review_text="ΟΔΟΣ In"),
    ]
    assert_rows_equal(
        preview(make_df(spark, "reviews", rows), REVIEWS).drop(
            "review_id", "listing_id", "feed_date"
        ),
        [(None, "", 0.0, ""), ("G1", "ΟΔΟΣ In", 4.0, "οδος in")],
    )


def test_current_returns_latest_usable_row_and_breaks_ties_by_greatest_values(spark):
    expected_row = make_booking(feed_date=day(2), no_of_guests=-1, price=1.0)
    rows = [
        make_booking(price=900.0),
        make_booking(feed_date=day(2), no_of_guests=None, price=500.0),
        expected_row,
        make_booking(feed_date=day(3), price=NAN),
        make_booking(feed_date=day(4), guest_id=None),
    ]
    assert_rows_equal(
        BOOKINGS.current(make_df(spark, "bookings", rows)), [expected_row.values()]
    )
