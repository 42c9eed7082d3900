"""Tests for reports, using a small synthetic dataset and hand-computed expected results. 2026-03-01 is a Sunday."""

from datetime import date

import pytest

from stayflow.reports import bookings, guests, occupancy, revenue, reviews
from stayflow.reports.locations import location_grid_counts
from stayflow.reports.payments import payment_method_mix
from tests.builders import (
    NAN,
    timestamp_at,
    day,
    make_listing,
    make_payment,
    make_review,
    make_stay,
    write_tables,
)
from tests.compare import assert_rows_equal

MARCH_START = date(2026, 3, 1)


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("business"),
        bookings=[
            make_stay("B1", 10, 12, price=999.0),
            make_stay("B1", 10, 12, price=200.0, feed_date=day(2)),
            make_stay("B1", 10, 12, price=NAN, feed_date=day(3)),
            make_stay(
                "B2",
                11,
                12,
                price=100.0,
                guest_id="G2",
                no_of_guests=None,
                booking_date=timestamp_at(2),
            ),
            make_stay(
                "B3", 15, 16, price=300.0, no_of_guests=3, booking_date=timestamp_at(7)
            ),
            make_stay(
                "B4",
                20,
                21,
                price=200.0,
                listing_id="L2",
                no_of_guests=-1,
                booking_date=timestamp_at(16),
            ),
            make_stay(
                "B5",
                20,
                20,
                price=50.0,
                listing_id="unknown",
                guest_id="G3",
                booking_date=timestamp_at(17),
            ),
        ],
        reviews=[
            make_review("R1", rating=1.0),
            make_review("R1", rating=4.5, feed_date=day(15)),
            make_review("R2", rating=2.0, guest_id="G2", feed_date=day(11)),
            make_review("R3", rating=None, guest_id=None),
        ],
        listings=[
            make_listing(host_id="earlier owner"),
            make_listing(),
            make_listing("L2", property_type_id="T2"),
            make_listing("L3"),
            make_listing("L4", host_id="H2"),
        ],
        guests=[
            {
                "guest_id": "G1",
                "guest_name": "Ab",
                "country": " ÁRLAND",
                "joined_on": date(2026, 1, 31),
            },
            {
                "guest_id": "G2",
                "guest_name": "Cd",
                "country": "Arland",
                "joined_on": date(2026, 4, 1),
            },
            {"guest_id": "G4", "joined_on": date(2026, 1, 1)},
        ],
        cities=[{"city_id": "C1", "city_name": name} for name in ("Old Port", "Port")],
        countries=[{"country_id": "N1", "country_name": "Árland"}],
        property_types=[{"property_type_id": "T1", "property_type_name": "Flat"}],
        calendar_days=[{"calendar_date": day(1), "day_name": "Sunday"}] * 2,
    )


def test_star_join_neither_drops_nor_duplicates_bookings(spark, business):
    columns = (
        "booking_id",
        "price",
        "host_id",
        "property_type_name",
        "city_name",
        "guest_name",
        "day_name",
    )
    assert_rows_equal(
        bookings.booking_star(spark, business).select(*columns),
        [
            ("B1", 200.0, "H1", "Flat", "Port", "Ab", "Sunday"),
            ("B2", 100.0, "H1", "Flat", "Port", "Cd", None),
            ("B3", 300.0, "H1", "Flat", "Port", "Ab", None),
            ("B4", 200.0, "H1", None, "Port", "Ab", None),
            ("B5", 50.0, None, None, None, None, None),
        ],
    )


def test_stay_patterns_interpolate_percentiles(spark, business):
    assert_rows_equal(
        bookings.stay_patterns(spark, business),
        [
            ("T1", True, "Flat", 2, 8.5, 36.0, 45.6, 100.0),
            ("T1", False, "Flat", 1, 9.0, 24.0, 24.0, None),
            ("T2", False, None, 1, 4.0, 24.0, 24.0, None),
            (None, False, None, 1, 3.0, 0.0, 0.0, 25.0),
        ],
    )


def test_rollup_counts_distinct_guests_and_distinguishes_subtotals_from_null_keys(
    spark, business
):
    assert_rows_equal(
        revenue.revenue_rollup(spark, business).drop("booking_month"),
        [
            (0, None, None, None, 5, 3, 850.0),
            (1, "N1", None, None, 4, 2, 800.0),
            (2, "N1", "C1", None, 4, 2, 800.0),
            (3, "N1", "C1", "T1", 3, 2, 600.0),
            (3, "N1", "C1", "T2", 1, 1, 200.0),
            *((depth, None, None, None, 1, 1, 50.0) for depth in (1, 2, 3)),
        ],
    )


def test_weekly_trend_includes_empty_weeks(spark, business):
    assert_rows_equal(
        revenue.weekly_booking_trend(spark, business),
        [
            (day(-5), 2026, 9, 1, 200.0, 1.0, None, 200.0),
            (day(2), 2026, 10, 2, 400.0, 0.5, 2.0, 600.0),
            (day(9), 2026, 11, 0, 0.0, None, 0.0, 600.0),
            (day(16), 2026, 12, 2, 250.0, 0.0, None, 850.0),
        ],
    )


def test_listings_are_ranked_within_their_city(spark, business):
    assert_rows_equal(
        revenue.top_listings_per_city(spark, business),
        [
            ("C1", 1, "Port", "L1", 3, 600.0, 0.75),
            ("C1", 2, "Port", "L2", 1, 200.0, 0.25),
        ],
    )


def test_host_scorecard_avoids_fan_out_between_bookings_and_reviews(spark, business):
    assert_rows_equal(
        revenue.host_scorecard(spark, business),
        [("H1", 3, 2, 4, 2, 800.0, 3, 3.25), ("H2", 1, 0, 0, 0, 0.0, 0, None)],
    )


def test_occupancy_counts_listing_once_for_overlapping_stays(spark, business):
    assert_rows_equal(
        occupancy.city_nightly_occupancy(spark, business).drop("city_id"),
        [
            (day(10), 1, 1, 2, 0.25),
            (day(11), 2, 1, 2, 0.25),
            (day(15), 1, 1, 3, 0.25),
            (day(20), 1, 1, 0, 0.25),
        ],
    )
    assert_rows_equal(
        occupancy.listing_vacancy_gaps(spark, business), [("L1", day(12), day(14), 3)]
    )


def test_guest_lifetime_value_cohort_retention_and_travel_flows(spark, business):
    assert_rows_equal(
        guests.guest_lifetime_value(spark, business),
        [
            ("G1", 3, 700.0, day(1), day(16), 1, 1),
            ("G2", 1, 100.0, day(2), day(2), 15, 4),
            ("G3", 1, 50.0, day(17), day(17), 0, 7),
        ],
    )
    assert_rows_equal(
        guests.guest_cohort_retention(spark, business),
        [(date(2026, 1, 1), 2, 2, 1, 0.5, 700.0)],
    )
    assert_rows_equal(
        guests.guest_travel_flows(spark, business),
        [
            ("N1", "N1", 3, 1, 700.0, 1.0),
            (None, "N1", 1, 1, 100.0, 0.5),
            (None, None, 1, 1, 50.0, 0.5),
        ],
    )


def test_unrated_review_is_counted_but_excluded_from_mean(spark, business):
    assert_rows_equal(
        reviews.mean_rating_by_listing(spark, business),
        [("L1", 3, 1, 3.25, 0, 1, 0, 1, 0)],
    )


def test_review_is_matched_to_latest_completed_stay(spark, business):
    assert_rows_equal(
        reviews.review_stay_match(spark, business),
        [
            ("R1", "B1", 3, "verified"),
            ("R2", None, None, "no_stay"),
            ("R3", None, None, "anonymous"),
        ],
    )


def test_term_ratings_require_five_distinct_rated_reviews(spark, data_dir):
    samples = [
        ("Loud, LOUD bed", 1.0),
        ("loud2bed", 2.0),
        ("loud bed", 2.5),
        ("loud bed", 4.5),
    ]
    samples += [("loud", 5.0), ("bed", None)]
    rows = [
        make_review(f"R{n}", review_text=text, rating=rating)
        for n, (text, rating) in enumerate(samples)
    ]
    assert_rows_equal(
        reviews.review_term_ratings(spark, data_dir(reviews=rows)),
        [("loud", 5, 6, 3.0, 0.4)],
    )


def test_payment_methods_are_grouped_case_insensitively_without_trimming(
    spark, data_dir
):
    method_amounts = [("Card", 10.0), ("CARD", 20.0), (" card", 10.0), ("cash", NAN)]
    rows = [
        make_payment(f"P{n}", payment_method=method, amount=amount)
        for n, (method, amount) in enumerate(method_amounts)
    ]
    assert_rows_equal(
        payment_method_mix(spark, data_dir(payments=rows)),
        [(MARCH_START, "card", 2, 30.0, 0.75), (MARCH_START, " card", 1, 10.0, 0.25)],
    )


def test_location_grid_floors_coordinates_and_counts_neighbours(spark, data_dir):
    points = [
        (0.1, 0.1),
        (0.2, 0.0),
        (-0.1, -0.1),
        (0.25, 0.25),
        (0.0, 0.0),
        (91.0, 0.0),
        (NAN, 1.0),
    ]
    rows = [
        {"location_id": str(n), "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    assert_rows_equal(
        location_grid_counts(spark, data_dir(locations=rows)),
        [(0, 0, 2, 4), (-1, -1, 1, 3), (1, 1, 1, 3)],
    )
