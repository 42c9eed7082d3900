"""Tests for data quality audits, using small synthetic datasets and hand-computed expected results."""

from datetime import date

from stayflow.quality import deliveries, keys, landing, quarantine
from stayflow.quality.bookings import booking_price_outliers, late_booking_report
from stayflow.quality.consistency import (
    duplicate_guest_accounts,
    listing_country_conflicts,
)
from stayflow.quality.drift import feed_column_profile
from tests.builders import (
    INFINITY,
    NAN,
    make_booking,
    day,
    make_listing,
    make_payment,
    make_review,
    make_stay,
)
from tests.compare import assert_rows_equal

PAYMENT_HEADER = "payment_id,booking_id,amount,payment_method"


def make_raw_records(file_name, *record_texts):
    return [{"file_name": file_name, "record_text": text} for text in record_texts]


def test_quarantine_keeps_duplicates_and_lists_all_failure_reasons(spark, data_dir):
    folder = data_dir(
        bookings=[
            make_stay(None, 5, 4, price=0.0),
            make_booking(price=NAN, no_of_guests=None),
            make_stay("instant", 3, 3),
        ],
        payments=[
            make_payment(amount=None),
            make_payment(amount=-1.0),
            make_payment(amount=-1.0),
            make_payment(amount=INFINITY),
        ],
        reviews=[
            make_review(rating=NAN),
            make_review(listing_id=None, rating=5.5),
            make_review(rating=None),
            make_review(rating=1.0),
        ],
    )
    for query, expected_reasons in (
        (quarantine.bookings_quarantine, ["missing_value,invalid_price,invalid_dates"]),
        (
            quarantine.payments_quarantine,
            ["missing_value", "invalid_amount", "invalid_amount"],
        ),
        (
            quarantine.reviews_quarantine,
            ["invalid_rating", "missing_value,invalid_rating"],
        ),
    ):
        assert_rows_equal(
            query(spark, folder).select("failure_reasons"), zip(expected_reasons)
        )


def test_recovery_requires_valid_row_on_or_after_quarantine_date(spark, data_dir):
    rows = [
        make_payment(amount=amount, feed_date=day(n))
        for n, amount in ((1, 5.0), (3, 0.0), (4, 0.0), (8, 5.0))
    ]
    rows += [
        make_payment("open"),
        make_payment("open", amount=0.0, feed_date=day(2)),
        make_payment(None),
    ]
    assert_rows_equal(
        quarantine.quarantine_recovery(spark, data_dir(payments=rows)),
        [
            ("payments", "P1", 2, day(3), day(8), 5),
            ("payments", "open", 1, day(2), None, None),
        ],
    )


def test_arrival_check_classifies_days_as_processed_waiting_empty_or_missing(
    spark, data_dir
):
    raw_records = make_raw_records(
        "payments-2026-03-01.csv", "h", "x"
    ) + make_raw_records("payments-2026-03-02.csv", "h", "x", "", "x")
    raw_records += make_raw_records(
        "payments-2026-03-04.csv", "h", ""
    ) + make_raw_records("payments-2026-03-09.csv.tmp", "h", "x")
    report_df = landing.feed_arrival_check(
        spark, data_dir(payments=[make_payment()] * 3, landing_records=raw_records)
    )
    assert_rows_equal(
        report_df.filter("feed = 'payments'").drop("feed"),
        [
            (day(1), "processed", 3),
            (day(2), "waiting", 2),
            (day(3), "missing", 0),
            (day(4), "empty", 0),
        ],
    )


def test_header_check_compares_normalized_column_names(spark, data_dir):
    headers = [
        ' "Payment_ID",booking_id,amount,payment_method',
        "amount,payment_id,booking_id,payment_method",
    ]
    headers += [f"{PAYMENT_HEADER},note", "id"]
    raw_records = [
        row
        for n, header in enumerate(headers, 1)
        for row in make_raw_records(f"payments-{day(n)}.csv", header, "", header)
    ]
    report_df = landing.feed_header_check(
        spark,
        data_dir(
            landing_records=raw_records + make_raw_records("x.csv", PAYMENT_HEADER)
        ),
    )
    expected = [
        (status, 2, 1, 1) for status in ("ok", "reordered", "extra_columns", "mismatch")
    ]
    assert_rows_equal(
        report_df.drop("file_name", "header_text"), [*expected, ("stray_file", 0, 0, 0)]
    )


def test_malformed_records_have_wrong_field_count_or_unparsable_values(spark, data_dir):
    raw_records = make_raw_records(
        "payments-2026-03-01.csv",
        "h",
        'P,B,5,"a,b"',
        "P,B",
        "P,B,5,a,",
        'P,B,"4,50",a',
        "P,B,,a",
        "",
    )
    raw_records += make_raw_records(
        "reviews-2026-03-01.csv", "h", "R,L,G,windows,5\r", "\r"
    )
    report_df = landing.malformed_record_report(
        spark, data_dir(landing_records=raw_records)
    )
    assert_rows_equal(
        report_df.select("cell_count", "unparsable_columns"),
        [(2, ""), (5, ""), (4, "amount")],
    )


def test_every_row_is_counted_as_invalid_loaded_or_duplicate(spark, data_dir):
    rows = [make_payment(amount=NAN)] * 3 + [
        make_payment(payment_method="CARD"),
        make_payment(None, amount=0.0),
    ]
    folder = data_dir(payments=[*rows, make_payment(amount=0.0, feed_date=day(2))])
    assert_rows_equal(
        deliveries.daily_quality_report(spark, folder),
        [("payments", day(1), 5, 1, 2, 2, 0.2), ("payments", day(2), 1, 1, 0, 0, 1.0)],
    )
    assert_rows_equal(
        deliveries.rule_violation_counts(spark, folder)
        .filter("feed = 'payments'")
        .drop("feed"),
        [("missing_value", 6, 1, 0, 1), ("invalid_amount", 6, 2, 1, 2)],
    )


def test_valid_row_can_trigger_multiple_warnings(spark, data_dir):
    bookings = [
        make_stay("B1 ", 0, 0, price=INFINITY, no_of_guests=0),
        make_booking("invalid", price=0.0, no_of_guests=0),
    ]
    warnings_df = deliveries.gate_blind_spots(
        spark, data_dir(bookings=bookings, reviews=[make_review(rating=None)] * 2)
    )
    warnings = [
        "not_finite",
        "no_guests",
        "zero_length",
        "booked_after_check_in",
        "untidy_id",
    ]
    assert_rows_equal(
        warnings_df,
        [
            *(("bookings", "B1 ", warning, 1) for warning in warnings),
            ("reviews", "R1", "not_rated", 2),
        ],
    )


def test_anomalies_require_week_of_history_and_more_than_double_baseline(
    spark, data_dir
):
    rows_per_day = dict.fromkeys(range(1, 8), 2) | {8: 4}
    rows = [
        make_payment(feed_date=day(n))
        for n, row_count in rows_per_day.items()
        for _ in range(row_count)
    ]
    report_df = deliveries.feed_anomaly_days(
        spark, data_dir(payments=rows + [make_payment(None, feed_date=day(9))] * 5)
    )
    assert_rows_equal(
        report_df.filter("day(feed_date) >= 7").drop("feed"),
        [
            (day(7), 2, 0, None, None, False, False),
            (day(8), 4, 0, 2.0, 0.0, False, False),
            (day(9), 5, 5, 18 / 8, 0.0, True, True),
        ],
    )


def test_profile_counts_nan_and_signed_zero_once_and_uses_finite_min_max(
    spark, data_dir
):
    values = [
        (NAN, " "),
        (NAN, ""),
        (0.0, "a"),
        (-0.0, "A"),
        (7.0, "a"),
        (INFINITY, None),
        (None, "\t"),
    ]
    folder = data_dir(
        payments=[
            make_payment(amount=amount, payment_method=method)
            for amount, method in values
        ]
    )
    assert_rows_equal(
        feed_column_profile(spark, folder)
        .filter("column_name NOT LIKE '%id'")
        .drop("feed", "feed_month"),
        [("amount", 7, 1, 0, 4, 0.0, 7.0), ("payment_method", 7, 1, 2, 5, None, None)],
    )


def test_redeliveries_are_distinguished_from_conflicting_versions(spark, data_dir):
    rows = [
        make_payment(),
        make_payment(),
        make_payment(feed_date=day(5)),
        make_payment("P2"),
        make_payment("P2", amount=5.0),
    ]
    assert_rows_equal(
        keys.repeated_id_audit(
            spark, data_dir(payments=[*rows, make_payment("P3"), make_payment("P3")])
        ).drop("feed"),
        [("P1", 2, 1, 2, day(1), day(5)), ("P2", 2, 2, 1, day(1), day(1))],
    )


def test_orphan_payments_are_attributed_to_late_quarantined_or_unknown_bookings(
    spark, data_dir
):
    bookings = [
        make_booking(),
        make_booking("late", price=0.0),
        make_booking("late", feed_date=day(4)),
        make_booking("bad", price=0.0),
    ]
    payments = [
        make_payment(booking_id=booking_id)
        for booking_id in ("B1", "late", "late", "bad", "b1")
    ]
    orphans_df = keys.orphan_payments(
        spark, data_dir(bookings=bookings * 2, payments=payments)
    )
    assert_rows_equal(
        orphans_df.select("booking_id", "cause", "booking_feed_date"),
        [
            ("late", "booking_late", day(4)),
            ("bad", "booking_quarantined", None),
            ("b1", "booking_unknown", None),
        ],
    )


def test_duplicate_parent_keys_are_reported_and_do_not_fan_out_child_rows(
    spark, data_dir
):
    listings = [
        make_listing(),
        make_listing(),
        make_listing("L2"),
        make_listing("L2", host_id=None),
        make_listing(None),
    ]
    folder = data_dir(
        listings=listings,
        bookings=[
            make_booking(listing_id=listing_id)
            for listing_id in ("L1", None, "l1", "l1", "L9")
        ],
    )
    report_df = keys.referential_integrity_report(spark, folder)
    assert_rows_equal(
        report_df.filter("child_table = 'bookings' AND child_column = 'listing_id'"),
        [("bookings", "listing_id", 5, 1, 3, 2)],
    )
    assert_rows_equal(
        keys.dimension_key_audit(spark, folder).drop("table_name"),
        [
            ("L1", 2, 1, 6, "copy"),
            ("L2", 2, 2, 12, "conflict"),
            (None, 1, 1, 15, "null_key"),
        ],
    )


def test_booking_delay_is_measured_from_first_valid_row(spark, data_dir):
    rows = [
        make_booking(f"B{delay}", feed_date=day(1 + delay))
        for delay in (-1, 0, 1, 7, 8, 30, 31)
    ]
    rows += [make_booking("B0", feed_date=day(90)), make_booking("B31", price=0.0)]
    assert_rows_equal(
        late_booking_report(spark, data_dir(bookings=rows)),
        [(day(1), 7, 2, 2, 2, 1, 31)],
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_five(spark, data_dir):
    rows = [
        make_booking(str(price), price=2.0 * price)
        for price in (19, 20, 90, 110, 500, 501)
    ]
    rows += [
        make_booking(f"few {price}", listing_id="L2", price=price)
        for price in (1.0, 50.0, 60.0, 9000.0)
    ]
    assert_rows_equal(
        booking_price_outliers(spark, data_dir(bookings=rows)),
        [("19", "L1", 19.0, 100.0, "low"), ("501", "L1", 501.0, 100.0, "high")],
    )


def test_earliest_duplicate_guest_account_is_primary(spark, data_dir):
    accounts = [
        ("G1", "a@mail.example", None),
        ("G2", " A@mail.example", day(9)),
        ("G3", "a@mail.example", day(9)),
    ]
    accounts += [
        ("G4", "a@mail.example", date(2020, 1, 1)),
        ("G4", "moved@mail.example", None),
        ("G5", " ", None),
    ]
    guests = [
        dict(zip(("guest_id", "email", "joined_on"), account))
        for account in [*accounts, ("G6", "", None)]
    ]
    duplicates_df = duplicate_guest_accounts(spark, data_dir(guests=guests))
    assert_rows_equal(
        duplicates_df.select("guest_id", "account_count", "primary_guest_id"),
        [(f"G{n}", 3, "G2") for n in (1, 2, 3)],
    )


def test_country_conflict_requires_majority_country_in_city(spark, data_dir):
    city_country_pairs = [
        ("C1", "N1"),
        ("C1", "N1"),
        ("C1", "N2"),
        ("C1", None),
        ("C2", "N1"),
        ("C2", "N2"),
    ]
    listings = [
        make_listing(f"L{n}", city_id=city, country_id=country)
        for n, (city, country) in enumerate(city_country_pairs)
    ]
    conflicts_df = listing_country_conflicts(spark, data_dir(listings=listings))
    assert_rows_equal(
        conflicts_df.select("listing_id", "usual_country_id", "usual_share"),
        [("L2", "N1", 2 / 3)],
    )
