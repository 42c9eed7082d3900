import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from stayflow.feeds import PAYMENTS, REVIEWS
from stayflow.sinks.quarantine import DailyQuarantine
from stayflow.sinks.versions import VersionedTable
from stayflow.sources.landing import daily_file_name
from stayflow.streaming import landing as landing_stream
from stayflow.streaming.base import STREAM_DEFAULTS
from stayflow.streaming.city_totals import update_city_totals
from stayflow.streaming.landing import ingest_landing, summarize_loaded_records
from stayflow.streaming.matching import PaymentMatcher
from stayflow.streaming.payments import forward_new_payments
from stayflow.streaming.ratings import update_listing_ratings
from tests.builders import (
    NAN,
    make_booking,
    day,
    write_stream_file,
    write_landing_file,
    list_visible_names,
    make_payment,
    make_review,
)
from tests.compare import assert_rows_equal, find_file_scans, select


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Runs a job that dies once its batch has reached a table, before the checkpoint knows of it."""

    def run(table_name, job):
        original_commit = VersionedTable.commit

        def commit_and_crash(table, *args, **kwargs):
            path = original_commit(table, *args, **kwargs)
            if table.folder.endswith(table_name):
                raise ConnectionError("stopped before the checkpoint")
            return path

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the checkpoint"
        ):
            patch.setattr(VersionedTable, "commit", commit_and_crash)
            job()

    return run


@pytest.fixture
def cities(spark):
    return spark.createDataFrame([("L1", "C1")], "listing_id STRING, city_id STRING")


def test_landing_files_are_loaded_exactly_once_after_crash(
    spark, landing, targets, monkeypatch
):
    write_landing_file(
        landing, PAYMENTS, 2, "P1,B1,5,Card", "P1,B1,5.0,Card", "P2,B1,0,Card"
    )
    write_landing_file(landing, REVIEWS, 2, 'R1,L1,,"two\nlines",')
    (landing / "payments.csv").write_text("stray\n")
    original_run_feeds = landing_stream.run_feeds

    def run_and_crash(*args, **kwargs):
        original_run_feeds(*args, **kwargs)
        if "names" in kwargs:
            raise ConnectionError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing_stream, "run_feeds", run_and_crash)
        ingest_landing(spark, str(landing), targets)
    write_landing_file(landing, PAYMENTS, 1, "P1,B1,5,Card")
    write_landing_file(landing, PAYMENTS, 3, "P3,B1,5,Card")
    ingest_landing(spark, str(landing), targets, files_per_batch=1)

    assert_rows_equal(
        summarize_loaded_records(spark, targets),
        [
            ("payments", "P1", 2, day(1), day(2)),
            ("payments", "P3", 1, day(3), day(3)),
            ("reviews", "R1", 1, day(2), day(2)),
        ],
    )
    assert DailyQuarantine(spark, targets.quarantine, PAYMENTS).read().count() == 1
    assert list_visible_names(landing) == ["payments.csv"]
    assert len(list_visible_names(targets.archive)) == 4


def test_ingesting_one_feed_leaves_other_feeds_pending(spark, landing, targets):
    write_landing_file(landing, PAYMENTS, 1, "P1,B1,5,Card")
    reviews_file = write_landing_file(landing, REVIEWS, 1, "R1,L1,G1,Fine,4")
    ingest_landing(spark, str(landing), targets, [PAYMENTS])
    assert list_visible_names(landing) == [reviews_file.name]
    ingest_landing(spark, str(landing), targets)
    assert_rows_equal(
        summarize_loaded_records(spark, targets).select("record_id", "loaded_rows"),
        [("P1", 1), ("R1", 1)],
    )


def test_directory_delivery_is_loaded_only_after_success_marker(
    spark, landing, targets
):
    delivery_dir = landing / daily_file_name(PAYMENTS, day(1))
    delivery_dir.mkdir()
    arrivals = [
        ("part-0", "header\nP1,B1,5,a\n", 0),
        ("part-1", "P2,B1,5,a\n", 0),
        ("_SUCCESS", "", 2),
    ]
    for file_name, content, expected_count in arrivals:
        (delivery_dir / file_name).write_text(content)
        ingest_landing(spark, str(landing), targets, [PAYMENTS])
        assert (
            summarize_loaded_records(spark, targets, [PAYMENTS]).count()
            == expected_count
        )


def test_city_totals_count_each_row_once_per_delivery(
    spark, tmp_path, targets, cities, crash_after_writing
):
    folder = tmp_path / "bookings"
    write_stream_file(
        folder,
        "bookings",
        [make_booking(no_of_guests=None)] * 2 + [make_booking("B2", price=NAN)],
    )
    source = write_stream_file(
        folder,
        "bookings",
        [make_booking(no_of_guests=None), make_booking("B3", listing_id="unknown")],
    )
    update_city_totals(spark, source, cities, targets, files_per_batch=1)

    write_stream_file(
        folder,
        "bookings",
        [make_booking(feed_date=day(8)), make_booking(feed_date=day(9))],
    )
    crash_after_writing(
        "city_daily_bookings",
        lambda: update_city_totals(spark, source, cities, targets),
    )
    totals_df = update_city_totals(spark, source, cities, targets)

    assert_rows_equal(
        totals_df, [(day(1), "C1", 2, 400.0, 1), (day(1), None, 1, 200.0, 0)]
    )
    assert [spark.conf.get(key, None) for key in STREAM_DEFAULTS] == [None] * len(
        STREAM_DEFAULTS
    )


def test_city_totals_count_late_deliveries_exactly_once(
    spark, tmp_path, targets, cities, crash_after_writing
):
    def update_totals(*day_numbers):
        source = write_stream_file(
            tmp_path / "bookings",
            "bookings",
            [make_booking(feed_date=day(n)) for n in day_numbers],
        )
        return update_city_totals(spark, source, cities, targets).select(
            "on_time_rows", "late_rows"
        )

    update_totals(20)
    update_totals(200)
    crash_after_writing("counted_bookings", lambda: update_totals(1, 20))
    assert_rows_equal(update_totals(), [(1, 2)])
    assert_rows_equal(update_totals(1, 2), [(2, 2)])


def test_resent_payments_are_deduplicated_regardless_of_delay(
    spark, tmp_path, targets, crash_after_writing
):
    folder = tmp_path / "payments"
    invalid_payment = make_payment("P3", amount=0.0)
    initial_rows = [
        make_payment(),
        make_payment(payment_method="CARD"),
        make_payment("P2", amount=NAN),
        invalid_payment,
    ]
    source = write_stream_file(folder, "payments", initial_rows)
    forward_new_payments(spark, source, targets)

    resent_rows = [
        make_payment(),
        make_payment("P2", amount=NAN),
        make_payment(amount=5.0),
        invalid_payment,
    ]
    write_stream_file(
        folder, "payments", [row | {"feed_date": day(900)} for row in resent_rows]
    )
    crash_after_writing(
        "unique_payments", lambda: forward_new_payments(spark, source, targets)
    )

    assert_rows_equal(
        forward_new_payments(spark, source, targets),
        [
            ("P1", "B1", 200.0, "card"),
            ("P1", "B1", 5.0, "card"),
            ("P2", "B1", NAN, "card"),
        ],
    )
    quarantined_df = spark.read.csv(
        str(Path(targets.quarantine, "payments-stream")), header=True
    )
    assert_rows_equal(
        quarantined_df.select("payment_id", "failure_reasons"),
        [("P3", "invalid_amount")] * 2,
    )


def test_bookings_are_matched_to_payments_incrementally(
    spark, tmp_path, targets, crash_after_writing
):
    matcher = PaymentMatcher(spark, targets, grace_days=0)

    def stage_batch(bookings, payments):
        sources = write_stream_file(
            tmp_path / "b", "bookings", bookings
        ), write_stream_file(tmp_path / "p", "payments", payments)
        return lambda: matcher.update(*sources)

    def read_matches():
        return matcher.read().select("booking_id", "payment_id")

    initial_bookings = [
        make_booking(feed_date=day(10)),
        make_booking("never paid", feed_date=day(10)),
    ]
    stage_batch(
        initial_bookings,
        [
            make_payment("too early", feed_date=day(6)),
            make_payment("early", feed_date=day(7)),
        ],
    )()
    assert_rows_equal(read_matches(), [("B1", "early")])
    matcher.end_waits()
    assert_rows_equal(read_matches(), [("B1", "early"), ("never paid", None)])

    run_batch = stage_batch(
        [
            make_booking(price=1.0, feed_date=day(10)),
            make_booking("waiting", feed_date=day(20)),
        ],
        [
            make_payment("early", feed_date=day(7)),
            make_payment("last day", feed_date=day(24)),
        ],
    )
    crash_after_writing("settled", run_batch)
    run_batch()
    assert_rows_equal(read_matches(), [("B1", "early"), ("B1", "last day")])

    stage_batch([], [make_payment("too late", feed_date=day(25))])()
    assert_rows_equal(
        read_matches(), [("B1", "early"), ("B1", "last day"), ("never paid", None)]
    )
    matcher.end_waits()
    assert_rows_equal(
        read_matches(),
        [("B1", "early"), ("B1", "last day"), ("never paid", None), ("waiting", None)],
    )

    run_batch = stage_batch(
        [make_booking("late and unpaid", feed_date=day(2))],
        [make_payment("out of order", booking_id="never paid", feed_date=day(12))],
    )
    crash_after_writing("withdrawn", run_batch)
    run_batch()
    matched_pairs = [
        ("B1", "early"),
        ("B1", "last day"),
        ("never paid", "out of order"),
    ]
    assert_rows_equal(read_matches(), [*matched_pairs, ("late and unpaid", None)])


def test_matching_batch_reads_only_required_event_types_per_step(
    spark, tmp_path, targets, rows_read
):
    ids = [f"B{n}" for n in range(20_000)]
    bookings_dir = write_stream_file(
        tmp_path / "b",
        "bookings",
        [make_booking(booking_id, feed_date=day(1)) for booking_id in ids],
    )
    payment_rows = [
        make_payment(booking_id, booking_id=booking_id, feed_date=day(2 + 20 * (n % 2)))
        for n, booking_id in enumerate(ids)
    ]
    payments_dir = write_stream_file(tmp_path / "p", "payments", payment_rows)
    matcher = PaymentMatcher(spark, targets)

    # Each event is read at most three times: on ingestion, to match pairs, and to find unpaid bookings.
    assert (
        0
        < rows_read(lambda: matcher.update(bookings_dir, payments_dir))
        <= 3 * (len(ids) + len(payment_rows))
    )
    assert_rows_equal(
        matcher.read().agg(count("*"), count("payment_id")), [(len(ids), len(ids) // 2)]
    )


def test_matching_batch_with_only_invalid_or_duplicate_rows_is_noop(
    spark, tmp_path, targets
):
    matcher = PaymentMatcher(spark, targets)

    def run_batch(bookings, payments):
        matcher.update(
            write_stream_file(tmp_path / "b", "bookings", bookings),
            write_stream_file(tmp_path / "p", "payments", payments),
        )
        return matcher.read().select("booking_id", "payment_id")

    invalid_batch = [make_booking(None)], [
        make_payment(None, feed_date=day(28)),
        make_payment(booking_id=None, feed_date=day(28)),
    ]
    valid_batch = [
        make_booking(booking_id, feed_date=day(1))
        for booking_id in ("B1", "B1", "waiting")
    ], [make_payment("P1", feed_date=day(1))] * 2
    assert_rows_equal(run_batch(*invalid_batch), [])
    for batch in (valid_batch, valid_batch, invalid_batch):
        assert_rows_equal(run_batch(*batch), [("B1", "P1")])


def test_corrected_review_retracts_previous_rating(
    spark, tmp_path, targets, crash_after_writing
):
    folder = tmp_path / "reviews"
    initial_rows = [
        make_review(),
        make_review("R2", rating=1.1, feed_date=day(5)),
        make_review("R3", listing_id="L3", feed_date=day(2)),
    ]
    source = write_stream_file(folder, "reviews", initial_rows)
    assert_rows_equal(
        update_listing_ratings(spark, source, targets),
        [("L1", 2, 2, 2.55, day(5)), ("L3", 1, 1, 4.0, day(2))],
    )

    corrections = [
        make_review("R1", rating=1.0, feed_date=day(0)),
        make_review("R1", rating=7.0, feed_date=day(9)),
        make_review("R2", listing_id="L2", rating=None, feed_date=day(6)),
        make_review("R3", listing_id="L4", rating=2.0, feed_date=day(2)),
    ]
    write_stream_file(folder, "reviews", corrections)
    crash_after_writing(
        "listing_ratings", lambda: update_listing_ratings(spark, source, targets)
    )
    write_stream_file(folder, "reviews", initial_rows)

    assert_rows_equal(
        update_listing_ratings(spark, source, targets),
        [
            ("L1", 1, 1, 4.0, day(1)),
            ("L2", 1, 0, None, day(6)),
            ("L4", 1, 1, 2.0, day(2)),
        ],
    )


def test_ratings_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, targets, executed_plans
):
    rows = [
        make_review(f"R{n}", listing_id=f"L{n}", feed_date=day(n)) for n in range(1, 60)
    ]
    source = write_stream_file(tmp_path / "reviews", "reviews", rows)
    update_listing_ratings(spark, source, targets)
    new_rows = [
        make_review(review_id, listing_id="L40", feed_date=day(70))
        for review_id in ("R40", "new")
    ]
    write_stream_file(tmp_path / "reviews", "reviews", new_rows)
    with executed_plans() as plans:
        ratings_df = update_listing_ratings(spark, source, targets)

    journal_scans = " ".join(
        location
        for location, _ in find_file_scans(plans)
        if "rating_journal/0000000000" in location
    )
    assert "part=2026-04-01" in journal_scans and "part=2026-03-01" not in journal_scans
    assert (
        len(
            list(Path(targets.warehouse, "listing_ratings").glob("0000000001-*/part=*"))
        )
        == 1
    )
    assert_rows_equal(ratings_df.groupBy("review_count").count(), [(1, 58), (2, 1)])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, targets):
    folder = tmp_path / "payments"
    forward_new_payments(
        spark, write_stream_file(folder, "payments", [make_payment()]), targets
    )
    write_stream_file(folder, "payments", [make_payment("P2")])
    os.utime(max(folder.iterdir()), (0, 1_000_000))
    assert_rows_equal(
        forward_new_payments(spark, str(folder), targets).select("payment_id"),
        [("P1",), ("P2",)],
    )


def write_stream_files_in_order(folder, feed_name, batches):
    for rows in batches:
        write_stream_file(folder, feed_name, rows)
    for offset_seconds, path in enumerate(sorted(folder.iterdir())):
        os.utime(path, (0, 1_000_000 + offset_seconds))
    return str(folder)


def test_ratings_are_independent_of_arrival_order_and_batching(
    spark, odd_dir, tmp_path, targets
):
    rows = pq.read_table(Path(odd_dir, "reviews.parquet")).to_pylist()
    source = write_stream_files_in_order(
        tmp_path / "reviews", "reviews", [rows[start::4] for start in (0, 1, 2, 3, 1)]
    )
    assert_rows_equal(
        update_listing_ratings(spark, source, targets, files_per_batch=1),
        select(
            odd_dir,
            "SELECT listing_id, count(*), count(rating), avg(rating), max(feed_date) FROM current_reviews GROUP BY ALL",
        ),
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_matches_are_independent_of_arrival_order_and_rate(
    spark, odd_dir, tmp_path, targets, in_order
):
    def write_files_by_date(feed_name, days_per_file):
        rows = pq.read_table(Path(odd_dir, f"{feed_name}.parquet")).to_pylist()
        feed_dates = sorted({row["feed_date"] for row in rows})
        chunks = [
            feed_dates[start : start + days_per_file]
            for start in range(0, len(feed_dates), days_per_file)
        ]
        chunks = chunks if in_order else chunks[1::2] + chunks[::2]
        return write_stream_files_in_order(
            tmp_path / feed_name,
            feed_name,
            [[r for r in rows if r["feed_date"] in chunk] for chunk in chunks],
        )

    matcher = PaymentMatcher(spark, targets, grace_days=0)
    matcher.update(
        write_files_by_date("bookings", 8),
        write_files_by_date("payments", 5),
        files_per_batch=1,
    )
    matcher.end_waits()
    batch_join_sql = """SELECT DISTINCT b.booking_id, b.feed_date, payment_id, amount, p.feed_date AS paid_on
        FROM loaded_bookings AS b LEFT JOIN loaded_payments AS p
        ON b.booking_id = p.booking_id AND p.feed_date BETWEEN b.feed_date - 3 AND b.feed_date + 14"""
    assert_rows_equal(matcher.read(), select(odd_dir, batch_join_sql))
