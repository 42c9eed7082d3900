from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.plans.merges import (
    CURRENT_PAYMENTS,
    booking_version_history,
    bookings_upsert,
    current_bookings_table,
    merge_bookings,
    merge_landed_payments,
    initialize_current_payments,
)
from stayflow.sinks.quarantine import DailyQuarantine
from stayflow.sources.tables import Tables
from stayflow.sql_specs import build_sql_spec
from stayflow.storage import Storage
from tests.builders import (
    NAN,
    make_booking,
    day,
    make_df,
    write_landing_file,
    list_visible_names,
    make_payment,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    find_file_scans,
)


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, targets):
    bookings_df = Tables(spark, odd_dir).delivered(BOOKINGS)
    table = current_bookings_table(spark, targets)
    for bucket in (2, 0, 1, 2):
        merge_bookings(
            table,
            bookings_df.filter(pmod(xxhash64(*bookings_df.columns), lit(3)) == bucket),
        )
    assert_matches_sql(
        table.read(), build_sql_spec("stayflow.plans", "bookings_upsert"), odd_dir
    )


def test_merge_rewrites_only_affected_month_partitions(spark, targets):
    table = current_bookings_table(spark, targets)
    history = [
        make_booking("march"),
        make_booking("april", feed_date=day(40)),
        make_booking("beside", feed_date=day(41)),
    ]
    merge_bookings(table, make_df(spark, "bookings", history))
    merge_bookings(
        table,
        make_df(
            spark, "bookings", [make_booking("april", price=5.0, feed_date=day(70))]
        ),
    )

    _, second_version_dir = sorted(
        Path(targets.warehouse, "current_bookings").iterdir()
    )
    assert [path.name for path in second_version_dir.glob("part=*")] == [
        "part=2026-04-01"
    ]
    assert_rows_equal(
        table.read().select("booking_id", "price", "first_feed_date"),
        [("march", 200.0, day(1)), ("april", 5.0, day(40)), ("beside", 200.0, day(41))],
    )


def test_failed_merge_preserves_previous_table_version(spark, targets, monkeypatch):
    table = current_bookings_table(spark, targets)
    merge_bookings(table, make_df(spark, "bookings", [make_booking()]))
    correction_df = make_df(
        spark, "bookings", [make_booking(price=5.0, feed_date=day(2))]
    )

    def fail_commit(*_):
        raise ConnectionError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Storage, "make_marker", fail_commit)
        merge_bookings(table, correction_df)
    assert_rows_equal(table.read().select("price"), [(200.0,)])
    merge_bookings(table, correction_df)
    assert_rows_equal(table.read().select("price"), [(5.0,)])


def test_incremental_upsert_includes_late_arriving_data(spark, data_dir, targets):
    history = [make_booking(), make_booking("B2", feed_date=day(200))]
    bookings_upsert(spark, data_dir(bookings=history), targets)
    history += [
        make_booking("B3", feed_date=day(2)),
        make_booking(price=5.0, feed_date=day(201)),
        make_booking("B2", price=NAN),
    ]
    assert_rows_equal(
        bookings_upsert(spark, data_dir(bookings=history), targets).select(
            "booking_id", "price", "first_feed_date"
        ),
        [("B1", 5.0, day(1)), ("B2", 200.0, day(200)), ("B3", 200.0, day(2))],
    )


def test_upsert_matches_full_load_after_correction_with_same_row_count(
    spark, data_dir, targets
):
    later = [
        make_booking("resent", price=9.0, feed_date=day(2)),
        make_booking("alone in its month", feed_date=day(90)),
    ]
    original = [
        make_booking("lowered"),
        make_booking("repaired", price=0.0),
        make_booking("withdrawn"),
        make_booking("resent"),
    ]
    bookings_upsert(spark, data_dir(bookings=original + later), targets)
    corrected = [
        make_booking("lowered", price=5.0),
        make_booking("repaired"),
        make_booking("other"),
        make_booking("resent", price=NAN),
    ]
    input_dir = data_dir(bookings=corrected + later[:1])
    assert_matches_sql(
        bookings_upsert(spark, input_dir, targets),
        build_sql_spec("stayflow.plans", "bookings_upsert"),
        input_dir,
    )

    versions = list_visible_names(Path(targets.warehouse, "current_bookings"))
    bookings_upsert(spark, data_dir(bookings=later[:1] + corrected), targets)
    assert list_visible_names(Path(targets.warehouse, "current_bookings")) == versions


def test_merge_reads_only_key_columns_from_unaffected_partitions(
    spark, targets, executed_plans
):
    table = current_bookings_table(spark, targets)
    merge_bookings(
        table,
        make_df(
            spark,
            "bookings",
            [make_booking("march"), make_booking("april", feed_date=day(40))],
        ),
    )
    with executed_plans() as plans:
        merge_bookings(
            table,
            make_df(spark, "bookings", [make_booking("april", feed_date=day(41))]),
        )
    march_read_schemas = [
        schema
        for location, schema in find_file_scans(plans)
        if "part=2026-03-01" in location
    ]
    assert march_read_schemas and set(march_read_schemas) == {
        "booking_id:string,stored_month:date"
    }


def test_landed_payments_are_upserted_into_current_payments(spark, landing, targets):
    existing_rows = [
        make_payment(payment_id)
        for payment_id in ("kept", "unchanged", "updated", "refused")
    ]
    initialize_current_payments(make_df(spark, "payments", existing_rows), targets)
    write_landing_file(
        landing,
        PAYMENTS,
        40,
        "unchanged,B1,200.00,CARD",
        "updated,B1,999,Card",
        "refused,B1,NaN,Card",
    )
    write_landing_file(
        landing,
        PAYMENTS,
        41,
        "updated,B1,150,Card",
        "new,B2,1,Zebra",
        "new,B2,1,apple",
        "bad,B2,0,Card",
    )

    merged_rows = to_sorted_rows(merge_landed_payments(spark, str(landing), targets))
    assert merged_rows == [
        ("kept", "B1", 200.0, "card", "kept"),
        ("new", "B2", 1.0, "apple", "inserted"),
        ("refused", "B1", 200.0, "card", "kept"),
        ("unchanged", "B1", 200.0, "card", "unchanged"),
        ("updated", "B1", 150.0, "card", "updated"),
    ]

    rerun_rows = to_sorted_rows(merge_landed_payments(spark, str(landing), targets))
    assert [row[:4] for row in rerun_rows] == [row[:4] for row in merged_rows]
    assert {row[4] for row in rerun_rows} == {"kept", "unchanged"}
    quarantine = DailyQuarantine(spark, targets.quarantine, PAYMENTS, CURRENT_PAYMENTS)
    quarantined_df = quarantine.read().select("payment_id", "failure_reasons")
    assert_rows_equal(
        quarantined_df, [("bad", "invalid_amount"), ("refused", "not_finite")]
    )


def test_version_history_adds_version_only_when_values_change(spark, data_dir):
    prices = {1: 10.0, 2: 10.0, 3: 20.0, 4: NAN, 5: 10.0}
    rows = [
        make_booking(price=price, no_of_guests=None, feed_date=day(day_num))
        for day_num, price in prices.items()
    ]
    rows.append(make_booking(price=15.0, no_of_guests=None, feed_date=day(3)))
    assert_rows_equal(
        booking_version_history(spark, data_dir(bookings=rows)).select(
            "version_no", "price", "valid_from", "valid_to"
        ),
        [(1, 10.0, day(1), day(3)), (2, 20.0, day(3), day(5)), (3, 10.0, day(5), None)],
    )
