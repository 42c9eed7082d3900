from dataclasses import replace
from pathlib import Path

from stayflow.plans.dimensions import (
    describe_dimension_tables,
    fill_calendar_gaps,
    listing_rating_refresh,
)
from stayflow.schemas import DIMENSIONS, LISTINGS
from tests.builders import (
    timestamp_at,
    make_booking,
    day,
    make_df,
    make_listing,
    list_visible_names,
    read_csv_folder,
    make_review,
    make_stay,
)
from tests.compare import assert_rows_equal


def test_dimension_folders_are_queried_as_external_tables(spark, targets):
    targets = replace(targets, database="lookups")
    cities_dir = Path(targets.dimensions, "cities")
    cities_dir.mkdir(parents=True)
    (cities_dir / "a.csv").write_text(
        'id,name\nC1,"Öst, ""by""\nsea"\nC2,""\n', "utf-8"
    )
    (cities_dir / "b.csv").write_text("city,title\nC1, 🌞 \n,\n", "utf-8")
    (cities_dir / "notes.txt").write_text("not,data\nat,all\n")

    report_df = describe_dimension_tables(spark, targets)

    assert report_df.count() == sum(len(dimension.schema) for dimension in DIMENSIONS)
    assert_rows_equal(
        report_df.filter("table_name IN ('cities', 'locations')"),
        [
            ("cities", "city_id", 4, 1, 2, 6),
            ("cities", "city_name", 4, 2, 2, 16),
            ("locations", "location_id", 0, 0, 0, 0),
            ("locations", "latitude", 0, 0, 0, None),
            ("locations", "longitude", 0, 0, 0, None),
        ],
    )
    (cities_dir / "c.csv").write_text("id,name\nC3,Later\n")
    describe_dimension_tables(spark, targets)
    assert_rows_equal(
        spark.sql("SELECT name FROM lookups.Cities WHERE cityId = 'C3'"), [("Later",)]
    )
    assert spark.catalog.getTable("lookups.Cities").tableType == "EXTERNAL"


def test_fill_calendar_gaps_adds_missing_dates_idempotently(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "d,n,m,y\n2026-03-01,Sunday,March,2026\n2026-03-01,,,\n,,,\n"
    )
    rows = [
        make_stay("B1", 1, 2, booking_date=timestamp_at(0, 23)),
        make_booking("invalid", check_out_time=timestamp_at(99), price=0.0),
    ]
    bookings_df = make_df(spark, "bookings", rows)

    added_df = fill_calendar_gaps(bookings_df, str(tmp_path))

    assert_rows_equal(
        added_df,
        [(day(0), "Saturday", "February", 2026), (day(2), "Monday", "March", 2026)],
    )
    assert len(read_csv_folder(tmp_path)) == 5
    files_before = list_visible_names(tmp_path)
    assert fill_calendar_gaps(bookings_df, str(tmp_path)).isEmpty()
    assert list_visible_names(tmp_path) == files_before


def test_listing_rating_refresh_updates_only_the_rating(spark, data_dir, targets):
    tables_dir = data_dir(
        listings=[
            make_listing(review_rating_average=1.0),
            make_listing(neighborhood=' Old "Town", east ', review_rating_average=2.0),
            make_listing("L2", review_rating_average=3.0),
        ],
        reviews=[
            make_review(),
            make_review("R2", rating=5.0),
            make_review("R3", rating=None),
            make_review("R4", listing_id="L9"),
        ],
    )
    for _ in range(2):
        refreshed_df = listing_rating_refresh(spark, tables_dir, targets)
    assert_rows_equal(refreshed_df, [("L1", 2.0, 2, 4.5), ("L2", 3.0, 0, 3.0)])
    written_rows = read_csv_folder(Path(targets.dimensions, "listings"))
    assert list(written_rows[0]) == LISTINGS.schema.names
    assert sorted(
        (row["neighborhood"], row["review_rating_average"]) for row in written_rows
    ) == [
        ("", "3.0"),
        (' Old "Town", east ', "4.5"),
    ]
