"""Builders for test rows and files. All names, addresses and text are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayflow.feeds import FEEDS
from stayflow.schemas import DIMENSIONS, RAW_RECORD_SCHEMA

NAN, INFINITY = float("nan"), float("inf")
SCHEMAS = {table.name: table.row_schema for table in (*FEEDS, *DIMENSIONS)} | {
    "landing_records": RAW_RECORD_SCHEMA
}


def day(day_number: int) -> date:
    """Return the given day of March 2026. Out-of-range values roll over into other months."""
    return date(2026, 3, 1) + timedelta(day_number - 1)


def timestamp_at(day_number: int, hours: float = 12) -> datetime:
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(
        day_number - 1, hours=hours
    )


def make_booking(booking_id="B1", **overrides) -> dict:
    defaults = {
        "booking_id": booking_id,
        "listing_id": "L1",
        "guest_id": "G1",
        "booking_date": timestamp_at(1),
        "check_in_time": timestamp_at(10, 15),
        "check_out_time": timestamp_at(12, 11),
        "no_of_guests": 2,
        "price": 200.0,
        "feed_date": day(1),
    }
    return defaults | overrides


def make_stay(
    booking_id: str, check_in_day: int, check_out_day: int, **overrides
) -> dict:
    return make_booking(
        booking_id,
        check_in_time=timestamp_at(check_in_day),
        check_out_time=timestamp_at(check_out_day),
        **overrides,
    )


def make_payment(payment_id="P1", **overrides) -> dict:
    defaults = {
        "booking_id": "B1",
        "amount": 200.0,
        "payment_method": "Card",
        "feed_date": day(1),
    }
    return {"payment_id": payment_id} | defaults | overrides


def make_review(review_id="R1", **overrides) -> dict:
    defaults = {
        "listing_id": "L1",
        "guest_id": "G1",
        "review_text": "Fine",
        "rating": 4.0,
        "feed_date": day(1),
    }
    return {"review_id": review_id} | defaults | overrides


def make_listing(listing_id="L1", **overrides) -> dict:
    defaults = {
        "host_id": "H1",
        "property_type_id": "T1",
        "city_id": "C1",
        "country_id": "N1",
    }
    return {"listing_id": listing_id} | defaults | overrides


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table. Missing values are null; ``row_no`` and ``record_no`` default to follow input order."""
    numbered_rows = [
        {"row_no": 3 * index, "record_no": 3 * index, **row}
        for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.pop(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_stream_file(folder: Path, table_name: str, rows) -> str:
    """Add one Parquet file to a stream's source folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )
    return str(folder)


def write_landing_file(folder: Path, feed, day_number: int, *records: str) -> Path:
    """Write the feed's CSV file for the given day of March 2026, including the header."""
    path = folder / f"{feed.name}-{day(day_number)}.csv"
    path.write_bytes(
        "".join(
            f"{record}\n" for record in (",".join(feed.schema.names), *records)
        ).encode()
    )
    return path


def csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def read_csv_folder(folder: Path | str) -> list[dict]:
    """Read the rows of all CSV files in a folder using Python's ``csv`` module."""
    texts = (path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def list_visible_names(folder: Path | str) -> list[str]:
    """List a folder's entries, excluding hidden ones that start with a dot or an underscore."""
    return sorted(
        path.name for path in Path(folder).iterdir() if path.name[0] not in "._"
    )
