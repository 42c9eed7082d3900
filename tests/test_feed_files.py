"""Tests for reading CSV files from the landing directory. The malformed records are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stayflow.feeds import BOOKINGS, PAYMENTS, REVIEWS
from stayflow.functions.cells import cell_count, parse_field
from stayflow.schemas import DOUBLE, INT, TIMESTAMP
from stayflow.sources.feed_files import read_feed_files
from stayflow.sources.landing import daily_file_name, find_daily_files
from stayflow.sources.records import (
    MAX_QUOTED_BYTES,
    UnclosedQuoteError,
    read_folder_records,
)
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    csv_record,
    day,
    write_landing_file,
)
from tests.compare import assert_rows_equal

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["128m", "64"], ids=["whole", "split"])
def any_split(request, configure):
    configure({MAX_PARTITION_BYTES_KEY: request.param})


def read(spark, feed, folder, **options):
    return read_feed_files(
        spark, feed, find_daily_files(spark, feed, str(folder), **options)
    )


@pytest.mark.parametrize(
    ("data_type", "values", "unparsable"),
    [
        (
            INT,
            {"3": 3, "+3": 3, "-007": -7, "2147483647": 2**31 - 1},
            [" 3 ", "2.5", "two", "2147483648", "3\n", "٣"],
        ),
        (
            DOUBLE,
            {
                "4.50": 4.5,
                "-3": -3.0,
                ".5": 0.5,
                "1.0E7": 1e7,
                "NaN": NAN,
                "-Infinity": -INFINITY,
            },
            ["4,50", "$4.50", "1f", "0x1p3", "Inf", "nan", " 4.5"],
        ),
        (
            TIMESTAMP,
            {
                "2026-03-08 02:30:00": timestamp_at(8, 2.5),
                "2026-03-08T02:30:00.000Z": timestamp_at(8, 2.5),
                "2026-03-08T00:30:00+02:00": timestamp_at(7, 22.5),
                "2026-03-08": timestamp_at(8, 0),
            },
            [
                "31/12/2026",
                "2026",
                "15:00:00",
                "now",
                "2026-02-30",
                "2026-03-08 25:00:00",
            ],
        ),
    ],
    ids=["int", "double", "timestamp"],
)
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_field_accepts_only_supported_formats(
    spark, configure, zone, data_type, values, unparsable
):
    configure({"spark.sql.session.timeZone": zone})
    fields_df = spark.createDataFrame(
        [(text,) for text in [*values, *unparsable]], "text STRING"
    )
    expected = values | dict.fromkeys(unparsable)
    assert_rows_equal(
        fields_df.select("text", parse_field(col("text"), data_type)), expected.items()
    )


def test_count_fields_ignores_quoted_delimiters(spark):
    counts = {
        "a": 1,
        "a,,": 3,
        '"a,b",c': 2,
        '"a"",b",""': 2,
        '"a\n,b"': 1,
        '5" disk,7" disk': 2,
        '""': 1,
    }
    records_df = spark.createDataFrame(
        [(record,) for record in counts], "record STRING"
    )
    assert_rows_equal(
        records_df.select("record", cell_count(col("record"))), counts.items()
    )


def test_find_daily_files_requires_feed_name_and_valid_date(spark, landing):
    first = write_landing_file(landing, BOOKINGS, 1)
    second = write_landing_file(landing, BOOKINGS, 2)
    write_landing_file(landing, PAYMENTS, 1)
    for invalid_name in (
        "bookings.csv",
        "bookings-2026-02-30.csv",
        "bookings-2026-03-03.csv.tmp",
        "xbookings-2026-03-04.csv",
    ):
        (landing / invalid_name).write_text("header\n")

    def find_names(source, days=None):
        return [
            file.name for file in find_daily_files(spark, BOOKINGS, str(source), days)
        ]

    assert find_names(landing) == [first.name, second.name]
    assert (
        find_names(landing, [day(2), day(9)])
        == find_names(second)
        == [daily_file_name(BOOKINGS, day(2))]
    )
    with pytest.raises(FileNotFoundError):
        find_names(landing / daily_file_name(BOOKINGS, day(9)))


def test_fields_map_to_columns_by_position(spark, landing, any_split):
    header = ",".join(PAYMENTS.schema.names)
    write_landing_file(
        landing,
        PAYMENTS,
        1,
        "P1,B1,5, Card ,surplus",
        "",
        "P2,B2",
        'P3,"",abc,null',
        header,
    )
    write_landing_file(
        landing,
        PAYMENTS,
        2,
        "  ",
        '""',
        "#P4,B4,1,back\\slash\\",
        'P5,B5,1,"cut\rshort"',
    )
    write_landing_file(landing, PAYMENTS, 3)
    (landing / daily_file_name(PAYMENTS, day(4))).write_text("")
    (landing / daily_file_name(PAYMENTS, day(5))).write_text(
        "\nP6,B6,1,no last line feed"
    )
    assert_rows_equal(
        read(spark, PAYMENTS, landing),
        [
            ("P1", "B1", 5.0, " Card ", day(1)),
            ("P2", "B2", None, None, day(1)),
            ("P3", None, None, "null", day(1)),
            ("payment_id", "booking_id", None, "payment_method", day(1)),
            ("  ", None, None, None, day(2)),
            (None, None, None, None, day(2)),
            ("#P4", "B4", 1.0, "back\\slash\\", day(2)),
            ("P5", "B5", 1.0, "cut\rshort", day(2)),
            ("P6", "B6", 1.0, "no last line feed", day(5)),
        ],
    )


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_crlf_line_endings_and_bom_are_stripped(spark, landing, any_split, text):
    records = [
        ",".join(REVIEWS.schema.names),
        *(f'R{number},L1,,"{text}",4' for number in range(5)),
        "",
    ]
    content = "\ufeff" + "".join(f"{record}\r\n" for record in records)
    (landing / daily_file_name(REVIEWS, day(1))).write_bytes(content.encode())
    assert_rows_equal(
        read(spark, REVIEWS, landing),
        [(f"R{number}", "L1", None, text, 4.0, day(1)) for number in range(5)],
    )


def test_bom_only_first_line_is_treated_as_header(spark, landing):
    (landing / daily_file_name(PAYMENTS, day(1))).write_bytes(
        "\ufeff\nP1,B1,5,card\n".encode()
    )
    assert_rows_equal(
        read(spark, PAYMENTS, landing), [("P1", "B1", 5.0, "card", day(1))]
    )


def test_quote_in_unquoted_field_does_not_affect_later_records(
    spark, landing, any_split
):
    write_landing_file(
        landing,
        REVIEWS,
        1,
        'R1,L1,G1,a 40" screen,5',
        'R2,L1,G1,"two\nlines",4',
        "R3,L1,G1,plain,3",
    )
    reviews_df = read(spark, REVIEWS, landing).select("review_text", "rating")
    assert_rows_equal(
        reviews_df, [('a 40" screen', 5.0), ("two\nlines", 4.0), ("plain", 3.0)]
    )


def random_reviews(seed, count):
    rng = random.Random(seed)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\n\n",
        "\\",
        " ",
        "word",
        "é🌞",
        "R9,L9,G9,fake,5\n",
        "x" * 70,
    ]
    texts = (
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 8, 40])))
        for _ in range(count)
    )
    return [
        csv_record([f"R{number}", "L1", "", text, "4.5"])
        for number, text in enumerate(texts)
    ]


@pytest.mark.parametrize("split", ["128m", "1000", "97"])
def test_quoted_newlines_are_preserved_for_any_split_size(
    spark, landing, configure, split
):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: split,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    records_by_day = {
        day_number: random_reviews(day_number, 60) for day_number in (1, 2)
    }
    for day_number, records in records_by_day.items():
        write_landing_file(landing, REVIEWS, day_number, *records)
    expected = [
        (fields[0], "L1", None, fields[3] or None, 4.5, day(day_number))
        for day_number, records in records_by_day.items()
        for fields in csv.reader(io.StringIO("\n".join(records), newline=""))
    ]
    assert_rows_equal(read(spark, REVIEWS, landing), expected)


def test_records_are_numbered_by_their_first_line(spark, landing, any_split):
    records = random_reviews(3, 25)
    path = write_landing_file(landing, REVIEWS, 1, *records)
    expected, line_number = [], 1
    for record in [",".join(REVIEWS.schema.names), *records]:
        expected.append((line_number, path.name, record))
        line_number += record.count("\n") + 1
    assert_rows_equal(read_folder_records(spark, str(landing)), expected)


def test_field_larger_than_a_split_is_not_truncated(spark, landing, configure):
    configure({MAX_PARTITION_BYTES_KEY: "50000"})
    text = 'say ""hi"", ' * 10_000 + "\nend"
    write_landing_file(landing, REVIEWS, 1, f'R1,L1,G1,"{text}",5')
    assert read(spark, REVIEWS, landing).first().review_text == text.replace('""', '"')


@pytest.mark.parametrize(
    "second_part", ["P2,B2,2,cash\n", 'P2,B2,2,"ca\n'], ids=["by line", "by record"]
)
def test_part_files_are_read_as_one_file_with_one_header(spark, landing, second_part):
    folder = landing / f"{daily_file_name(PAYMENTS, date(2026, 3, 1))}.gz"
    folder.mkdir()
    (folder / "_SUCCESS").touch()
    spans_parts = '"' in second_part
    for number, content in enumerate(
        ["header\nP1,B1,1,card\n", second_part, 'sh"\n' if spans_parts else "\n"]
    ):
        (folder / f"part-{number}.gz").write_bytes(gzip.compress(content.encode()))
    assert_rows_equal(
        read(spark, PAYMENTS, landing, suffix=".gz"),
        [
            ("P1", "B1", 1.0, "card", day(1)),
            ("P2", "B2", 2.0, "ca\nsh" if spans_parts else "cash", day(1)),
        ],
    )


@pytest.mark.parametrize(
    "names",
    [["_SUCCESS"], ["_SUCCESS", "part-0", "more.csv"]],
    ids=["none", "another file"],
)
def test_folder_with_no_part_files_or_with_other_files_raises(spark, landing, names):
    folder = landing / daily_file_name(PAYMENTS, day(1))
    folder.mkdir()
    for name in names:
        (folder / name).write_text("header\nP1,B1,1,card\n")
    with pytest.raises(ValueError, match="must hold part-"):
        read(spark, PAYMENTS, landing)


def test_large_file_is_read_in_multiple_partitions(spark, landing, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1000"})
    write_landing_file(
        landing, PAYMENTS, 1, *(f'P{number},B1,1,"a, b"' for number in range(500))
    )
    partition_counts_df = (
        read(spark, PAYMENTS, landing).groupBy(spark_partition_id()).count()
    )
    assert_rows_equal(
        partition_counts_df.agg(F.sum("count"), F.max("count") < 100), [(500, True)]
    )


def test_quoted_newline_late_in_large_file_is_detected(spark, landing, configure):
    configure({MAX_PARTITION_BYTES_KEY: "9000"})
    single_line_records = [f"P{number},B1,1,card" for number in range(1638)]
    write_landing_file(
        landing, PAYMENTS, 1, *single_line_records, 'last,B1,1,"two\nlines"'
    )
    method_counts_df = read(spark, PAYMENTS, landing).groupBy("payment_method").count()
    assert_rows_equal(
        method_counts_df, [("card", len(single_line_records)), ("two\nlines", 1)]
    )


def test_single_file_below_max_partition_size_is_read_in_parallel(spark, landing):
    write_landing_file(landing, PAYMENTS, 1, *["P1,B1,1," + "x" * 1000] * 8388)
    num_partitions = (
        read(spark, PAYMENTS, landing).select(spark_partition_id()).distinct().count()
    )
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


LINE_ENDINGS = {
    "LF": ["\n"],
    "CRLF": ["\r\n"],
    "CRLF header": ["\r\n", *["\n"] * 9],
    "LF header": ["\n", *["\r\n"] * 9],
}


@pytest.mark.parametrize(
    "later", ["card", '"voucher, partner"'], ids=["to the end", "up to another quote"]
)
def test_unclosed_quote_error_reports_only_the_malformed_file(
    spark, landing, any_split, later
):
    malformed_path = write_landing_file(
        landing,
        PAYMENTS,
        1,
        'P0,B1,5,"card',
        *(f"P{number},B1,5,{later}" for number in range(1, 20)),
    )
    write_landing_file(landing, PAYMENTS, 2, 'P1,B1,5,"two\nlines"')
    with pytest.raises(UnclosedQuoteError) as exc_info:
        read(spark, PAYMENTS, landing)
    assert exc_info.value.file_names == [malformed_path.name]
    assert_rows_equal(
        read_folder_records(spark, str(landing))
        .groupBy("file_name")
        .count()
        .select("count"),
        [(21,), (2,)],
    )


def test_file_names_are_not_glob_expanded_or_url_decoded(spark, landing):
    names = ["export [1].csv", "export 1.csv", "{a,b}*.csv", "100%41+é.csv"]
    for name in names:
        (landing / name).write_text(f"{name}\n", "utf-8")
    assert_rows_equal(
        read_folder_records(spark, str(landing)), [(1, name, name) for name in names]
    )


@pytest.mark.parametrize("split", ["128m", "3m"])
def test_field_exceeding_max_quoted_bytes_is_treated_as_unclosed(
    spark, landing, configure, split
):
    configure({MAX_PARTITION_BYTES_KEY: split, "spark.sql.files.minPartitionNum": "1"})
    write_landing_file(
        landing,
        PAYMENTS,
        1,
        'P0,B1,5,"card',
        *["x" * 999] * (MAX_QUOTED_BYTES // 1000 + 1),
        'P1,B1,5,7"',
    )
    with pytest.raises(UnclosedQuoteError):
        read(spark, PAYMENTS, landing)


def test_rows_are_unchanged_when_split_size_changes_between_scans(
    spark, landing, configure
):
    records = random_reviews(4, 80)
    write_landing_file(landing, REVIEWS, 1, *records)
    configure({MAX_PARTITION_BYTES_KEY: "900"})
    reviews_df = read(spark, REVIEWS, landing)
    configure({MAX_PARTITION_BYTES_KEY: "1300"})
    assert_rows_equal(
        reviews_df.select("review_id"),
        [(f"R{number}",) for number in range(len(records))],
    )


def test_no_shuffle_when_no_record_crosses_a_split(spark, landing, capsys):
    write_landing_file(landing, REVIEWS, 1, *random_reviews(5, 80))
    write_landing_file(landing, PAYMENTS, 1, 'P1,B1,5,"a, b"')
    read(spark, REVIEWS, landing).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    read(spark, PAYMENTS, landing).explain()
    assert not re.search(
        "Exchange hashpartitioning|MapInArrow", capsys.readouterr().out
    )
