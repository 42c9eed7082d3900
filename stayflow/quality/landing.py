"""Pre-load checks on files in the landing zone.

The checks work on raw records: ``record_no``, ``file_name`` and ``record_text``. These come from the stored
``landing_records`` table, or from the files themselves through ``stayflow.sources.records.read_folder_records``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayflow.feeds import FEEDS, Feed
from stayflow.functions.cells import (
    cell_count,
    parse_field,
    with_csv_fields,
    strip_trailing_cr,
)
from stayflow.functions.dates import date_range
from stayflow.functions.text import unicode_lower
from stayflow.operators.combine import union_by_name
from stayflow.schemas import STRING
from stayflow.scratch import materialize
from stayflow.sources.landing import extract_feed_date, extract_feed_name
from stayflow.sources.tables import Tables


def feed_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily status from the first to the last delivery: processed, waiting, empty or missing."""
    tables = Tables(spark, data_dir)
    processed = tables.for_each_feed(
        lambda _, df: df.groupBy("feed_date").agg(count("*").alias("processed"))
    )
    has_text = col("record_text") != ""
    data_record_count = count_if(has_text) - min_by(has_text, "record_no").cast("int")
    landed = (
        tables.landing_records()
        .groupBy("file_name")
        .agg(data_record_count.alias("waiting"))
        .select(
            extract_feed_name("file_name").alias("feed"),
            extract_feed_date("file_name").alias("feed_date"),
            "waiting",
        )
    )
    observed = (
        union_by_name([processed, landed])
        .groupBy("feed", "feed_date")
        .agg(F.sum("processed").alias("processed"), F.sum("waiting").alias("waiting"))
    )
    observed = materialize(observed)
    expected = (
        observed.agg(
            F.min("feed_date").alias("first"), F.max("feed_date").alias("last")
        )
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .select("feed", explode(date_range("first", "last")).alias("feed_date"))
    )
    status = (
        when(col("processed") > 0, "processed")
        .when(col("waiting") > 0, "waiting")
        .when(col("waiting") == 0, "empty")
        .otherwise("missing")
    )
    return expected.join(observed, ["feed", "feed_date"], "left").select(
        "feed",
        "feed_date",
        status.alias("status"),
        coalesce("processed", "waiting", lit(0)).alias("row_count"),
    )


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's header with its feed's schema, since schema drift raises no error on load."""
    return check_headers(Tables(spark, data_dir).landing_records())


def malformed_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed records that a permissive CSV read would silently pad, truncate or parse as nulls."""
    return find_malformed_records(Tables(spark, data_dir).landing_records())


def check_headers(records: DataFrame) -> DataFrame:
    """Return each file's header and status, with counts of non-header records, repeated headers and empty records.

    The status is stray_file, ok, reordered, extra_columns or mismatch. Column names are compared ignoring case
    and surrounding spaces and quotes.
    """
    text = col("record_text")
    header = col("header_text")
    files = materialize(
        records.groupBy("file_name").agg(
            F.min("record_no").alias("record_no"),
            (count("*") - 1).alias("record_count"),
            count_if(text == "").alias("empty_records"),
        )
    )
    files = materialize(records.join(files, ["file_name", "record_no"]))
    repeated_headers = (
        records.join(files, ["file_name", "record_text"], "left_semi")
        .groupBy("file_name")
        .agg((count("*") - 1).alias("repeated_headers"))
    )
    return (
        files.withColumnRenamed("record_text", "header_text")
        .join(repeated_headers, "file_name")
        .select(
            "file_name",
            header,
            _header_status(extract_feed_name("file_name"), header).alias("status"),
            "record_count",
            "repeated_headers",
            (col("empty_records") - (header == "").cast("int")).alias("empty_records"),
        )
    )


def _header_status(feed_name: Column, header: Column) -> Column:
    actual = transform(
        split(unicode_lower(header), ","), lambda name: btrim(name, lit(' "'))
    )
    expected = coalesce(
        *(when(feed_name == feed.name, lit(feed.schema.names)) for feed in FEEDS)
    )
    return (
        when(feed_name.isNull(), "stray_file")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .when(F.slice(actual, 1, size(expected)) == expected, "extra_columns")
        .otherwise("mismatch")
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return data records from daily files that have the wrong ``cell_count`` or any ``unparsable_columns``."""
    headers = records.groupBy("file_name").agg(F.min("record_no").alias("header_no"))
    files = materialize(
        headers.withColumn("feed", extract_feed_name("file_name"))
    ).filter(col("feed").isNotNull())
    text = col("record_text")
    records = records.withColumn("record_text", strip_trailing_cr(text))
    data_records = records.join(files, "file_name").filter(
        (col("record_no") > col("header_no")) & (text != "")
    )

    field_cols = [
        f"cell_{position}"
        for position in range(max(len(feed.schema) for feed in FEEDS))
    ]
    parsed_records = with_csv_fields(data_records, field_cols)
    diagnostics = struct(
        cell_count(text).alias("cell_count"),
        concat_ws(
            ",",
            *(name for feed in FEEDS for name in _unparsable_columns(feed, field_cols)),
        ).alias("unparsable_columns"),
    )
    expected_field_count = coalesce(
        *(when(col("feed") == feed.name, len(feed.schema)) for feed in FEEDS)
    )
    return (
        parsed_records.select(
            "record_no", "file_name", "feed", inline(array(diagnostics))
        )
        .filter(
            (col("cell_count") != expected_field_count)
            | (col("unparsable_columns") != "")
        )
        .drop("feed")
    )


def _unparsable_columns(feed: Feed, field_cols: list[str]) -> list[Column]:
    """Build one expression per non-string feed column that yields its name when a non-null value fails to parse."""
    return [
        when(
            (col("feed") == feed.name)
            & isnotnull(raw_col)
            & parse_field(col(raw_col), field.dataType).isNull(),
            field.name,
        )
        for raw_col, field in zip(field_cols, feed.schema)
        if field.dataType != STRING
    ]
