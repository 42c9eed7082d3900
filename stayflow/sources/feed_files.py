"""Read CSV files with an explicit schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from pyspark.sql.types import StructType

from stayflow.feeds import Feed
from stayflow.functions.cells import parse_field, with_csv_fields
from stayflow.functions.dates import date_literal
from stayflow.sources.landing import DailyFile
from stayflow.sources.records import read_records


def read_feed_files(
    spark: SparkSession, feed: Feed, files: Sequence[DailyFile]
) -> DataFrame:
    """Read plain or gzipped daily files into typed rows, adding each file's ``feed_date``."""
    df = read_typed_rows(spark, {file.name: file.paths for file in files}, feed.schema)
    date_from_name = substring("file_name", len(feed.name) + 2, len("YYYY-MM-DD")).cast(
        "date"
    )
    feed_date = date_literal(files[0].feed_date) if len(files) == 1 else date_from_name
    return df.select(*feed.schema.names, feed_date.alias("feed_date"))


def read_typed_rows(
    spark: SparkSession, files: Mapping[str, Sequence[str]], schema: StructType
) -> DataFrame:
    """Parse ``files`` (see ``read_records``) into the columns of ``schema``, plus ``file_name`` and ``record_no``.

    Each file's header and any empty records are skipped without parsing. Fields map to columns by position.
    Empty, missing and unparsable fields become null, and extra fields are dropped.
    """
    records_df = read_records(spark, files).filter(
        (col("record_no") > 1) & (col("record_text") != "")
    )
    typed_columns = [
        parse_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return with_csv_fields(records_df, schema.names).select(
        *typed_columns, "file_name", "record_no"
    )
