"""Quarantine for rejected rows, stored as CSV with a header for manual review.

Validation rules differ by table, so each table has its own quarantine directory: ``root/TABLE``.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring
from pyspark.sql.types import StructField, StructType

from stayflow.feeds import Feed
from stayflow.functions.cells import DATE_PATTERN
from stayflow.schemas import STRING
from stayflow.sinks.by_day import overwrite_daily_partitions
from stayflow.sinks.csv_files import LOSSLESS_CSV_OPTIONS, read_lossless_csv
from stayflow.sources.feed_files import read_typed_rows
from stayflow.sources.landing import list_part_files
from stayflow.sources.lines import scanned_file_name
from stayflow.storage import Storage, join, new_run_id

FAILURE_REASONS_FIELD = StructField("failure_reasons", STRING)

# Hadoop's local file system writes a checksum next to each file, which would make a manually edited file unreadable.
NO_CHECKSUM_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class DailyQuarantine:
    """Quarantine for a table that is loaded daily, with one ``FEED-invalid-YYYY-MM-DD.csv`` per day.

    ``table`` defaults to the feed's own warehouse table.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, table: str | None = None
    ):
        self.spark = spark
        self.feed = feed
        self.folder = join(root, table or feed.name)

    def name_of(self, day: date) -> str:
        return f"{self.feed.name}-invalid-{day.isoformat()}.csv"

    def write(self, df: DataFrame, daily_row_counts: Mapping[date, int]) -> None:
        """Overwrite the quarantine for each given day, removing it for days with no invalid rows."""
        overwrite_daily_partitions(
            df,
            daily_row_counts,
            self.folder,
            self.name_of,
            "csv",
            **LOSSLESS_CSV_OPTIONS,
            **NO_CHECKSUM_FS_OPTIONS,
        )

    def read(self) -> DataFrame:
        """Read all quarantined rows exactly as written, with ``feed_date`` and ``failure_reasons``."""
        df = read_lossless_csv(
            self.spark,
            StructType([*self.feed.schema, FAILURE_REASONS_FIELD]),
            self.folder,
        )
        feed_date = substring(
            scanned_file_name(), -len("YYYY-MM-DD.csv"), len("YYYY-MM-DD")
        ).cast("date")
        return df.select(
            *self.feed.schema.names,
            feed_date.alias("feed_date"),
            FAILURE_REASONS_FIELD.name,
        )

    def days(self) -> list[date]:
        """List the days that have a quarantine, ignoring files with other names, such as editor backups."""
        days = []
        for name in Storage(self.spark).names(self.folder):
            if match := re.fullmatch(
                rf"{re.escape(self.feed.name)}-invalid-({DATE_PATTERN})\.csv", name
            ):
                with suppress(ValueError):
                    days.append(date.fromisoformat(match[1]))
        return days

    def read_edited(self) -> DataFrame:
        """Read manually edited rows using the daily feed parser, with ``file_name`` and ``record_no``.

        A day may be a single file or a directory of part files, each with its own header.
        """
        storage, paths_by_name = Storage(self.spark), {}
        for entry in (
            storage.entry(join(self.folder, self.name_of(day))) for day in self.days()
        ):
            for part in list_part_files(storage, entry):
                paths_by_name[
                    join(entry.name, part.name) if entry.is_folder else entry.name
                ] = [part.path]
        feed_date = substring(
            "file_name", len(f"{self.feed.name}-invalid-") + 1, len("YYYY-MM-DD")
        ).cast("date")
        return read_typed_rows(self.spark, paths_by_name, self.feed.schema).withColumn(
            "feed_date", feed_date
        )


class AppendQuarantine:
    """Quarantine for an append-only table, with one ``FEED-invalid-RUN.csv`` per load."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed, table: str):
        self.spark = spark
        self.feed = feed
        self.folder = join(root, table)

    def append(self, df: DataFrame) -> None:
        df.write.options(**LOSSLESS_CSV_OPTIONS).csv(
            join(self.folder, f"{self.feed.name}-invalid-{new_run_id()}.csv")
        )

    def read(self) -> DataFrame:
        """Read the rejected rows from all loads, with ``feed_date`` and ``failure_reasons``."""
        return read_lossless_csv(
            self.spark,
            StructType([*self.feed.row_schema, FAILURE_REASONS_FIELD]),
            self.folder,
        )
