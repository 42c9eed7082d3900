"""Refresh of the stored tables used by audits, reports and models from their source files."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit, zeroifnull

from stayflow.feeds import FEEDS, Feed
from stayflow.operators.combine import union_by_name
from stayflow.schemas import BIGINT, DIMENSIONS, STRING, Dimension
from stayflow.scratch import temporary_caches
from stayflow.session import run_concurrently
from stayflow.sinks.archive import find_archives
from stayflow.sinks.by_day import overwrite_daily_partitions
from stayflow.sinks.ledger import Ledger
from stayflow.sinks.warehouse import overwrite_table
from stayflow.sources.dimensions import list_dimension_files, read_numbered_rows
from stayflow.sources.feed_files import read_feed_files
from stayflow.sources.records import read_folder_records
from stayflow.sources.tables import LANDING_RECORDS, Tables, parquet_file_name
from stayflow.storage import FileEntry, Storage, join
from stayflow.targets import Targets


def refresh_tables(
    spark: SparkSession,
    landing_dir: str,
    targets: Targets,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Refresh every table in ``data_dir``, creating any that do not exist.

    Feed histories are loaded incrementally from the archive, dimensions are rebuilt if their files have changed, and
    the landing records table is overwritten with the current contents of the landing folder.
    """
    jobs = [
        *(
            partial(extend_history, spark, feed, targets.archive, data_dir)
            for feed in feeds
        ),
        *(
            partial(rebuild_dimension, spark, dimension, targets.dimensions, data_dir)
            for dimension in DIMENSIONS
        ),
        lambda: overwrite_table(
            read_folder_records(spark, landing_dir),
            data_dir,
            parquet_file_name(LANDING_RECORDS),
        ),
    ]
    run_concurrently(spark, lambda job: job(), jobs)


def extend_history(
    spark: SparkSession, feed: Feed, archive: str, data_dir: str
) -> list[date]:
    """Write the typed rows, valid or not, of new or replaced archives to the history and return their feed dates."""
    storage = Storage(spark)
    table_dir = join(data_dir, parquet_file_name(feed.name))
    if any(
        not name.startswith(("feed_date=", "_", "."))
        for name in storage.names(table_dir)
    ):
        raise ValueError(
            f"{table_dir} is not partitioned by feed_date, so days cannot be added to it"
        )
    files_by_day = {
        file.feed_date: file for file in find_archives(spark, feed, archive)
    }
    fingerprints = {
        day: _fingerprint_files(file.parts) for day, file in files_by_day.items()
    }
    ledger = Ledger(spark, join(table_dir, "_ledger"))
    outdated_days = ledger.outdated(fingerprints)
    # A compressed row takes more than one byte, so file sizes can serve as a proxy for row counts.
    file_sizes = {day: files_by_day[day].size for day in outdated_days}
    overwrite_daily_partitions(
        read_feed_files(spark, feed, [files_by_day[day] for day in outdated_days]),
        file_sizes,
        table_dir,
    )
    if outdated_days:
        ledger.finish({day: fingerprints[day] for day in outdated_days})
    return outdated_days


def rebuild_dimension(
    spark: SparkSession, dimension: Dimension, root: str, data_dir: str
) -> bool:
    """Rebuild the dimension table, with row numbers, if its files in ``root`` changed; return whether it was rebuilt."""
    storage = Storage(spark)
    source_dir = join(root, dimension.name)
    table_name = parquet_file_name(dimension.name)
    source_files = (
        part
        for parts in list_dimension_files(spark, source_dir).values()
        for part in parts
    )
    marker_path = join(
        data_dir, table_name, f"_built-from-{_fingerprint_files(source_files)}"
    )
    if storage.exists(marker_path):
        return False
    with temporary_caches() as cache:
        overwrite_table(
            read_numbered_rows(spark, dimension, source_dir, cache),
            data_dir,
            table_name,
        )
    storage.make_marker(marker_path)
    return True


def describe_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each row of the feed histories and dimensions, so that two refreshes can be compared.

    Each summary has the row's ``feed_date`` or ``row_no``, its id as a string, its null count, the total length of
    its string columns and, for feeds, its price, amount or rating.
    """

    def summarize_rows(table: Feed | Dimension, df: DataFrame) -> DataFrame:
        string_lengths = (
            zeroifnull(length(field.name))
            for field in table.schema
            if field.dataType == STRING
        )
        return df.withColumns(
            {
                "table_name": lit(table.name),
                "record_id": col(table.key).cast(STRING),
                "null_cells": sum(
                    isnull(name).cast("int") for name in table.schema.names
                ),
                "text_length": sum(string_lengths, lit(0).cast(BIGINT)),
            }
        ).drop(*table.schema.names)

    tables = Tables(spark, data_dir)
    history_dfs = [
        summarize_rows(
            feed, tables.delivered(feed).withColumn("measure", col(feed.measure))
        )
        for feed in FEEDS
    ]
    summary_df = union_by_name(
        [
            *history_dfs,
            *(
                summarize_rows(dimension, tables.dimension_rows(dimension))
                for dimension in DIMENSIONS
            ),
        ]
    )
    return summary_df.select(
        "table_name",
        "feed_date",
        "row_no",
        "record_id",
        "null_cells",
        "text_length",
        "measure",
    )


def _fingerprint_files(files: Iterable[FileEntry]) -> int:
    """Return a hash that changes whenever a file is added, removed or rewritten, even at the same size."""
    return int.from_bytes(
        hashlib.sha256(
            repr([(f.path, f.size, f.modified) for f in files]).encode()
        ).digest()[:8]
    )
