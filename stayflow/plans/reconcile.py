"""Reconciliation of a table and its quarantine against the archived source files."""

import csv
import gzip
import io
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.feeds import FEEDS, Feed
from stayflow.functions.dates import date_in
from stayflow.operators.combine import union_by_name
from stayflow.operators.rules import violates_any_rule
from stayflow.plans.load import Destination, DestinationFactory, fact_table
from stayflow.schemas import BIGINT, DATE, columns
from stayflow.session import run_concurrently
from stayflow.sinks.archive import find_archives
from stayflow.sources.feed_files import read_feed_files
from stayflow.sources.landing import DailyFile
from stayflow.sources.literals import create_local_df
from stayflow.targets import Targets
from stayflow.tasks import ship_package


def reconcile(
    spark: SparkSession,
    targets: Targets,
    feeds: Sequence[Feed] = FEEDS,
    days: Collection[date] | None = None,
    destination_factory: DestinationFactory = fact_table,
) -> DataFrame:
    """Revalidate the archives and compare the result with the stored data, without modifying anything.

    Returns one row per ``feed``, ``feed_date`` and ``target`` with expected or actual rows, giving ``expected_rows``,
    ``found_rows`` and a ``status``: ok, rows_missing, rows_surplus or values_differ. The targets are the warehouse,
    the quarantine and the reader. The reader target compares the row count from the pipeline's CSV reader with a raw
    record count from an independent parser, so that a bug in the reader cannot go undetected.

    Rows are compared by the sum of their hashes to avoid shuffling text. Rows released from the quarantine belong
    to no feed date, so they appear only as missing from the quarantine.
    """

    def build_feed_entries(feed: Feed) -> DataFrame:
        destination = destination_factory(spark, targets, feed)
        files = find_archives(spark, feed, targets.archive, days)
        stored_dfs = {
            "warehouse": destination.table.read(),
            "quarantine": destination.quarantine.read(),
        }
        found_df = union_by_name(
            _to_reconciliation_rows(
                df,
                lit(target),
                "found",
                lit(1),
                _row_hash(df.drop("failure_reasons").columns),
            )
            for target, df in stored_dfs.items()
        )
        entry_dfs = [
            _compute_expected_totals(read_feed_files(spark, feed, files), destination),
            _to_reconciliation_rows(
                count_raw_records(spark, files),
                lit("reader"),
                "expected",
                col("records"),
                lit(0),
            ),
            found_df.filter(isnotnull("feed_date") if days is None else date_in(days)),
        ]
        return union_by_name(entry_dfs).withColumn("feed", lit(feed.name))

    def sum_for_side(side: str, value: Column) -> Column:
        return zeroifnull(F.sum(when(col("side") == side, value)))

    row_count = col("rows")
    checksum = col("hash").cast("decimal(19,0)") * col("rows").cast("decimal(15,0)")
    status = (
        when(
            sum_for_side("found", row_count) < sum_for_side("expected", row_count),
            "rows_missing",
        )
        .when(
            sum_for_side("found", row_count) > sum_for_side("expected", row_count),
            "rows_surplus",
        )
        .when(
            sum_for_side("found", checksum) != sum_for_side("expected", checksum),
            "values_differ",
        )
        .otherwise("ok")
    )
    count_aggs = [
        sum_for_side(side, row_count).alias(f"{side}_rows")
        for side in ("expected", "found")
    ]
    entries_df = union_by_name(run_concurrently(spark, build_feed_entries, feeds))
    return entries_df.groupBy("feed", "feed_date", "target").agg(
        *count_aggs, status.alias("status")
    )


def count_raw_records(spark: SparkSession, archives: Sequence[DailyFile]) -> DataFrame:
    """Count the data ``records`` of each non-empty archive by ``feed_date``, using Python's ``csv`` module.

    Each gzip member is parsed twice, starting outside and inside quotes, so that members can be counted in parallel.
    """
    ship_package(spark)
    paths = [path for archive in archives for path in archive.paths]
    counts = defaultdict(int)
    if paths:
        members_df = (
            spark.read.format("binaryFile").load(paths).select("path", "content")
        )
        schema = "path string, starts_quoted boolean, first long, later long, ends_quoted boolean"
        results = {
            (row.path, row.starts_quoted): row
            for row in members_df.mapInArrow(_count_member_records, schema).collect()
        }
    for archive in archives:
        is_quoted = False
        for index, path in enumerate(archive.paths):
            result = results[path, is_quoted]
            counts[archive.feed_date] += result.later + (
                result.first if index and not is_quoted else 0
            )
            is_quoted = result.ends_quoted
    return create_local_df(
        spark,
        [row for row in counts.items() if row[1]],
        columns(feed_date=DATE, records=BIGINT),
    )


def _count_member_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for member in (row for batch in batches for row in batch.to_pylist()):
        for starts_quoted in (False, True):
            # Append a lone comma as a sentinel line: it parses as two empty fields unless a quote is still open.
            lines = chain(
                ['"\n'] * starts_quoted, _read_sanitized_lines(member["content"]), [","]
            )
            first_count, later_count, record = None, 0, None
            for record in csv.reader(lines):
                first_count, later_count = (
                    (int(bool(record)), 0)
                    if first_count is None
                    else (first_count, later_count + bool(record))
                )
            ends_quoted = record != ["", ""]
            counts = {
                "first": first_count if later_count or ends_quoted else 0,
                "later": max(later_count - (not ends_quoted), 0),
            }
            result = {
                "path": member["path"],
                "starts_quoted": starts_quoted,
                **counts,
                "ends_quoted": ends_quoted,
            }
            yield pa.RecordBatch.from_pylist([result])


def _read_sanitized_lines(gzip_bytes: bytes) -> Iterable[str]:
    """Yield decompressed lines without carriage returns, which the ``csv`` module would treat as line endings."""
    with io.TextIOWrapper(
        gzip.open(io.BytesIO(gzip_bytes)), "utf-8-sig", "replace", newline="\n"
    ) as lines:
        yield from (
            line.removesuffix("\n").removesuffix("\r").replace("\r", " ") + "\n"
            for line in lines
        )


def _compute_expected_totals(df: DataFrame, destination: Destination) -> DataFrame:
    """Compute the expected table and quarantine contents and the reader's row count in a single pass."""
    audit_cols = {
        "is_refused": violates_any_rule(destination.rules),
        "as_delivered": _row_hash(df.columns),
    }
    prepared_df = destination.table.prepare(df.withColumns(audit_cols), *audit_cols)
    stored_hash = _row_hash(prepared_df.drop(*audit_cols).columns).alias("as_stored")
    distinct_df = prepared_df.groupBy("feed_date", *audit_cols, stored_hash).count()
    is_rejected = col("is_refused")
    row_count = col("count")
    expected = _reconciliation_struct(
        when(is_rejected, "quarantine").otherwise("warehouse"),
        "expected",
        when(is_rejected, row_count).otherwise(1),
        when(is_rejected, col("as_delivered")).otherwise(col("as_stored")),
    )
    return distinct_df.select(
        "feed_date",
        inline(
            array(
                expected,
                _reconciliation_struct(lit("reader"), "found", row_count, lit(0)),
            )
        ),
    )


def _reconciliation_struct(
    target: Column, side: str, row_count: Column, row_hash: Column
) -> Column:
    metrics = row_count.cast(BIGINT).alias("rows"), row_hash.cast(BIGINT).alias("hash")
    return struct(target.alias("target"), lit(side).alias("side"), *metrics)


def _to_reconciliation_rows(df: DataFrame, *entry_fields: Column | str) -> DataFrame:
    return df.select(
        "feed_date", _reconciliation_struct(*entry_fields).alias("entry")
    ).select("feed_date", "entry.*")


def _row_hash(column_names: Sequence[str]) -> Column:
    """Hash the columns as JSON, so that nulls in different columns produce different hashes."""
    return xxhash64(
        to_json(
            struct(*column_names),
            {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
        )
    )
