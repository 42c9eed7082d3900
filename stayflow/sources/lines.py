"""Read text files with line numbers, splitting each file across tasks without shuffling the text."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    substring_index,
    when,
    xxhash64,
)

from stayflow.functions.cells import has_unclosed_quote
from stayflow.schemas import BIGINT, STRING, columns
from stayflow.sources.landing import PART_PREFIX
from stayflow.sources.literals import create_local_df, create_empty_df
from stayflow.storage import Storage

LINE_SCHEMA = columns(piece=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING)


@dataclass(frozen=True)
class FileSplit:
    """The byte range of a file that one task reads. ``has_open_quote`` is set if any line has an unclosed quote."""

    key: int
    file_name: str
    has_open_quote: bool


def scanned_file_name() -> Column:
    """Return the name of each row's source file in a file scan, or the parent folder's name for a part file."""
    file_name = col("_metadata.file_name")
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return when(file_name.startswith(PART_PREFIX), folder_name).otherwise(file_name)


def read_lines(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[FileSplit]]:
    """Return the lines (``LINE_SCHEMA``) and ordered splits of ``files``, a mapping of file name to part paths.

    Only a line feed ends a line, and line numbers are 1-based. A first pass counts the lines in each split; only
    those counts are collected and broadcast, one row per split.
    """
    storage = Storage(spark)
    names_by_path = {
        storage.qualify(path): name for name, paths in files.items() for path in paths
    }
    if not names_by_path:
        return create_empty_df(spark, LINE_SCHEMA), []
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in names_by_path]
    scan_df = spark.read.text(escaped_paths, lineSep="\n").select(
        xxhash64(file_path, block_start).alias("piece"),
        file_path.alias("path"),
        block_start.alias("start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    scan_df = _with_fixed_splits(scan_df)
    split_stats_df = scan_df.groupBy("piece", "path", "start").agg(
        F.min("position").alias("first"),
        count("*").alias("lines"),
        bool_or(has_unclosed_quote(col("line_text"))).alias("has_open_quote"),
    )
    path_order = {path: index for index, path in enumerate(names_by_path)}
    splits = []
    offsets = []
    lines_before = dict.fromkeys(files, 0)
    for row in sorted(
        split_stats_df.collect(),
        key=lambda row: (path_order[unquote(row.path)], row.start),
    ):
        name = names_by_path[unquote(row.path)]
        splits.append(FileSplit(row.piece, name, row.has_open_quote))
        offsets.append((row.piece, name, lines_before[name] + 1 - row.first))
        lines_before[name] += row.lines
    joined_df = scan_df.join(
        broadcast(
            create_local_df(spark, offsets, LINE_SCHEMA[:2].add("shift", BIGINT))
        ),
        "piece",
    )
    return (
        joined_df.withColumn("line_no", col("position") + col("shift")).select(
            *LINE_SCHEMA.names
        ),
        splits,
    )


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's file splits, which Spark otherwise replans for every job based on the available executors."""
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)
