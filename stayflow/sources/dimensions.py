"""Readers for dimensions stored as CSV files, with one folder per dimension and one header row per file."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, floor, row_number

from stayflow.catalog import create_database, create_table
from stayflow.functions.cells import CSV_QUOTE_OPTIONS
from stayflow.operators.running import add_running_totals
from stayflow.operators.transforms import unchanged
from stayflow.schemas import BIGINT, DIMENSIONS, STRING, Dimension, columns
from stayflow.session import run_concurrently
from stayflow.sources.feed_files import read_typed_rows
from stayflow.sources.landing import list_part_files
from stayflow.sources.literals import create_local_df
from stayflow.storage import FileEntry, Storage, join
from stayflow.targets import Targets

DIMENSION_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "pathGlobFilter": "*.csv",
}
LINES_PER_BLOCK = 100_000
BLOCK_KEY_COLUMNS = ["file_no", "block_no"]


def list_dimension_files(
    spark: SparkSession, folder: str
) -> dict[str, tuple[FileEntry, ...]]:
    """Map each ``.csv`` file in the folder to its part files, ordered by modification time and then by name."""
    storage = Storage(spark)
    entries = [
        entry for entry in storage.children(folder) if entry.name.endswith(".csv")
    ]
    files = [(entry.name, list_part_files(storage, entry)) for entry in entries]
    return dict(
        sorted(
            files,
            key=lambda file: (
                max((part.modified for part in file[1]), default=0),
                file[0],
            ),
        )
    )


def read_dimension_folder(
    spark: SparkSession, dimension: Dimension, folder: str
) -> DataFrame:
    """Read the folder's ``.csv`` files like daily files: columns map by position and large files are split."""
    return _read(spark, dimension, list_dimension_files(spark, folder)).select(
        *dimension.schema.names
    )


def read_numbered_rows(
    spark: SparkSession,
    dimension: Dimension,
    folder: str,
    cache: Callable[[DataFrame], DataFrame] = unchanged,
) -> DataFrame:
    """Read the folder's rows with a leading 1-based ``row_no`` that runs across all files, oldest first.

    Rows are counted per block of lines and then numbered within each block. Pass ``cache`` to parse them only once.
    """
    files = list_dimension_files(spark, folder)
    file_numbers_df = create_local_df(
        spark, enumerate(files), columns(file_no=BIGINT, file_name=STRING)
    )
    df = (
        _read(spark, dimension, files)
        .join(file_numbers_df, "file_name")
        .drop("file_name")
    )
    df = cache(df).withColumn("block_no", floor(col("record_no") / LINES_PER_BLOCK))
    row_in_block = row_number().over(
        Window.partitionBy(*BLOCK_KEY_COLUMNS).orderBy("record_no")
    )
    joined_df = df.join(broadcast(_compute_block_offsets(df)), BLOCK_KEY_COLUMNS)
    return joined_df.select(
        (col("rows_before") + row_in_block).alias("row_no"), *dimension.schema.names
    )


def register_dimension_tables(
    spark: SparkSession, targets: Targets, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Register an external table over each dimension's folder, using the fact tables' database and naming style.

    The data is not copied. Spark reads these tables with one task per file, so this library's own queries use
    ``read_dimension_tables`` instead.
    """
    database = create_database(spark, targets.warehouse, targets.database)
    for dimension in dimensions:
        table_name = f"{database}.{dimension.warehouse_table}"
        data_types = (field.dataType for field in dimension.schema)
        schema = columns(**dict(zip(dimension.warehouse_columns, data_types)))
        create_table(
            spark,
            table_name,
            schema,
            join(targets.dimensions, dimension.name),
            "csv",
            **DIMENSION_CSV_OPTIONS,
        )
        spark.catalog.refreshTable(table_name)


def read_dimension_tables(
    spark: SparkSession, targets: Targets, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Read the warehouse's dimension folders into DataFrames keyed by dimension name."""

    def read_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        return dimension.name, read_dimension_folder(
            spark, dimension, join(targets.dimensions, dimension.name)
        )

    return dict(run_concurrently(spark, read_dimension, dimensions))


def _read(
    spark: SparkSession, dimension: Dimension, files: dict[str, tuple[FileEntry, ...]]
) -> DataFrame:
    return read_typed_rows(
        spark,
        {name: [p.path for p in parts] for name, parts in files.items()},
        dimension.schema,
    )


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    """Compute ``rows_before`` for each block. There is roughly one block per split, so counts are collected once."""
    counts_df = df.groupBy(*BLOCK_KEY_COLUMNS).agg(count("*").alias("rows"))
    local_counts_df = create_local_df(
        df.sparkSession, counts_df.collect(), counts_df.schema
    ).coalesce(1)
    return add_running_totals(
        local_counts_df, [], col("file_no"), "block_no", ["rows"]
    ).select(*BLOCK_KEY_COLUMNS, "rows_before")
