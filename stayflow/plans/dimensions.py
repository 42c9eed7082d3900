"""Jobs that query dimension tables alongside the fact tables and keep them up to date."""

import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    explode,
    greatest,
    least,
    lit,
    year,
    zeroifnull,
)

from stayflow.catalog import create_database
from stayflow.feeds import BOOKINGS, FEEDS
from stayflow.functions.dates import date_range, utc_date
from stayflow.operators.combine import union_by_name
from stayflow.operators.profile import profile_cells, unpivot_to_cells
from stayflow.schemas import (
    BIGINT,
    CALENDAR_DAYS,
    DIMENSIONS,
    LISTINGS,
    STRING,
    columns,
)
from stayflow.scratch import materialize
from stayflow.sinks.csv_files import append_dimension_rows, overwrite_dimension
from stayflow.sinks.warehouse import FactTable
from stayflow.sources.dimensions import (
    register_dimension_tables,
    read_dimension_folder,
    read_dimension_tables,
)
from stayflow.sources.literals import create_local_df
from stayflow.sources.tables import Tables
from stayflow.storage import Storage
from stayflow.targets import Targets


def query_warehouse(spark: SparkSession, targets: Targets, statement: str) -> DataFrame:
    """Run Spark SQL against the three fact and seven dimension tables, registering any missing from the catalog.

    For the duration of the statement, referenced dimensions are temporary views that read large files in parallel.
    """
    register_dimension_tables(spark, targets)
    for feed in FEEDS:
        spark.catalog.refreshTable(FactTable(spark, targets, feed).name)
    referenced_dims = [
        d
        for d in DIMENSIONS
        if re.search(rf"\b{d.warehouse_table}\b", statement, re.IGNORECASE)
    ]
    with ExitStack() as stack:
        for dimension, df in zip(
            referenced_dims,
            read_dimension_tables(spark, targets, referenced_dims).values(),
        ):
            df.toDF(*dimension.warehouse_columns).createTempView(
                dimension.warehouse_table
            )
            stack.callback(spark.catalog.dropTempView, dimension.warehouse_table)
        stack.callback(
            spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
        )
        spark.catalog.setCurrentDatabase(
            create_database(spark, targets.warehouse, targets.database)
        )
        return spark.sql(statement)


def describe_dimension_tables(spark: SparkSession, targets: Targets) -> DataFrame:
    """Register the dimension folders as external tables and profile each column as a query would read it.

    Returns row, null and distinct counts and, for string columns, the total length in code points.
    """
    register_dimension_tables(spark, targets)
    tables = read_dimension_tables(spark, targets)
    cells_df = union_by_name(
        unpivot_to_cells(table.withColumn("table_name", lit(name)), ["table_name"])
        for name, table in tables.items()
    )
    columns_df = create_local_df(
        spark,
        [
            (name, field.name, 0 if field.dataType == STRING else None)
            for name, table in tables.items()
            for field in table.schema
        ],
        columns(table_name=STRING, column_name=STRING, empty_length=BIGINT),
    )
    return columns_df.join(
        profile_cells(cells_df, ["table_name"]), ["table_name", "column_name"], "left"
    ).select(
        "table_name",
        "column_name",
        *(
            zeroifnull(count_col).alias(count_col)
            for count_col in ("row_count", "null_count", "distinct_count")
        ),
        coalesce("text_length", "empty_length").alias("text_length"),
    )


def fill_calendar_gaps(bookings: DataFrame, calendar_dir: str) -> DataFrame:
    """Append missing dates within the range of valid bookings to the calendar dimension, and return the new rows."""
    spark = bookings.sparkSession
    Storage(spark).make_folder(calendar_dir)
    timestamp_cols = ("booking_date", "check_in_time", "check_out_time")
    min_date = utc_date(F.min(least(*timestamp_cols)))
    max_date = utc_date(F.max(greatest(*timestamp_cols)))
    bounds_df = bookings.filter(BOOKINGS.is_valid()).agg(
        min_date.alias("first"), max_date.alias("last")
    )
    dates_df = bounds_df.select(
        explode(date_range("first", "last")).alias("calendar_date")
    )
    missing_dates_df = dates_df.join(
        read_dimension_folder(spark, CALENDAR_DAYS, calendar_dir),
        "calendar_date",
        "left_anti",
    )
    new_rows_df = materialize(
        missing_dates_df.select(
            "calendar_date",
            date_format("calendar_date", "EEEE").alias("day_name"),
            date_format("calendar_date", "MMMM").alias("month_name"),
            year("calendar_date").cast(BIGINT).alias("year_no"),
        )
    )
    if not new_rows_df.isEmpty():
        append_dimension_rows(new_rows_df, CALENDAR_DAYS, calendar_dir)
    return new_rows_df


def listing_rating_refresh(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Overwrite the listings dimension with recomputed average ratings, and return the old and new values.

    The average covers the listing's current reviews that have a rating. Listings with no rated reviews keep
    their previous average.
    """
    tables = Tables(spark, data_dir)
    ratings = (
        tables.current_ratings()
        .groupBy("listing_id")
        .agg(count("rating").alias("rated_reviews"), avg("rating").alias("mean_rating"))
    )
    listings = tables.dimension(LISTINGS, *LISTINGS.schema.names[1:]).join(
        ratings, "listing_id", "left"
    )
    refreshed_df = materialize(
        listings.withColumns(
            {
                "previous_average": col("review_rating_average"),
                "rated_reviews": zeroifnull("rated_reviews"),
                "review_rating_average": coalesce(
                    "mean_rating", "review_rating_average"
                ),
            }
        ).drop("mean_rating")
    )
    overwrite_dimension(
        refreshed_df, LISTINGS, (targets or Targets.trial(spark)).dimensions
    )
    return refreshed_df.select(
        "listing_id", "previous_average", "rated_reviews", "review_rating_average"
    )
