"""Geographic distribution of locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, isnotnull, lit, when

from stayflow.schemas import LOCATIONS
from stayflow.sources.tables import Tables

CELLS_PER_DEGREE = 4


def location_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations in each quarter-degree grid cell and in the 3x3 neighborhood centered on it.

    Out-of-range coordinates and the placeholder (0, 0) are excluded. The grid does not wrap around.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    cell_counts = (
        Tables(spark, data_dir)
        .dimension(LOCATIONS, "latitude", "longitude")
        .filter(
            latitude.between(-90, 90)
            & longitude.between(-180, 180)
            & ((latitude != 0) | (longitude != 0))
        )
        .groupBy(
            floor(latitude * CELLS_PER_DEGREE).cast("int").alias("row"),
            floor(longitude * CELLS_PER_DEGREE).cast("int").alias("column"),
        )
        .agg(count("*").alias("locations"))
    )
    offsets = explode(lit([-1, 0, 1]))
    is_center_cell = (col("north") == 0) & (col("east") == 0)
    return (
        cell_counts.withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            (col("row") + col("north")).alias("lat_cell"),
            (col("column") + col("east")).alias("lon_cell"),
        )
        .agg(
            F.sum(when(is_center_cell, col("locations"))).alias("location_count"),
            F.sum("locations").alias("nearby_count"),
        )
        .filter(isnotnull("location_count"))
    )
