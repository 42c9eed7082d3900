"""Column profiling with exact statistics computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from stayflow.functions.numbers import is_finite
from stayflow.schemas import DATE, TIMESTAMP


def _to_cell_struct(field: StructField) -> Column:
    """Build a struct of the column's name and value, using the fields that store its type losslessly."""
    value = col(field.name)
    string_value = integer_value = numeric_value = lit(None)
    if isinstance(field.dataType, IntegralType):
        integer_value = numeric_value = value
    elif isinstance(field.dataType, NumericType):
        numeric_value = value
    elif field.dataType == TIMESTAMP:
        integer_value = unix_micros(value)
    elif field.dataType == DATE:
        integer_value = unix_date(value)
    else:
        string_value = value
    return struct(
        lit(field.name).alias("column_name"),
        string_value.cast("string").alias("text"),
        integer_value.cast("bigint").alias("whole"),
        numeric_value.cast("double").alias("number"),
    )


def unpivot_to_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the non-key columns to one row per cell, so DataFrames with different schemas can be unioned."""
    return df.select(
        *keys,
        inline(array(*(_to_cell_struct(f) for f in df.schema if f.name not in keys)))
    )


def profile_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, numeric range and total text length per group and ``column_name``.

    Cells are first grouped by value, which distributes each column across all tasks. This grouping treats all
    NaNs as equal, and 0.0 as equal to -0.0. The range includes only finite numbers.
    """
    value_counts_df = cells_df.groupBy(
        *keys, "column_name", "text", "whole", "number"
    ).agg(count("*").alias("copies"))
    is_null = isnull("text") & isnull("whole") & isnull("number")
    finite_value = when(is_finite("number"), col("number"))
    return value_counts_df.groupBy(*keys, "column_name").agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(is_null, col("copies")).otherwise(0)).alias("null_count"),
        F.sum(when(trim("text") == "", col("copies")).otherwise(0)).alias(
            "blank_count"
        ),
        count_if(~is_null).alias("distinct_count"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
        F.sum(length("text") * col("copies")).alias("text_length"),
    )
