"""Data quality validation applied to every feed delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from stayflow.operators.rules import Rule, violates_any_rule, failure_reasons


def accepted(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the distinct valid rows. Rows include ``feed_date``, so deduplication is per delivery."""
    return df.filter(~violates_any_rule(rules)).distinct()


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, including duplicates, with a ``failure_reasons`` column."""
    return df.filter(violates_any_rule(rules)).withColumn(
        "failure_reasons", failure_reasons(rules)
    )


def count_rows_by_feed_date(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``rows_read`` and ``invalid_rows`` per ``feed_date``, including duplicates."""
    return df.groupBy("feed_date").agg(
        count("*").alias("rows_read"),
        count_if(violates_any_rule(rules)).alias("invalid_rows"),
    )
