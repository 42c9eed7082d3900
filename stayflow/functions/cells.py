"""Strict parsing of CSV records and fields.

Spark's casts accept far more than the feed formats allow: ``2026`` as a timestamp, ``15:00`` as that time
today, ``1f`` as a double. In a file with shifted columns such values would load as valid data, so a field is
cast only if it matches an accepted format and is null otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timezone,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType

from stayflow.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP

# RFC 4180: quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

# Accepted formats for typed fields.
INTEGER_PATTERN = r"[+-]?\d+"
DOUBLE_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|NaN|-?Infinity"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
PATTERNS_BY_TYPE = {
    INT: INTEGER_PATTERN,
    BIGINT: INTEGER_PATTERN,
    DOUBLE: DOUBLE_PATTERN,
    DATE: DATE_PATTERN,
}

# A field is quoted only if it starts with a quote. Possessive quantifiers avoid regex stack overflow on long text.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as ``data_type``, returning null if invalid. Timestamps without a time zone are UTC."""
    if data_type == STRING:
        return text
    if data_type in PATTERNS_BY_TYPE:
        return when(_full_match(text, PATTERNS_BY_TYPE[data_type]), text).try_cast(
            data_type
        )
    if data_type == TIMESTAMP:
        # Time zone parsing is slow and unnecessary in a UTC session. This check is constant-folded, not run per row.
        utc_text = when(current_timezone() == "UTC", text).otherwise(
            concat(text, lit("Z"))
        )
        return (
            when(_full_match(text, DATE_PATTERN + TIME_PATTERN), utc_text)
            .when(
                _full_match(text, DATE_PATTERN + TIME_PATTERN + TIMEZONE_PATTERN), text
            )
            .when(_full_match(text, DATE_PATTERN), concat(text, lit("T00:00:00Z")))
            .try_cast(TIMESTAMP)
        )
    raise TypeError(f"feeds have no cell format for {data_type.simpleString()}")


def strip_trailing_cr(record: Column) -> Column:
    """Strip a trailing carriage return, which is part of the line ending rather than the last field."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def with_csv_fields(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the unquoted fields of ``record_text`` as columns ``names``, by position. Empty or missing ones are null."""
    text = col("record_text")
    quote_aware_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    raw_fields = when(text.contains('"'), quote_aware_fields).otherwise(
        split(text, ",")
    )
    # Use a generator so the split runs once per record. A plain column would be inlined into every filter.
    split_df = records_df.withColumn("raw_cells", explode(array(raw_fields)))
    field_columns = [
        _unquote(get("raw_cells", position)).alias(name)
        for position, name in enumerate(names)
    ]
    return split_df.select(*records_df.columns, *field_columns)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def cell_count(record: Column) -> Column:
    """Count the fields in a record, including empty and trailing ones."""
    unquoted_text = regexp_replace(record, rf'(?<![^,]){_UNCLOSED_FIELD_PATTERN}"?', "")
    return length(unquoted_text) - length(replace(unquoted_text, lit(","))) + 1


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & _full_match(
        line, rf"(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}"
    )
