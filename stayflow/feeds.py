"""Schemas, validation rules and transforms for the three daily feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from stayflow import schemas
from stayflow.functions.numbers import is_finite
from stayflow.operators import transforms
from stayflow.operators.latest import max_row_per_key
from stayflow.operators.rules import (
    Rule,
    violates_any_rule,
    in_order,
    in_range,
    positive,
    required,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """Definition of a daily feed whose files are named ``NAME-YYYY-MM-DD.csv``.

    ``transform`` prepares valid rows for the feed's warehouse table and ``fact_transform`` for its fact
    table. ``money`` names the monetary column that must be finite for a row to be included in aggregations.
    """

    name: str
    schema: StructType
    rules: tuple[Rule, ...]
    transform: Transform
    fact: schemas.Fact
    fact_transform: Transform = transforms.unchanged
    money: str | None = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def measure(self) -> str:
        """The name of the measure column (price, amount or rating), which is the same in the fact table."""
        return next(
            field.name for field in self.schema if field.dataType == schemas.DOUBLE
        )

    @property
    def row_schema(self) -> StructType:
        """The CSV schema followed by ``feed_date``, the date parsed from the file name."""
        return StructType([*self.schema, StructField("feed_date", schemas.DATE)])

    @property
    def fact_rules(self) -> tuple[Rule, ...]:
        """The feed's rules plus the fact table's NOT NULL constraints, which Spark does not enforce on files."""
        column_pairs = zip(self.schema.names, self.fact.schema.names)
        not_null_columns = [
            feed_col
            for feed_col, fact_col in column_pairs
            if fact_col not in self.fact.optional + self.fact.filled
        ]
        return (*self.rules, required("not_null_constraint", *not_null_columns))

    @property
    def precedence(self) -> list[str]:
        """Sort columns for deterministic deduplication: latest ``feed_date``, then greatest values to break ties."""
        return ["feed_date", *self.schema.names[1:]]

    def is_valid(self) -> Column:
        return ~violates_any_rule(self.rules)

    def is_usable(self) -> Column:
        """Check that a row is valid and any ``money`` value is finite, since the rules allow NaN and infinity."""
        return (
            self.is_valid() & is_finite(self.money) if self.money else self.is_valid()
        )

    def current(self, df: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
        """Return the latest usable row per key, with any ``aggregates`` computed over all of the key's usable rows.

        When only some ``columns`` are selected, tie-breakers ranked after all of them cannot affect the result.
        They are pruned to avoid reading and shuffling them, which matters most for the review text.
        """
        output_columns = columns or self.row_schema.names
        last_rank = max(
            (
                rank
                for rank, name in enumerate(self.precedence)
                if name in output_columns
            ),
            default=0,
        )
        latest_df = max_row_per_key(
            df.filter(self.is_usable()),
            [self.key],
            self.precedence[: last_rank + 1],
            **aggregates
        )
        return latest_df.select(*output_columns, *aggregates)


BOOKINGS = Feed(
    name="bookings",
    schema=schemas.BOOKING_CSV_SCHEMA,
    rules=(
        required(
            "missing_value",
            "booking_id",
            "listing_id",
            "guest_id",
            "booking_date",
            "check_in_time",
            "check_out_time",
            "price",
        ),
        positive("invalid_price", "price"),
        in_order("invalid_dates", "check_in_time", "check_out_time"),
    ),
    transform=transforms.enrich_bookings,
    fact=schemas.BOOKING_FACT,
    money="price",
)

PAYMENTS = Feed(
    name="payments",
    schema=schemas.PAYMENT_CSV_SCHEMA,
    rules=(
        required(
            "missing_value", "payment_id", "booking_id", "amount", "payment_method"
        ),
        positive("invalid_amount", "amount"),
    ),
    transform=transforms.normalize_payments,
    fact=schemas.PAYMENT_FACT,
    fact_transform=transforms.normalize_payments,
    money="amount",
)

REVIEWS = Feed(
    name="reviews",
    schema=schemas.REVIEW_CSV_SCHEMA,
    rules=(
        required("missing_value", "review_id", "listing_id"),
        in_range("invalid_rating", "rating", 1, 5),
    ),
    transform=transforms.normalize_reviews,
    fact=schemas.REVIEW_FACT,
    fact_transform=transforms.fill_reviews,
)

FEEDS = (BOOKINGS, PAYMENTS, REVIEWS)
