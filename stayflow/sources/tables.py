"""Access to the stored tables used by audits, reports and models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from stayflow.feeds import FEEDS, REVIEWS, Feed
from stayflow.operators.combine import union_by_name
from stayflow.operators.latest import max_row_per_key
from stayflow.schemas import RAW_RECORD_SCHEMA, Dimension
from stayflow.scratch import materialize
from stayflow.storage import join

LANDING_RECORDS = "landing_records"


def parquet_file_name(table: str) -> str:
    return f"{table}.parquet"


@dataclass(frozen=True)
class Tables:
    """A data folder in which each table is a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def delivered(self, feed: Feed) -> DataFrame:
        """Read a feed's full history as delivered: typed, but including invalid and duplicate rows."""
        return self._read(feed.name, feed.row_schema)

    def current(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest usable record for each id in a feed, optionally selecting only ``columns``."""
        return feed.current(self.delivered(feed), *columns)

    def current_ratings(self) -> DataFrame:
        """Return the current reviews without ``review_text``.

        The text is needed as a tie-breaker only when versions match on all higher-precedence columns but differ in
        rating. It makes up most of a review's size, so it is shuffled only for those ids.
        """
        reviews_df = self.delivered(REVIEWS)
        order_columns = [name for name in REVIEWS.precedence if name != "review_text"]
        lowest_tied_rating = F.max(
            struct(*order_columns[:-1], -zeroifnull("rating"), "rating")
        )["rating"]
        candidates_df = max_row_per_key(
            reviews_df.filter(REVIEWS.is_usable()),
            [REVIEWS.key],
            order_columns,
            rival=lowest_tied_rating,
        )
        is_unambiguous = col("rating").eqNullSafe(col("rival"))
        tied_keys_df = materialize(
            candidates_df.filter(~is_unambiguous).select(REVIEWS.key)
        )
        resolved_df = REVIEWS.current(
            reviews_df.join(tied_keys_df, REVIEWS.key, "left_semi"),
            REVIEWS.key,
            *order_columns,
        )
        return (
            candidates_df.filter(is_unambiguous).drop("rival").unionByName(resolved_df)
        )

    def for_each_feed(self, audit: Callable[[Feed, DataFrame], DataFrame]) -> DataFrame:
        """Apply ``audit`` to every feed and its delivered rows, and union the results with a ``feed`` column."""
        return union_by_name(
            audit(feed, self.delivered(feed)).select(lit(feed.name).alias("feed"), "*")
            for feed in FEEDS
        )

    def dimension_rows(self, dimension: Dimension) -> DataFrame:
        """Read all rows of a dimension with their ``row_no``, including superseded rows."""
        return self._read(dimension.name, dimension.row_schema)

    def dimension(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the key and ``attributes`` of the latest row per non-null key, so that joins do not fan out."""
        keyed_df = self.dimension_rows(dimension).filter(col(dimension.key).isNotNull())
        return max_row_per_key(keyed_df, [dimension.key], ["row_no", *attributes]).drop(
            "row_no"
        )

    def landing_records(self) -> DataFrame:
        """Read the raw CSV records of the files pending in the landing folder."""
        return self._read(LANDING_RECORDS, RAW_RECORD_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            join(self.folder, parquet_file_name(name))
        )
