"""Primary and foreign key audits. Neither the source nor the warehouse enforces these constraints."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from stayflow.feeds import BOOKINGS, FEEDS, PAYMENTS, Feed
from stayflow.functions.dates import utc_date
from stayflow.functions.text import normalize_text
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.operators.gate import accepted
from stayflow.schemas import DIMENSIONS, STRING, TIMESTAMP, Dimension, columns
from stayflow.sources.literals import create_local_df
from stayflow.sources.tables import Tables


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the key of the ``parent`` table. Timestamps are matched on their UTC date."""

    child_table: str
    child_column: str
    parent: str


STAR_SCHEMA_TABLES = {table.name: table for table in (*FEEDS, *DIMENSIONS)}
FOREIGN_KEYS = (
    ForeignKey("bookings", "listing_id", "listings"),
    ForeignKey("bookings", "guest_id", "guests"),
    ForeignKey("bookings", "booking_date", "calendar_days"),
    ForeignKey("payments", "booking_id", "bookings"),
    ForeignKey("reviews", "listing_id", "listings"),
    ForeignKey("reviews", "guest_id", "guests"),
    ForeignKey("listings", "property_type_id", "property_types"),
    ForeignKey("listings", "city_id", "cities"),
    ForeignKey("listings", "country_id", "countries"),
)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that daily appends load more than once. One version is a redelivery; several are a conflict."""

    def get_loaded_rows(feed: Feed, df: DataFrame) -> DataFrame:
        # Partial aggregation collapses duplicates before the shuffle; joining on the repeated ids first would not.
        # The size of each collected set is bounded by the number of calendar days.
        feed_dates = collect_set("feed_date").alias("days")
        versions = (
            df.filter(feed.is_valid()).groupBy(*feed.schema.names).agg(feed_dates)
        )
        return versions.select(
            col(feed.key).alias("record_id"),
            posexplode("days").alias("nth", "feed_date"),
        )

    return (
        Tables(spark, data_dir)
        .for_each_feed(get_loaded_rows)
        .groupBy("feed", "record_id")
        .agg(
            count("*").alias("loaded_rows"),
            count_if(col("nth") == 0).alias("version_count"),
            size(collect_set("feed_date")).cast("bigint").alias("delivery_days"),
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
        )
        .filter(col("loaded_rows") > 1)
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments loaded while their booking was missing from the warehouse: late, quarantined or unknown."""
    tables = Tables(spark, data_dir)
    booking_arrivals = (
        tables.delivered(BOOKINGS)
        .groupBy("booking_id")
        .agg(
            F.min(when(BOOKINGS.is_valid(), col("feed_date"))).alias(
                "booking_feed_date"
            )
        )
        .withColumn("is_known", lit(True))
    )
    booking_feed_date = col("booking_feed_date")
    cause = (
        when(booking_feed_date.isNotNull(), "booking_late")
        .when(col("is_known"), "booking_quarantined")
        .otherwise("booking_unknown")
    )
    return (
        lookup_join(
            accepted(tables.delivered(PAYMENTS), PAYMENTS.rules),
            booking_arrivals,
            "booking_id",
        )
        .filter(booking_feed_date.isNull() | (booking_feed_date > col("feed_date")))
        .select(*PAYMENTS.row_schema.names, cause.alias("cause"), booking_feed_date)
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null rows, orphan rows and distinct orphan keys for each foreign key in the star schema.

    Invalid and superseded rows are included for both the child and the parent table.
    """
    key_cols = ["child_table", "child_column"]
    counts = (
        _count_foreign_key_usage(Tables(spark, data_dir))
        .groupBy(*key_cols)
        .agg(
            F.sum("row_count").alias("child_rows"),
            F.sum(when(isnull("key_value"), col("row_count"))).alias("null_rows"),
            F.sum(when(col("is_orphan"), col("row_count"))).alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_keys"),
        )
    )
    declared_keys = [(key.child_table, key.child_column) for key in FOREIGN_KEYS]
    expected = create_local_df(
        spark, declared_keys, columns(child_table=STRING, child_column=STRING)
    )
    return expected.join(counts, key_cols, "left").fillna(0)


def id_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repairable orphan ids with their row count and suggested parent key.

    An id is repairable if it matches exactly one parent key, ignoring case and surrounding spaces.
    Blank ids cannot identify a parent key and are excluded.
    """
    tables = Tables(spark, data_dir)
    normalized_key = normalize_text("key_value").alias("plain_key")
    suggestions = (
        _get_parent_keys(tables)
        .groupBy("parent", normalized_key)
        .agg(
            F.min("key_value").alias("suggested_key"),
            F.max("key_value").alias("greatest_key"),
        )
        .filter(
            (col("suggested_key") == col("greatest_key")) & (col("plain_key") != "")
        )
    )
    orphans = (
        _count_foreign_key_usage(tables).filter("is_orphan").select("*", normalized_key)
    )
    return lookup_join(orphans, suggestions, "plain_key", "parent", how="inner").select(
        "child_table", "child_column", "key_value", "row_count", "suggested_key"
    )


def _count_foreign_key_usage(tables: Tables) -> DataFrame:
    """Return the ``row_count`` and ``is_orphan`` flag for each foreign key and ``key_value``.

    Both sides are reduced to distinct keys first, so hot keys cannot skew the join and duplicate keys cannot
    cause fan-out.
    """
    by_table = groupby(FOREIGN_KEYS, attrgetter("child_table"))
    fk_values = union_by_name(
        _explode_foreign_keys(_read_table(tables, name), list(keys))
        for name, keys in by_table
    )
    return (
        fk_values.groupBy("child_table", "child_column", "parent", "key_value")
        .agg(count("*").alias("row_count"))
        .join(
            _get_parent_keys(tables).distinct().withColumn("is_known", lit(True)),
            ["key_value", "parent"],
            "left",
        )
        .withColumn("is_orphan", isnotnull("key_value") & isnull("is_known"))
    )


def _explode_foreign_keys(df: DataFrame, keys: Sequence[ForeignKey]) -> DataFrame:
    """Explode each input row into one row per foreign key, scanning the table only once."""

    def build_key_struct(key: ForeignKey) -> Column:
        value = col(key.child_column)
        if df.schema[key.child_column].dataType == TIMESTAMP:
            value = utc_date(value)
        labels = (lit(label).alias(name) for name, label in asdict(key).items())
        return struct(*labels, value.cast(STRING).alias("key_value"))

    return df.select(inline(array(*map(build_key_struct, keys))))


def _get_parent_keys(tables: Tables) -> DataFrame:
    return union_by_name(
        _read_table(tables, name).select(
            lit(name).alias("parent"),
            col(STAR_SCHEMA_TABLES[name].key).cast(STRING).alias("key_value"),
        )
        for name in sorted({key.parent for key in FOREIGN_KEYS})
    )


def _read_table(tables: Tables, name: str) -> DataFrame:
    table = STAR_SCHEMA_TABLES[name]
    return (
        tables.delivered(table)
        if isinstance(table, Feed)
        else tables.dimension_rows(table)
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys that would drop or fan out facts in a join: null keys, conflicts and exact duplicates."""
    tables = Tables(spark, data_dir)

    def get_distinct_versions(dimension: Dimension) -> DataFrame:
        return (
            tables.dimension_rows(dimension)
            .groupBy(*dimension.schema.names)
            .agg(count("*").alias("copies"), F.max("row_no").alias("row_no"))
            .select(
                lit(dimension.name).alias("table_name"),
                col(dimension.key).cast(STRING).alias("key_value"),
                "copies",
                "row_no",
            )
        )

    problem = (
        when(isnull("key_value"), "null_key")
        .when(col("version_count") > 1, "conflict")
        .when(col("row_count") > 1, "copy")
    )
    return (
        union_by_name(map(get_distinct_versions, DIMENSIONS))
        .groupBy("table_name", "key_value")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.max("row_no").alias("latest_row_no"),
        )
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
    )
