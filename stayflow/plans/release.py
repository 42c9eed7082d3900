"""Reprocessing of manually corrected quarantine rows into the fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull

from stayflow.feeds import FEEDS, Feed
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.operators.rules import violates_any_rule
from stayflow.plans.load import fact_table, quarantine_invalid_rows
from stayflow.scratch import materialize, materialized
from stayflow.session import run_concurrently
from stayflow.targets import Targets


def reprocess_quarantine(
    spark: SparkSession, targets: Targets, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read and reprocess the edited quarantine of each feed's fact table. See ``reprocess_quarantined_rows``."""

    def reprocess_feed(feed: Feed) -> DataFrame:
        edited_df = fact_table(spark, targets, feed).quarantine.read_edited()
        return reprocess_quarantined_rows(
            edited_df, feed, targets, order=["file_name", "record_no"]
        )

    return union_by_name(run_concurrently(spark, reprocess_feed, feeds))


def reprocess_quarantined_rows(
    edited_df: DataFrame, feed: Feed, targets: Targets, order: Sequence[str]
) -> DataFrame:
    """Revalidate the entire quarantine, load the rows that now pass, and leave only the invalid ones quarantined.

    The ``order`` columns identify a row and break ties between duplicates. They are returned with ``feed``,
    ``feed_date``, ``record_id``, ``fact_rows`` (the number of fact rows with that id after loading) and ``outcome``:

    - refused: the row still violates a rule or a NOT NULL constraint;
    - already_loaded: the fact table already contains the row, under any feed date;
    - repeat: the row duplicates an earlier row in this run;
    - released: the row was appended to the fact table.

    The fact table is written before the quarantine. If a run fails in between, a retry finds its rows already loaded.
    """
    destination = fact_table(edited_df.sparkSession, targets, feed)
    fact_cols = feed.fact.schema.names
    sort_key = struct(*order)
    with materialized(
        edited_df.withColumn("is_refused", violates_any_rule(destination.rules))
    ) as flagged_df:
        candidates_df = destination.table.prepare(flagged_df, "is_refused", *order)
        ids_df = materialize(candidates_df.select(fact_cols[0]).dropna().distinct())
        existing_counts_df = materialize(
            destination.table.read()
            .join(ids_df, fact_cols[0], "left_semi")
            .groupBy(*fact_cols)
            .count()
        )
        first_occurrences_df = (
            candidates_df.filter("NOT is_refused")
            .groupBy(*fact_cols)
            .agg(F.min(sort_key).alias("first"))
        )
        outcome = (
            when(col("is_refused"), "refused")
            .when(isnotnull("count"), "already_loaded")
            .when(sort_key > col("first"), "repeat")
            .otherwise("released")
        )
        joined_df = lookup_join(
            candidates_df,
            lookup_join(first_occurrences_df, existing_counts_df, *fact_cols),
            *fact_cols,
        )
        outcomes_df = materialize(
            joined_df.withColumn("outcome", outcome).drop("first", "count")
        )

        released_df = outcomes_df.filter("outcome = 'released'").select(
            *fact_cols, "feed_date"
        )
        if not released_df.isEmpty():
            destination.table.append(released_df.toDF(*feed.row_schema.names))
        quarantine_invalid_rows(
            flagged_df.select(*feed.row_schema.names),
            destination.rules,
            destination.quarantine,
            destination.quarantine.days(),
        )

    updated_counts_df = union_by_name(
        [existing_counts_df, released_df.withColumn("count", lit(1))]
    )
    result_df = lookup_join(
        outcomes_df,
        updated_counts_df.groupBy(fact_cols[0]).agg(F.sum("count").alias("fact_rows")),
        fact_cols[0],
    )
    return result_df.select(
        *order,
        lit(feed.name).alias("feed"),
        "feed_date",
        col(fact_cols[0]).alias("record_id"),
        "outcome",
        zeroifnull("fact_rows").alias("fact_rows"),
    )
