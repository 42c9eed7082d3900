"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.functions.dates import date_in
from stayflow.models.recommendations import generate_candidates, recommend
from stayflow.operators.combine import lookup_join
from stayflow.operators.gate import accepted
from stayflow.operators.hot_groups import find_hot_keys
from stayflow.operators.latest import top_n_per_key
from stayflow.quality.bookings import booking_price_outliers, double_bookings
from stayflow.queries import AUDIT_QUERIES, REPORT_QUERIES
from stayflow.reports.bookings import booking_funnel
from stayflow.reports.reviews import review_stay_match
from stayflow.sinks.by_day import SMALL_PARTITION_ROWS, overwrite_daily_partitions
from stayflow.sinks.warehouse import FeedTable
from stayflow.sources.tables import Tables
from stayflow.sql_specs import build_sql_spec
from tests.builders import day, make_df, make_payment, make_review
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [*AUDIT_QUERIES, *REPORT_QUERIES], ids=lambda query: query.__name__
)
def test_plans_have_no_cartesian_products_or_python_udfs(
    spark, odd_dir, plan_of, executed_plans, query
):
    with executed_plans() as intermediate_plans:
        result_df = query(spark, odd_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        "".join([*intermediate_plans, plan_of(result_df)]),
    )


def test_review_text_is_shuffled_only_to_break_rating_ties(spark, data_dir, plan_of):
    rows = [
        make_review("tied", review_text=text, rating=rating)
        for text, rating in (("a", 5.0), ("c", None), ("b", 3.0))
    ]
    rows += [make_review("same rating", review_text=text) for text in "ab"]
    ratings_df = Tables(spark, data_dir(reviews=rows)).current_ratings()
    assert_rows_equal(
        ratings_df.select("review_id", "rating"), [("tied", None), ("same rating", 4.0)]
    )
    main_plan, _, tiebreak_plan = plan_of(ratings_df).partition("\n   +- ")
    assert "review_id" in main_plan and "review_text" not in main_plan
    assert re.search(
        "Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi.*review_text",
        tiebreak_plan,
        re.DOTALL,
    )


def test_validation_uses_one_scan_and_one_shuffle_after_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(accepted(Tables(spark, odd_dir).delivered(BOOKINGS), BOOKINGS.rules))
    operators = re.findall("HashAggregate|Exchange|Join|FileScan", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate", "FileScan"]


@pytest.mark.parametrize("query", [booking_funnel, review_stay_match])
def test_review_text_column_is_pruned_when_unused(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert "review_id" in plan and "review_text" not in plan


def test_date_filter_uses_partition_pruning(spark, targets, plan_of):
    table = FeedTable(spark, targets.warehouse, PAYMENTS)
    table.write(make_df(spark, "payments", [make_payment()]), {day(1): 1})
    assert re.search(
        r"PartitionFilters: \[[^]]*2026-03-01",
        plan_of(table.read().filter(date_in([day(1)]))),
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(top_n_per_key(df, ["key"], ["id"], 10))
    )


def test_lookup_join_splits_skewed_key_between_aggregations(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 4 == 0, col("id"))
    )
    lookup_df = spark.range(30_000).groupBy((col("id") * 2).alias("key")).count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    assert len(totals_df.collect()) == 15_001
    assert "skew=true" in plan_of(totals_df)


def make_skewed_visits_and_clusters(spark, num_guests):
    """Build visits for single-visit guests and one high-volume agency, over 100 listings in three clusters."""
    visits_df = spark.range(num_guests).selectExpr(
        "string(id) AS guest_id", "string(id % 100) AS listing_id"
    )
    visits_df = visits_df.union(spark.range(95).selectExpr("'agency'", "string(id)"))
    listings_df = visits_df.groupBy("listing_id").agg(count("*").alias("guests"))
    return visits_df, listings_df.withColumn(
        "circle", col("listing_id").cast("long") % 3
    )


def test_candidates_are_aggregated_after_shuffle_that_scales_with_guest_count(
    spark, plan_of
):
    def get_shuffle_partitions(num_guests):
        plan = plan_of(
            recommend(*make_skewed_visits_and_clusters(spark, num_guests), count=1000)
        )
        shuffle = re.search(
            r"Exchange hashpartitioning\(guest_id#\d+, listing_id#\d+, (\d+)\).*\n.*Union",
            plan,
        )
        assert shuffle
        return int(shuffle[1])

    num_guests = 1000 * spark.sparkContext.defaultParallelism
    assert get_shuffle_partitions(10 * num_guests) >= 8 * get_shuffle_partitions(
        num_guests
    )


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
@pytest.mark.parametrize("circle", [None, 7])
def test_candidates_for_hot_cluster_are_balanced_across_partitions(
    spark, configure, circle, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    clusters_df = spark.createDataFrame([(circle,)], "circle BIGINT")
    interests_df = clusters_df.selectExpr(
        "circle", "explode(sequence(1, 4000)) AS guest_id", "20 AS depth"
    )
    rankings_df = clusters_df.selectExpr(
        "circle", "explode(sequence(0, 99)) AS places_before"
    )
    candidates_df = generate_candidates(
        interests_df, rankings_df, tasks=16, offers_per_task=5000
    )
    rows = candidates_df.select(
        "guest_id", "places_before", spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (guest, rank) for guest in range(1, 4001) for rank in range(20)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 2 * 5000


def test_recommendations_are_independent_of_candidate_partitioning(spark):
    visits_df, clusters_df = make_skewed_visits_and_clusters(spark, 300)
    expected = recommend(visits_df, clusters_df).collect()
    assert len(expected) == 300 * 10 + 5
    assert_rows_equal(recommend(visits_df, clusters_df, offers_per_task=400), expected)


@pytest.mark.parametrize("query", [double_bookings, booking_price_outliers])
def test_hot_key_handling_does_not_change_results(spark, odd_dir, query):
    bookings_df = Tables(spark, odd_dir).delivered(BOOKINGS)
    group_sizes = sorted(
        row["count"] for row in bookings_df.groupBy("listing_id").count().collect()
    )
    threshold = group_sizes[len(group_sizes) // 2]
    assert (
        1
        < find_hot_keys(bookings_df, "listing_id", threshold).count()
        < len(group_sizes)
    )
    assert_matches_sql(
        query(spark, odd_dir, threshold),
        build_sql_spec("stayflow.quality", query.__name__),
        odd_dir,
    )


def test_writes_many_files_for_large_partition_and_one_for_small(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    num_rows = 2 * SMALL_PARTITION_ROWS
    feed_date = when(col("id") < 10, lit(day(1))).otherwise(lit(day(2)))
    df = spark.range(num_rows, numPartitions=8).withColumn("feed_date", feed_date)
    overwrite_daily_partitions(df, {day(1): 10, day(2): num_rows}, str(tmp_path))
    small_day_files, large_day_files = (
        len(list(tmp_path.glob(f"feed_date={day(day_num)}/part-*")))
        for day_num in (1, 2)
    )
    assert small_day_files == 1 and large_day_files > 3
    assert spark.read.parquet(str(tmp_path)).count() == num_rows
