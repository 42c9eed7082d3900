"""Tests that compare sketches and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from stayflow.feeds import BOOKINGS
from stayflow.quality.quarantine import quarantine_review_sample
from stayflow.reports import sketches
from stayflow.schemas import LISTINGS
from stayflow.sources.tables import Tables
from tests.builders import make_booking, day, make_listing, make_payment
from tests.compare import assert_rows_equal, to_sorted_rows, find_file_scans, select


def test_approx_distinct_guests_is_within_tolerance(spark, any_dir):
    exact_counts = select(
        any_dir,
        """SELECT DISTINCT country_id, booking_month,
            count(DISTINCT guest_id) OVER (PARTITION BY country_id, booking_month),
            count(DISTINCT guest_id) OVER (PARTITION BY country_id ORDER BY booking_month)
        FROM dated_bookings LEFT JOIN current_listings USING (listing_id)""",
    )
    estimates = to_sorted_rows(sketches.approx_distinct_guests(spark, any_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimated, exact in zip(estimates, exact_counts):
        assert all(
            abs(estimated[i] - exact[i]) <= max(1, 0.03 * exact[i]) for i in (2, 3)
        )


def test_guest_sketches_are_updated_only_for_changed_days(spark, data_dir, targets):
    def update_sketches(bookings, country_id):
        tables_dir = data_dir(
            bookings=bookings,
            listings=[make_listing(), make_listing("L2", country_id=country_id)],
        )
        tables = Tables(spark, tables_dir)
        countries_df = tables.dimension(LISTINGS, "country_id")
        updated_days = sketches.update_guest_sketches(
            tables.delivered(BOOKINGS), countries_df, targets
        )
        estimates_df = sketches.approx_distinct_guests(spark, tables_dir, targets)
        assert_rows_equal(
            estimates_df, sketches.approx_distinct_guests(spark, tables_dir)
        )
        return updated_days, {
            row.country_id: row.month_guests for row in estimates_df.collect()
        }

    rows = [
        make_booking(),
        make_booking("B2", listing_id="L2", guest_id="G2", feed_date=day(2)),
    ]
    assert update_sketches(rows, "N2") == ([day(1), day(2)], {"N1": 1, "N2": 1})
    assert update_sketches([*rows, make_booking("B3", feed_date=day(3))], "N2") == (
        [day(3)],
        {"N1": 1, "N2": 1},
    )
    assert update_sketches([*rows, make_booking("B3", feed_date=day(3))], "N1") == (
        [day(2)],
        {"N1": 2},
    )
    assert update_sketches(
        [*rows, make_booking("B3", guest_id="G3", feed_date=day(3))], "N1"
    ) == ([day(3)], {"N1": 3})


def test_guest_ids_are_not_rescanned_when_history_is_unchanged(
    spark, odd_dir, targets, executed_plans
):
    sketches.approx_distinct_guests(spark, odd_dir, targets)
    with executed_plans() as plans:
        sketches.approx_distinct_guests(spark, odd_dir, targets).collect()
    assert find_file_scans(plans) and not any(
        "guest_id" in columns for _, columns in find_file_scans(plans)
    )


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, any_dir
):
    prices_by_city = dict(
        select(
            any_dir,
            """SELECT city_id, list(price / nights ORDER BY price / nights)
            FROM current_bookings LEFT JOIN current_listings USING (listing_id) WHERE nights > 0 GROUP BY ALL""",
        )
    )
    estimates = to_sorted_rows(sketches.approx_price_quantiles(spark, any_dir))
    assert [row[:2] for row in estimates] == [
        (city, len(prices)) for city, prices in prices_by_city.items()
    ]
    for city, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(prices_by_city[city], value) + 1
            max_rank = bisect_right(prices_by_city[city], value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_approx_frequent_keys_returns_exactly_the_keys_meeting_the_threshold(
    spark, any_dir
):
    keys_sql = " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{column}' AS name, {column} AS id FROM {feed} WHERE {column} IS NOT NULL"
        for feed, columns in sketches.FOREIGN_KEY_COLUMNS.items()
        for column in columns
    )
    expected = select(
        any_dir,
        f"""SELECT feed, name, id, count(*), (sum(count(*)) OVER (PARTITION BY feed, name))::BIGINT AS total
        FROM ({keys_sql}) GROUP BY feed, name, id QUALIFY count(*) >= 0.002 * total""",
    )
    assert_rows_equal(sketches.approx_frequent_keys(spark, any_dir), expected)


def test_frequent_key_is_found_among_rare_keys_and_nulls(spark, data_dir):
    ids = (
        ["early"] * 12 + [f"rare {number}" for number in range(5000)] + [None] * 20_000
    )
    frequent_df = sketches.approx_frequent_keys(
        spark, data_dir(payments=[make_payment(booking_id=value) for value in ids])
    )
    assert_rows_equal(frequent_df, [("payments", "booking_id", "early", 12, 5012)])


def test_sample_contains_distinct_ids_from_every_stratum(spark, any_dir):
    strata = select(
        any_dir,
        """SELECT feed, date_trunc('month', feed_date)::DATE, list(DISTINCT record_id)
        FROM gated_rows WHERE NOT is_valid AND record_id IS NOT NULL GROUP BY ALL""",
    )
    sample = to_sorted_rows(quarantine_review_sample(spark, any_dir))
    assert {row[:2] for row in sample} == {stratum[:2] for stratum in strata}
    for feed, month, record_ids in strata:
        _, _, ranks, sampled_ids, stratum_sizes = zip(
            *(row for row in sample if row[:2] == (feed, month))
        )
        assert list(ranks) == list(range(1, min(25, len(record_ids)) + 1))
        assert len(set(sampled_ids)) == len(sampled_ids) and set(sampled_ids) <= set(
            record_ids
        )
        assert set(stratum_sizes) == {len(record_ids)}


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(spark, data_dir):
    rows = [make_payment(f"P{number}", amount=0.0) for number in range(100)]
    unique_dir = data_dir(payments=rows)
    duplicated_dir = data_dir(payments=rows[::-1] + rows[:3] * 200)
    assert_rows_equal(
        quarantine_review_sample(spark, unique_dir),
        quarantine_review_sample(spark, duplicated_dir),
    )

    yearly_rows = [
        row | {"feed_date": row["feed_date"].replace(year=year)}
        for row in rows
        for year in range(1900, 2300)
    ]
    sample_counts = Counter(
        row.record_id
        for row in quarantine_review_sample(
            spark, data_dir(payments=yearly_rows)
        ).collect()
    )
    assert (
        len(sample_counts) == 100
        and 65 < min(sample_counts.values())
        and max(sample_counts.values()) < 135
    )
