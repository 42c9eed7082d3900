"""Test models against brute-force results where an exact answer exists, and against held-out data otherwise."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from stayflow.models.demand import city_demand_forecast
from stayflow.models.pricing import nightly_price_model
from stayflow.models.ratings import bias_adjusted_ratings, review_ring_groups
from stayflow.models.recommendations import (
    PRIOR_VISITS,
    count_transitions,
    listing_recommendations,
    recommend,
)
from stayflow.models.review_text import missing_rating_estimate
from stayflow.models.segments import guest_segments
from stayflow.models.topics import review_topics
from tests.builders import timestamp_at, make_booking, day, make_listing, make_review
from tests.compare import assert_rows_equal, to_sorted_rows, select

EDGE_CASE_MID_DATE = date(2026, 2, 1)


def test_adjusted_ratings_match_reference_implementation(spark, any_dir):
    reviews = select(
        any_dir,
        "SELECT listing_id, guest_id, rating FROM current_reviews WHERE guest_id NOTNULL",
    )
    reviews = [row for row in reviews if row[2] is not None]
    mean = sum(rating for _, _, rating in reviews) / max(len(reviews), 1)
    by_listing = defaultdict(list)
    by_guest = defaultdict(list)
    guest_biases = defaultdict(float)
    for listing, guest, rating in reviews:
        by_listing[listing].append((guest, rating))
        by_guest[guest].append((listing, rating))

    def fit_biases(groups, fixed_biases):
        return {
            key: sum(
                rating - mean - fixed_biases[other_key] for other_key, rating in rows
            )
            / (len(rows) + 5)
            for key, rows in groups.items()
        }

    for _ in range(10):
        listing_effects = fit_biases(by_listing, guest_biases)
        guest_biases = fit_biases(by_guest, listing_effects)
    assert_rows_equal(
        bias_adjusted_ratings(spark, any_dir),
        [
            (
                listing,
                len(rows),
                sum(rating for _, rating in rows) / len(rows),
                mean + listing_effects[listing],
            )
            for listing, rows in by_listing.items()
        ],
    )


def test_review_rings_are_transitive_and_distinguish_guest_and_host_ids(
    spark, data_dir
):
    five_star_counts = {
        ("A", "Y"): 3,
        ("B", "Y"): 3,
        ("B", "X"): 4,
        ("X", "Z"): 3,
        ("A", "Z"): 2,
    }
    reviews = [
        make_review(
            f"{guest}{host}{i}", guest_id=guest, listing_id=f"of {host}", rating=5.0
        )
        for (guest, host), count in five_star_counts.items()
        for i in range(count)
    ]
    input_dir = data_dir(
        reviews=reviews,
        listings=[make_listing(f"of {host}", host_id=host) for host in "XYZ"],
    )
    assert_rows_equal(
        review_ring_groups(spark, input_dir),
        [
            ("guest", "A", "X", 2, 2),
            ("guest", "B", "X", 2, 2),
            ("host", "X", "X", 2, 2),
            ("host", "Y", "X", 2, 2),
            ("guest", "X", "Z", 1, 1),
            ("host", "Z", "Z", 1, 1),
        ],
    )


def test_price_model_beats_median_baseline_on_holdout(spark, sample_dir):
    sql_fragment = "FROM current_bookings WHERE nights > 0 AND booking_day"
    ((median,),) = select(
        sample_dir, f"SELECT median(price / nights) {sql_fragment} < '2026-10-01'"
    )
    scored_rows = to_sorted_rows(nightly_price_model(spark, sample_dir))
    holdout_rows = select(
        sample_dir, f"SELECT booking_id, price / nights {sql_fragment} >= '2026-10-01'"
    )
    assert_rows_equal([row[:2] for row in scored_rows], holdout_rows)
    error = sum(
        abs(math.log(predicted / actual)) for _, actual, predicted in scored_rows
    )
    assert error < 0.4 * sum(
        abs(math.log(median / actual)) for _, actual, _ in scored_rows
    )


@pytest.mark.parametrize(
    "train_before",
    [EDGE_CASE_MID_DATE, date(2000, 1, 1)],
    ids=["odd rows", "no history"],
)
def test_predicted_prices_are_finite_and_positive(spark, odd_dir, train_before):
    predicted = [
        row[2]
        for row in to_sorted_rows(nightly_price_model(spark, odd_dir, train_before))
    ]
    assert predicted and all(0 < price < math.inf for price in predicted)


def test_price_model_has_no_target_leakage(spark, data_dir):
    def predict(price):
        rows = [
            make_booking(),
            make_booking("B2", booking_date=timestamp_at(300), price=price),
        ]
        return (
            nightly_price_model(spark, data_dir(bookings=rows))
            .first()
            .predicted_nightly_price
        )

    assert predict(10.0) == predict(9000.0) == pytest.approx(100.0)


def test_rating_estimates_beat_mean_baseline_on_holdout(spark, sample_dir):
    train_filter = "rating NOTNULL AND feed_date < '2026-10-01'"
    ((mean,),) = select(
        sample_dir, f"SELECT avg(rating) FROM current_reviews WHERE {train_filter}"
    )
    scored_rows = to_sorted_rows(missing_rating_estimate(spark, sample_dir))
    holdout_rows = select(
        sample_dir,
        f"SELECT review_id, rating FROM current_reviews WHERE NOT ({train_filter})",
    )
    assert [row[:2] for row in scored_rows] == holdout_rows
    rated = np.array([row[1:] for row in scored_rows if row[1] is not None])
    assert np.linalg.norm(rated[:, 0] - rated[:, 1]) < 0.8 * np.linalg.norm(
        rated[:, 0] - mean
    )


@pytest.mark.parametrize(
    "train_before",
    [EDGE_CASE_MID_DATE, date(2000, 1, 1)],
    ids=["odd rows", "no history"],
)
def test_rating_estimates_are_within_valid_range(spark, odd_dir, train_before):
    estimates = [
        row[2]
        for row in to_sorted_rows(missing_rating_estimate(spark, odd_dir, train_before))
    ]
    assert estimates and all(1 <= estimate <= 5 for estimate in estimates)


def test_rating_estimate_uses_full_text_and_ignores_case(spark, data_dir):
    train_examples = [("lovely", 5.0), ("awful", 1.0)] * 10
    texts = {
        "lower": "awful",
        "upper": "AWFUL",
        "late": "unseen " * 9000 + "awful",
        "empty": "",
        "none": None,
    }
    rows = [
        make_review(str(i), review_text=text, rating=rating)
        for i, (text, rating) in enumerate(train_examples)
    ]
    rows += [
        make_review(review_id, review_text=text, rating=None)
        for review_id, text in texts.items()
    ]
    estimates = {
        row[0]: row[2]
        for row in to_sorted_rows(
            missing_rating_estimate(spark, data_dir(reviews=rows))
        )
    }
    assert estimates["lower"] == estimates["upper"] == estimates["late"] < 1.5
    assert estimates["empty"] == estimates["none"] == pytest.approx(3.0)


def generate_words(prefix, count):
    return [
        prefix + "".join(chr(ord("a") + int(digit)) for digit in str(i))
        for i in range(count)
    ]


def test_rating_estimate_uses_rare_predictive_term_in_large_vocabulary(spark, data_dir):
    filler = generate_words("filler", 1500)
    rows = [
        make_review(f"F{n}", review_text=" ".join(filler[n % 150 :: 150]), rating=4.0)
        for n in range(1500)
    ]
    rows += [
        make_review(f"B{n}", review_text="bedbugs", rating=rating)
        for n, rating in enumerate([1.0, 1.0, 1.0, None])
    ]
    assert (
        missing_rating_estimate(spark, data_dir(reviews=rows)).first().estimated_rating
        < 2.5
    )


def test_topics_include_rare_terms_from_every_review(spark, data_dir):
    rows = [
        make_review(f"R{n}", review_text=f"the {word}")
        for n, word in enumerate(generate_words("once", 5))
    ]
    (topic_terms,) = {
        row.topic_terms
        for row in review_topics(spark, data_dir(reviews=rows), 1, passes=1).collect()
    }
    assert set(topic_terms.split(", ")[:5]) == set(generate_words("once", 5))


def test_topics_are_independent_of_partitioning(spark, sample_dir, configure):
    expected = to_sorted_rows(review_topics(spark, sample_dir, passes=4))
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_rows_equal(review_topics(spark, sample_dir, passes=4), expected)


def test_topic_model_recovers_synthetic_topics(spark, data_dir):
    rng = random.Random(5)
    vocabularies = {
        topic: [topic + a + b for a in "abcdefgh" for b in "abcdefgh"]
        for topic in ("sea", "ski")
    }
    rows = [
        make_review(
            f"{topic}{i}",
            listing_id=topic,
            review_text=" ".join(rng.choices(words, k=10)),
        )
        for topic, words in vocabularies.items()
        for i in range(150)
    ]
    topic_shares = review_topics(spark, data_dir(reviews=rows), topic_count=2).collect()
    dominant_topics = [row for row in topic_shares if row.topic_share > 0.8]
    assert sorted(row.listing_id for row in dominant_topics) == ["sea", "ski"]
    assert all(
        term.startswith(row.listing_id)
        for row in dominant_topics
        for term in row.topic_terms.split(", ")
    )


def test_topic_shares_sum_to_one_for_every_listing_with_text(spark, any_dir):
    totals_df = (
        review_topics(spark, any_dir)
        .groupBy("listing_id", "review_count")
        .sum("topic_share")
    )
    sql_fragment = (
        "FROM current_reviews WHERE regexp_matches(review_text, '\\p{L}') GROUP BY ALL"
    )
    assert_rows_equal(
        totals_df,
        select(any_dir, f"SELECT listing_id, count(*), 1.0::DOUBLE {sql_fragment}"),
    )


def visits_by_guest(data_dir, condition):
    rows = select(
        data_dir,
        f"SELECT guest_id, list(listing_id) FROM current_bookings WHERE {condition} GROUP BY ALL",
    )
    return {guest: set(listings) for guest, listings in rows}


def validate_recommendations(result_df, visited):
    """Assert that recommendations are complete, distinct and unvisited, and return them per guest in rank order."""
    all_listings = set().union(*visited.values())
    recs = defaultdict(list)
    for guest, rank, listing in to_sorted_rows(result_df):
        recs[guest].append(listing)
        assert rank == len(recs[guest])
    assert set(recs) <= set(visited)
    for guest, seen in visited.items():
        assert (
            len(set(recs[guest]) & (all_listings - seen))
            == len(recs[guest])
            == min(10, len(all_listings - seen))
        )
    return recs


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    visited = visits_by_guest(sample_dir, "booking_day < '2026-10-01'")
    holdout = visits_by_guest(sample_dir, "booking_day >= '2026-10-01'")
    recs = validate_recommendations(listing_recommendations(spark, sample_dir), visited)
    guest_counts = Counter(
        listing for listings in visited.values() for listing in listings
    )
    ranking = sorted(
        guest_counts, key=lambda listing: (-guest_counts[listing], listing)
    )
    baseline = {
        guest: [listing for listing in ranking if listing not in seen][:10]
        for guest, seen in visited.items()
    }

    def count_hits(recs_by_guest):
        return sum(
            len(holdout.get(guest, set()) & set(listings))
            for guest, listings in recs_by_guest.items()
        )

    assert count_hits(recs) > 1.5 * count_hits(baseline)


@pytest.mark.parametrize(
    "train_before",
    [EDGE_CASE_MID_DATE, date(2000, 1, 1)],
    ids=["odd rows", "no history"],
)
def test_recommends_all_eligible_listings_when_few_exist(spark, odd_dir, train_before):
    visited = visits_by_guest(odd_dir, f"booking_day < '{train_before}'")
    validate_recommendations(
        listing_recommendations(spark, odd_dir, train_before), visited
    )


@pytest.mark.parametrize("span_seconds", [1, 3 * 3600, 86400, 10**10])
def test_transition_counts_are_independent_of_time_bucket_size(spark, span_seconds):
    rng = random.Random(7)
    histories = {
        guest: sorted(
            (timestamp_at(1, rng.randrange(100)), f"L{listing}")
            for listing in rng.sample(range(90), count)
        )
        for guest, count in (("agency", 90), ("regular", 7), ("twice", 2), ("once", 1))
    }
    transitions = [
        (a, b)
        for visits in histories.values()
        for lag in (1, 2)
        for (_, a), (_, b) in zip(visits, visits[lag:])
    ]
    rows = [
        (guest, listing, booked_at)
        for guest, visits in histories.items()
        for booked_at, listing in visits
    ]
    visits_df = spark.createDataFrame(
        rows, "guest_id STRING, listing_id STRING, first_booked TIMESTAMP"
    )
    expected = Counter(transitions) + Counter((b, a) for a, b in transitions)
    assert_rows_equal(
        count_transitions(visits_df, span_seconds),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_recommendations_match_brute_force_top_scores(spark):
    rng = random.Random(6)
    visited = {
        f"G{i}": set(rng.sample(range(120), rng.choice([1, 3, 8]))) for i in range(150)
    }
    visited["agency"] = set(range(5, 120))
    guest_counts = Counter(
        listing for listings in visited.values() for listing in listings
    )
    cluster_ids = {listing: min(listing % 7, 3) for listing in guest_counts}
    cluster_visits = Counter(
        cluster_ids[listing] for listing in guest_counts.elements()
    )

    def score(guest, listing):
        guest_visits = sum(
            cluster_ids[other] == cluster_ids[listing] for other in visited[guest]
        )
        return guest_counts[listing] * (
            PRIOR_VISITS / guest_counts.total()
            + guest_visits / cluster_visits[cluster_ids[listing]]
        )

    visit_rows = [
        (guest, str(listing))
        for guest, listings in visited.items()
        for listing in listings
    ]
    cluster_rows = [
        (str(listing), count, cluster_ids[listing])
        for listing, count in guest_counts.items()
    ]
    result_df = recommend(
        spark.createDataFrame(visit_rows, "guest_id STRING, listing_id STRING"),
        spark.createDataFrame(
            cluster_rows, "listing_id STRING, guests BIGINT, circle BIGINT"
        ),
    )
    expected_scores = {
        guest: sorted(
            (score(guest, listing) for listing in guest_counts.keys() - seen),
            reverse=True,
        )
        for guest, seen in visited.items()
    }
    assert_rows_equal(
        [
            (guest, rank, score(guest, int(listing)))
            for guest, rank, listing in to_sorted_rows(result_df)
        ],
        [
            (guest, *ranked)
            for guest, scores in expected_scores.items()
            for ranked in enumerate(scores[:10], 1)
        ],
    )


def test_segments_are_compact_and_assign_guests_to_nearest_centroid(spark, sample_dir):
    rows = to_sorted_rows(guest_segments(spark, sample_dir))
    features = np.array(
        [
            (math.log(count), math.log(spend), recency)
            for _, count, spend, recency, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    assert ((features - centroids[segments]) ** 2).sum() < 0.3 * (features**2).sum()


def test_every_guest_with_a_booking_has_a_segment(spark, any_dir):
    rows = to_sorted_rows(guest_segments(spark, any_dir))
    rfm_sql = """SELECT guest_id, count(*), sum(price), max(max(booking_day)) OVER () - max(booking_day)
        FROM current_bookings GROUP BY guest_id"""
    assert_rows_equal([row[:4] for row in rows], select(any_dir, rfm_sql))
    assert {row[4] for row in rows} <= set(range(5))


@pytest.mark.parametrize("guests", [1, 3])
def test_guests_with_identical_features_share_a_segment(spark, data_dir, guests):
    rows = [make_booking(f"B{i}", guest_id=f"G{i}") for i in range(guests)]
    assert_rows_equal(
        guest_segments(spark, data_dir(bookings=rows)).groupBy("segment").count(),
        [(0, guests)],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    count_rows = select(
        sample_dir,
        """SELECT city_id, booking_day, count(*) FROM current_bookings JOIN current_listings USING (listing_id)
        WHERE city_id NOTNULL GROUP BY ALL""",
    )
    counts = Counter({(city, dt): count for city, dt, count in count_rows})
    start = date(2026, 11, 2)
    cities = {city for city, dt in counts if dt < start}
    horizon = [start + timedelta(offset) for offset in range(28)]
    rows = to_sorted_rows(city_demand_forecast(spark, sample_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(city, dt, counts[city, dt]) for city in cities for dt in horizon],
    )

    baseline = [
        counts[city, start + timedelta((dt - start).days % 7 - 7)]
        for city, dt, _, _ in rows
    ]
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert ((forecast - actual) ** 2).sum() < 0.75 * ((baseline - actual) ** 2).sum()


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(
    spark, data_dir
):
    booking_days = [
        day_num for day_num in range(1, 22) for _ in range(3 if day_num % 7 == 0 else 1)
    ] + [22] * 50
    rows = [
        make_booking(f"B{i}", booking_date=timestamp_at(day_num))
        for i, day_num in enumerate(booking_days)
    ]
    forecast_df = city_demand_forecast(
        spark, data_dir(bookings=rows, listings=[make_listing()]), day(22)
    )
    assert_rows_equal(
        forecast_df.select("forecast_day", "forecast_bookings"),
        [(day(day_num), 3.0 if day_num % 7 == 0 else 1.0) for day_num in range(22, 50)],
    )


def test_forecasts_are_finite_and_non_negative(spark, any_dir):
    assert all(
        0 <= row.forecast_bookings < math.inf
        for row in city_demand_forecast(spark, any_dir).collect()
    )
