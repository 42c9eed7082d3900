import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from stayflow.operators.asof import asof_join
from stayflow.operators.combine import lookup_join
from stayflow.operators.components import connected_components
from stayflow.operators.latest import top_n_per_key
from stayflow.operators.running import compute_exact_percentiles, add_running_totals
from tests.builders import day
from tests.compare import assert_rows_equal


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3)], "key STRING, number INT"
    )
    lookup_df = spark.createDataFrame(
        [("a", "first"), (None, "none")], "key STRING, label STRING"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key"),
        [("a", 1, "first"), ("b", 2, None), (None, 3, "none")],
    )


def test_top_n_ranks_within_each_key(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("b", 0)], "key STRING, number INT"
    )
    assert_rows_equal(
        top_n_per_key(df, ["key"], [desc("number")], 2),
        [("a", 3, 1), ("a", 2, 2), ("b", 0, 1)],
    )


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["a", "a", "b", None]), position, rng.randint(-3, 9))
        for position in range(-50, 250)
    ]
    df = spark.createDataFrame(data, "key STRING, place INT, weight INT")

    def sum_weights(key, upper_bound=float("inf")):
        return sum(
            weight
            for row_key, position, weight in data
            if row_key == key and position < upper_bound
        )

    assert_rows_equal(
        add_running_totals(
            df, ["key"], floor(col("place") / 7), "place", ["weight"]
        ).select("key", "place", "weight_before", "weight_total"),
        [
            (key, position, sum_weights(key, position), sum_weights(key))
            for key, position, _ in data
        ],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [4.0],
        "pair": [1.0, 2.0],
        "ties": [-0.0, 0.0, 0.0, 5.0, 5.0, 5.0],
        "close": [1 + rng.random() / 1000 for _ in range(100)],
        None: [rng.uniform(-1e6, 1e6) for _ in range(301)],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(data, "key STRING, value DOUBLE")
    assert_rows_equal(
        compute_exact_percentiles(
            df, ["key"], "value", least=0, median=0.5, high=0.9, greatest=1
        ),
        [
            (key, len(values), *np.percentile(values, [0, 50, 90, 100]).tolist())
            for key, values in groups.items()
        ],
    )


def test_asof_join_matches_latest_event_on_or_before_date(spark):
    rng = random.Random(3)
    keys = ["a", "a", "b", "c", None]
    left_rows = [
        (i, rng.choice([*keys, "d"]), day(rng.randint(0, 20))) for i in range(200)
    ]
    events = [
        (rng.choice(keys), day(rng.randint(3, 18)), rng.randint(0, 9))
        for _ in range(40)
    ]

    def find_latest_event(key, as_of_date):
        matches = [
            event[1:]
            for event in events
            if key is not None and event[0] == key and event[1] <= as_of_date
        ]
        return max(matches, default=(None, None))

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "number INT, key STRING, day DATE"),
        spark.createDataFrame(events, "key STRING, day DATE, size INT"),
        ["key"],
        "day",
    )
    assert_rows_equal(
        joined_df.select("number", "event.*"),
        [(i, *find_latest_event(key, dt)) for i, key, dt in left_rows],
    )


def make_shuffled_chain(length):
    nodes = random.Random(4).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no edges"),
        pytest.param([(1, 2), (2, 1), (1, 2)], id="repeated edge"),
        pytest.param([(99, leaf) for leaf in range(50)], id="hub with the greatest id"),
        pytest.param(make_shuffled_chain(120), id="long chain"),
        pytest.param(
            [random.Random(seed).sample(range(90), 2) for seed in range(55)],
            id="random",
        ),
    ],
)
def test_connected_components_match_reference_implementation(spark, edges):
    components = defaultdict(set)
    for left, right in edges:
        merged = components[left] | components[right] | {left, right}
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "left INT, right INT")
    )
    assert_rows_equal(
        result_df, [(node, min(component)) for node, component in components.items()]
    )
