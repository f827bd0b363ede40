"""Tests for ranking, sessionization, connected components and skew handling against brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import NOW, TICK, sort_rows, collect_sorted
from traitmill.functions.instants import to_micros
from traitmill.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from traitmill.operators.ranking import (
    exact_median,
    top_n_per_group,
    rank_distinct_values,
)
from traitmill.operators.sessions import sessionize
from traitmill.operators.skew import join_skewed
from traitmill.session import override_settings
from traitmill.sources.small_tables import literal_frame

GROUPS = {
    "large": [*random.Random(1).choices(range(-20, 60), k=200), *[7] * 100],
    "single": [3],
    "pair": [1, 4],
    "tied": [2, 2, 2, 9],
}


@pytest.fixture
def grouped(spark):
    """Yield GROUPS plus nulls as a DataFrame, with AQE coalescing disabled to keep range partitions separate."""
    rows = [
        (name, value) for name, values in GROUPS.items() for value in [*values, None]
    ]
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 5,
    }
    with override_settings(spark, shuffle_conf):
        yield literal_frame(
            spark,
            [(i, *row) for i, row in enumerate(rows)],
            "id int, name string, value bigint",
        )


def test_ranks_continue_across_partitions(grouped):
    expected = [
        (
            name,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for name, values in GROUPS.items()
        for value in set(values)
    ]
    assert collect_sorted(
        rank_distinct_values(grouped, "value", ["name"])
    ) == sort_rows(expected)


def test_exact_median(grouped):
    expected = [(name, statistics.median(values)) for name, values in GROUPS.items()]
    assert collect_sorted(
        exact_median(grouped, "value", ["name"], "median")
    ) == sort_rows(expected)


@pytest.mark.parametrize("longest_short_list", [1_000, 2])
def test_top_n_matches_with_and_without_window_group_limit(
    spark, grouped, longest_short_list
):
    with override_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": longest_short_list}
    ):
        actual = collect_sorted(
            top_n_per_group(
                grouped.dropna(), ["name"], [desc("value"), "id"], 3, "place"
            ).drop("id")
        )
    top_values = {
        name: sorted(values, reverse=True)[:3] for name, values in GROUPS.items()
    }
    assert actual == sort_rows(
        (name, value, rank)
        for name in top_values
        for rank, value in enumerate(top_values[name], 1)
    )


def test_sessionize_matches_brute_force(spark):
    rng, gap = random.Random(2), timedelta(minutes=30)
    events = [
        (rng.randrange(3), NOW + rng.randrange(120) * gap / 2 + rng.randrange(2) * TICK)
        for _ in range(200)
    ]
    expected = []
    for key, ts in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and to_micros(ts - gap) <= expected[-1][2]
        ):
            expected[-1][2:] = to_micros(ts), expected[-1][3] + 1
        else:
            expected.append([key, to_micros(ts), to_micros(ts), 1])
    events_df = literal_frame(
        spark, [*events, (None, NOW), (1, None)], "key int, time timestamp"
    )
    assert collect_sorted(
        sessionize(events_df, ["key"], "time", gap, {"events": lit(True)})
    ) == sort_rows(expected)


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(150), 150)))
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (500, 500), (-1, 501), (501, -1)]

    components = defaultdict(set)
    for edge in edges:
        merged = components[edge[0]] | components[edge[1]] | set(edge)
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(literal_frame(spark, edges, "a bigint, b bigint"))
    ) == sort_rows(expected)


def test_shared_key_edges_link_to_min_id_and_ignore_null_keys(spark):
    node_keys = [*((node, "shared") for node in range(1, 51)), (60, None), (61, None)]
    edges_df = build_edges_by_shared_key(
        literal_frame(spark, node_keys, "id bigint, key string"), "id", ["key"]
    )
    assert collect_sorted(edges_df) == [(node, 1) for node in range(2, 51)]


def test_skew_join_preserves_rows_with_null_or_unmatched_keys(spark):
    left_df = literal_frame(
        spark, [("a", 1), ("b", None), ("b", None), ("c", 2)], "name string, key bigint"
    )
    lookup_df = literal_frame(
        spark, [(1, "one"), (None, "nothing")], "key bigint, label string"
    )
    expected = [("a", 1, "one"), ("b", None, None), ("b", None, None), ("c", 2, None)]
    assert collect_sorted(join_skewed(left_df, lookup_df, "key")) == expected
