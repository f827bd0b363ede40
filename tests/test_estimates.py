"""Tests that approximate aggregations stay within their error bounds on both typical and edge-case data."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import data_dir, collect_sorted, run_duckdb
from traitmill.plans.audiences import approx_rolling_reach
from traitmill.plans.audiences_sql import EXACT_ROLLING_REACH
from traitmill.plans.feature_frames import approx_distinct_pages_feature
from traitmill.plans.feature_frames_sql import EXACT_DISTINCT_PAGES
from traitmill.plans.quality import approx_feature_quantiles
from traitmill.plans.quality_sql import SORTED_NONZERO_FEATURE_VALUES


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


@pytest.mark.parametrize(
    ("plan", "exact_sql"),
    [
        (approx_rolling_reach, EXACT_ROLLING_REACH),
        (approx_distinct_pages_feature, EXACT_DISTINCT_PAGES),
    ],
    ids=["reach", "pages"],
)
def test_approx_distinct_counts_are_within_tolerance(spark, folder, plan, exact_sql):
    estimated = collect_sorted(plan(spark, folder))
    exact = collect_sorted(run_duckdb(folder, exact_sql))
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
        assert (estimate == 0) == (exact_count == 0)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_by_feature = dict(
        collect_sorted(run_duckdb(folder, SORTED_NONZERO_FEATURE_VALUES))
    )
    quantiles = collect_sorted(approx_feature_quantiles(spark, folder))
    assert len(quantiles) == 7 * len(values_by_feature)
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[2]))
    for feature, percent, quantile in quantiles:
        values = values_by_feature[feature]
        ranks = range(
            bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
        )
        assert any(
            abs(rank - len(values) * percent / 100) <= 0.005 * len(values) + 1
            for rank in ranks
        )
