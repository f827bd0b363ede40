"""Tests that each plan with a reference SQL query matches it exactly, on both regular and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_table, data_dir, run_duckdb
from traitmill.operators.timeline import MIN_RANGE_ROWS_SETTING
from traitmill.plans.catalogue import discover_plans
from traitmill.session import override_settings

MAX_CONCURRENT_PLANS = 6


def get_plans_with_reference_sql():
    """Yield a (plan, sql) test case for each plan with a same-named query in its sibling ``_sql`` module."""
    for name, plan in discover_plans().items():
        sql_module = f"{plan.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(plan, sql, id=name)


@pytest.fixture(scope="module")
def folders(odd_dir):
    return {"ordinary": data_dir("sf0.01"), "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected plans' results. Plans run concurrently because small jobs mostly wait.

    The range size is set low enough to split the timelines of the most active customers.
    """

    def run_plan(plan, dataset):
        return plan(spark, folders[dataset]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with override_settings(spark, {MIN_RANGE_ROWS_SETTING: 100}), ThreadPoolExecutor(
        MAX_CONCURRENT_PLANS
    ) as pool:
        yield {
            (case["plan"], case["data"]): pool.submit(
                run_plan, case["plan"], case["data"]
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("plan", "sql"), list(get_plans_with_reference_sql()))
@pytest.mark.parametrize("data", ["odd", "ordinary"])
def test_plan_matches_reference_sql(results, folders, plan, sql, data):
    assert_same_table(results[plan, data].result(), run_duckdb(folders[data], sql))
