"""Tests for plan side effects and data leakage, using hand-written datasets."""

import pytest

from tests.odd_bank import generate_edge_case_tables
from tests.support import NOW, days_ago, collect_sorted, write_tables
from traitmill.bank.definitions import INCOME
from traitmill.features.run import run_features
from traitmill.plans import audiences, feature_runs, models, stores
from traitmill.plans.common import HALF_YEAR_LATER, new_workspace
from traitmill.plans.streams import stream_daily_product_counts
from traitmill.segments.history import ExportHistory

ONE_VISIT = {
    "bank_customers": [(1, None)],
    "web_visits": [(1, days_ago(1), "/e.konto")],
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a plan on the given tables and returns its rows and workspace."""

    def run_plan(plan, **tables):
        workspace = new_workspace(spark, folder := write_tables(tmp_path, tables))
        monkeypatch.setattr(f"{plan.__module__}.new_workspace", lambda *_: workspace)
        return collect_sorted(plan(spark, folder)), workspace

    return run_plan


def read_feature_descriptions(store):
    return dict(
        collect_sorted(
            store.metadata()
            .filter("fillna_with = '0'")
            .select("feature_name", "description")
        )
    )


def test_added_columns_have_descriptions(run):
    _, workspace = run(feature_runs.feature_table_add_columns, **ONE_VISIT)
    assert read_feature_descriptions(workspace.store()) == {
        "hypoteky_web_visits_count_in_last_7d": "Number of hypoteky web visits in last 7d",
        "hypoteky_web_visits_count_in_last_30d": "Number of hypoteky web visits in last 30d",
        "sporeni_web_visits_count_in_last_7d": "Number of sporeni web visits in last 7d",
        "sporeni_web_visits_count_in_last_30d": "Number of sporeni web visits in last 30d",
    }


def test_fanout_columns_have_descriptions(run):
    _, workspace = run(
        feature_runs.product_feature_fanout,
        bank_products=[("e.konto", None)],
        **ONE_VISIT,
    )
    assert read_feature_descriptions(workspace.store()) == {
        f"e.konto_web_visits_count_in_last_{days}d": f"Number of e.konto web visits in last {days}d"
        for days in (7, 14, 30, 90, 180)
    }


def test_account_run_stores_card_sum_descriptions(run):
    _, workspace = run(
        feature_runs.account_feature_run, account_features=[(1, None, None, None, None)]
    )
    expected = {
        f"card_sum_amount_in_last_{days}d": f"Card spending in last {days}d"
        for days in (30, 60, 90)
    }
    assert read_feature_descriptions(workspace.store("account")) == expected


def test_account_runs_preserve_imported_metadata_and_apply_its_fill_values(run):
    imported_metadata = [
        ("currency", "basics", "Kept in", ["iso", None, "text"], "CZK"),
        ("customer_id", None, None, [], "7"),
        (INCOME, "money", "Received", None, "plenty"),
    ]
    accounts = [(1, None, None, None, None), (2, 5, 2.5, "EUR", 1)]
    rows, workspace = run(
        stores.account_store_import,
        account_features=accounts,
        account_metadata=imported_metadata,
    )
    assert rows[3:] == [
        ("currency", "basics", "Kept in", "iso,text", "CZK", 2, None),
        ("customer_id", None, None, "", "7", None, None),
        (INCOME, "money", "Received", None, "plenty", 1, 2.5),
    ]
    store = workspace.store("account")
    before = collect_sorted(store.latest()), collect_sorted(store.metadata())
    run_features(workspace, timestamp=NOW, entity="account")
    assert (collect_sorted(store.latest()), collect_sorted(store.metadata())) == before


def test_stored_lookalike_audience_is_top_decile(run):
    visitors, buyers = [*range(10), 29, 30], range(10)
    _, workspace = run(
        models.lookalike_audience,
        bank_customers=[(customer, None) for customer in range(1, 31)],
        web_visits=[(customer, days_ago(1), "/investice") for customer in visitors],
        customer_targets=[
            (customer, "first_fund_purchase", days_ago(2)) for customer in buyers
        ],
    )
    members_df = (
        ExportHistory(workspace).members_table.read().select("segment", "customer_id")
    )
    assert collect_sorted(members_df) == [
        ("fund_lookalikes", customer) for customer in (10, 29, 30)
    ]


@pytest.mark.parametrize(
    ("plan", "time"),
    [
        (models.mortgage_propensity_model, HALF_YEAR_LATER),
        (models.next_product_ranking, NOW),
    ],
)
def test_models_have_no_future_data_leakage(spark, odd_dir, tmp_path, plan, time):
    tables = generate_edge_case_tables()
    for name, ts_index in {
        "web_visits": 1,
        "card_transactions": 2,
        "customer_targets": 2,
    }.items():
        tables[name] = [
            row for row in tables[name] if row[ts_index] and row[ts_index] < time
        ]
    full_result, past_only_result = (
        collect_sorted(plan(spark, folder))
        for folder in (odd_dir, write_tables(tmp_path, tables))
    )
    assert full_result and all(
        row == pytest.approx(other)
        for row, other in zip(full_result, past_only_result, strict=True)
    )


def test_plans_scale_to_thousands_of_products(spark, tmp_path):
    tables = {
        "bank_customers": [(1, None)],
        "bank_products": [(f"p{i:04d}", None) for i in range(2_001)],
        "web_visits": [(1, days_ago(29.5), "/p2000")],
        "web_visits_stream": [(1, 1, NOW, "/p2000", 1)],
    }
    folder = write_tables(tmp_path, tables)
    assert collect_sorted(stream_daily_product_counts(spark, folder)) == [
        (NOW.date(), "p2000", None, 1, 0, 1)
    ]
    assert collect_sorted(
        audiences.approx_rolling_reach(spark, folder).filter("reach > 0")
    ) == [(NOW.date(), "p2000", 1)]
    assert collect_sorted(models.next_product_ranking(spark, folder)) == [
        (1, 1, "p0000"),
        (1, 2, "p0001"),
        (1, 3, "p0002"),
    ]
