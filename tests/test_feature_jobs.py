"""Tests for the feature jobs: stored output, idempotency and recovery from failures."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.support import NOW, assert_same_table, days_ago, collect_sorted, write_tables
from traitmill.bank.definitions import (
    EMAIL,
    TRANSACTION_SUMS,
    spend_feature,
    visit_counts,
    visit_feature,
)
from traitmill.features.backfill import backfill
from traitmill.features.compute import compute_features
from traitmill.features.definition import FeatureDefinition, FeatureTemplate
from traitmill.features.metadata import fill_from_metadata
from traitmill.features.nightly import DefinitionSnapshot, NightlyRunState
from traitmill.features.retention import expire_history
from traitmill.features.roll_forward import roll_forward
from traitmill.features.run import QUALITY_RESULTS_TABLE, dry_run, run_features
from traitmill.features.training import FeatureLookup, load_training_set
from traitmill.plans.common import MORTGAGE_TARGET, build_all_targets_spine
from traitmill.plans.feature_frames import (
    features_at_every_visit,
    transaction_sum_frame,
)
from traitmill.plans.feature_runs import KEYS, target_feature_run
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import Table

SPEND_FEATURE = spend_feature("30d")
VISIT_FEATURE = visit_feature("hypoteky", "30d")
MORTGAGE_COUNTS = visit_counts(["hypoteky"], ["30d"])
# The email address is synthetic.
CUSTOMERS = [(1, "one@example.test"), (1, "one@example.test"), (2, None)]

SPEND_SUMS_SQL = """
    SELECT customer_id, snapshot_ts,
           round(sum(time_windowed_double(amount_czk, snapshot_ts, process_date, '30 days')), 2)
               AS transactions_sum_amount_in_last_30d
    FROM {card_transactions} JOIN {spine} USING (customer_id)
    WHERE process_date <= snapshot_ts
    GROUP BY customer_id, snapshot_ts
"""


def make_payment(process_date, amount, loaded_at=NOW):
    return int(amount), 1, process_date, amount, None, None, None, None, loaded_at


def custom(sql):
    return FeatureDefinition(
        "custom", "custom_features", "test", [FeatureTemplate("x", "An x")], sql
    )


def read_stored_tables(workspace):
    tables = [*workspace.store().namespace.tables(), *workspace.operations.tables()]
    return {table.name: collect_sorted(table.read()) for table in tables}


def read_stored_spend(workspace):
    features_df = (
        workspace.store().table("product_features").read().filter("customer_id = 1")
    )
    return dict(collect_sorted(features_df.select("snapshot_ts", SPEND_FEATURE)))


@pytest.fixture
def bank(bank_of):
    return bank_of(
        bank_customers=CUSTOMERS,
        web_visits=[(1, days_ago(1), "/hypoteky"), (9, days_ago(1), "/hypoteky")],
        card_transactions=[
            make_payment(days_ago(1), 6_000.0),
            make_payment(days_ago(31), 5.0),
        ],
        customer_targets=[(1, "sale", days_ago(1)), (1, "sale", NOW), (9, "sale", NOW)],
    )


def test_run_writes_all_tables_and_is_idempotent(bank):
    run_features(bank, timestamp=NOW)
    first_run = read_stored_tables(bank)
    row_counts = {
        "simple_features": 2,
        "product_features": 2,
        "features_customer_latest": 2,
        "metadata": 13,
    }
    assert {name: len(rows) for name, rows in first_run.items()} == row_counts | {
        QUALITY_RESULTS_TABLE: 5
    }
    run_features(bank, timestamp=NOW)
    assert read_stored_tables(bank) == first_run


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"timestamp": ""},
        {"timestamp": NOW, "timeshift": ""},
        {"timestamp": NOW, "timeshift": "1.5"},
        {"timestamp": NOW, "definitions": ["shoe_size"]},
        {"timestamp": NOW, "definitions": []},
        {"timestamp": NOW, "entity": "branch"},
        {"target": "sale", "entity": "account"},
    ],
)
def test_invalid_options_are_rejected_before_any_write(odd_bank, options):
    with pytest.raises(ValueError):
        run_features(odd_bank, **options)
    assert read_stored_tables(odd_bank) == {}


def test_latest_table_advances_only_on_complete_newer_nightly_snapshot(bank):
    def read_latest():
        return collect_sorted(
            bank.latest().select(
                "customer_id",
                "snapshot_ts",
                "customer_email",
                VISIT_FEATURE,
                SPEND_FEATURE,
            )
        )

    run_features(bank, timestamp=days_ago(0.5))
    first_snapshot = [
        (1, days_ago(0.5), "one@example.test", 1, 6_000),
        (2, days_ago(0.5), None, 0, 0),
    ]
    for job in (
        partial(run_features, bank, target="sale", definitions=[MORTGAGE_COUNTS]),
        partial(roll_forward, bank, TRANSACTION_SUMS, NOW, NOW),
        partial(run_features, bank, timestamp=NOW, definitions=["email"]),
    ):
        job()
        assert read_latest() == first_snapshot
    run_features(bank, timestamp=NOW, definitions=["visit_counts"])
    assert read_latest() == [
        (1, NOW, "one@example.test", 1, 6_000),
        (2, NOW, None, 0, 0),
    ]
    assert (
        bank.store()
        .table("product_features")
        .read_at(NOW)
        .filter("customer_id = 9")
        .count()
        == 1
    )


def test_unregistered_definition_does_not_block_nightly_snapshot():
    def make_run(snapshot, *names):
        return [
            DefinitionSnapshot(
                name, "extra" if name == "apart" else "shared", snapshot, (name,)
            )
            for name in names
        ]

    first_state = (
        NightlyRunState()
        .with_run(make_run(1, "a", "b", "retired", "apart"))
        .advanced(["a", "b"])
    )
    assert (
        first_state.with_run(make_run(2, "a") + make_run(0, "a", "b")).advanced(
            ["a", "b"]
        )
        is None
    )
    second_state = first_state.with_run(
        make_run(3, "a") + make_run(2, "a", "b")
    ).advanced(["a", "b"])
    assert (second_state.held, second_state.waiting) == (
        make_run(2, "a", "b") + make_run(1, "apart"),
        make_run(3, "a"),
    )


@pytest.mark.parametrize(
    "plan", [transaction_sum_frame, target_feature_run, features_at_every_visit]
)
def test_extreme_amount_outside_window_does_not_affect_sum(spark, tmp_path, plan):
    outliers = {1: 1e15, 2: 1e19, 3: -1e200}
    payments = [
        (customer, days_ago(200), amount) for customer, amount in outliers.items()
    ]
    payments += [(customer, days_ago(3), 12.34) for customer in outliers]
    snapshots = [(customer, ts) for customer in outliers for ts in (days_ago(199), NOW)]
    tables = {
        "card_transactions": [
            (i, *payment, None, None, None, None, NOW)
            for i, payment in enumerate(payments)
        ],
        "customer_targets": [
            (customer, MORTGAGE_TARGET, ts) for customer, ts in snapshots
        ],
        "web_visits": [(customer, ts, "/hypoteky") for customer, ts in snapshots],
    }
    sums = [
        total
        for *_, total in collect_sorted(
            plan(spark, write_tables(tmp_path, tables)).select(*KEYS, SPEND_FEATURE)
        )
    ]
    assert sums[1::2] == [12.34] * 3 and sums[::2] == pytest.approx(
        list(outliers.values()), rel=1e-15
    )


def test_run_failing_quality_checks_is_recorded_but_not_published(bank):
    def try_publish(timestamp):
        return run_features(
            bank,
            timestamp=timestamp,
            definitions=["transaction_sums"],
            require_quality=True,
        ).published

    passing_ts = NOW
    failing_ts = days_ago(-40)
    empty_ts = days_ago(40)
    assert [
        try_publish(passing_ts),
        try_publish(failing_ts),
        try_publish(empty_ts),
    ] == [True, False, False]
    assert read_stored_spend(bank) == {NOW: 6_000}
    assert bank.store().newest_snapshot() == NOW
    check_counts_df = (
        bank.operations.read(QUALITY_RESULTS_TABLE)
        .groupBy("snapshot_ts", "published")
        .count()
    )
    assert collect_sorted(check_counts_df) == [
        (empty_ts, False, 4),
        (passing_ts, True, 4),
        (failing_ts, False, 4),
    ]


def test_sql_definition_matches_builtin_definition(odd_bank):
    spine = build_all_targets_spine(odd_bank.read)
    sql_df = replace(TRANSACTION_SUMS, compute=SPEND_SUMS_SQL, rules=()).frame(
        spine, odd_bank.read
    )
    assert_same_table(
        sql_df.toArrow(),
        TRANSACTION_SUMS.frame(spine, odd_bank.read).select(sql_df.columns).toArrow(),
    )


def test_static_feature_applies_to_every_snapshot(bank):
    df = EMAIL.frame(build_all_targets_spine(bank.read), bank.read)
    assert collect_sorted(df) == [
        (1, days_ago(1), "one@example.test"),
        (1, NOW, "one@example.test"),
    ]


@pytest.mark.parametrize(
    ("definitions", "message"),
    [
        ([custom("SELECT 1 AS x")], "does not give customer_id"),
        ([custom("SELECT *, 1 AS y FROM {spine}")], "describes its column 'y'"),
        ([EMAIL, EMAIL], "more than once: customer_email"),
    ],
)
def test_invalid_definitions_raise_descriptive_errors(odd_bank, definitions, message):
    with pytest.raises(ValueError, match=message):
        compute_features(odd_bank.spine_at(NOW), odd_bank.read, definitions)


def test_duplicate_keys_are_rejected_before_any_write(bank):
    for job in (
        partial(run_features, bank, timestamp=NOW),
        partial(backfill, bank, NOW, 1, 2),
    ):
        with pytest.raises(ValueError, match="several rows for id 1: custom"):
            job(
                definitions=[custom("SELECT customer_id, 1 AS x FROM {bank_customers}")]
            )
    assert read_stored_tables(bank) == {}


def test_nonzero_fill_value_preserves_computed_zeros(bank):
    loan_visits = replace(
        visit_counts(["pujcky"], ["30d"]),
        templates=[FeatureTemplate("{all}", "Visits", fillna_with=-1)],
    )
    assert collect_sorted(
        compute_features(bank.spine_at(NOW), bank.read, [loan_visits]).filled()
    ) == [(1, NOW, 0), (2, NOW, -1)]


def test_dry_run_evaluates_features_without_quality_rules(bank):
    failing_definition = custom(
        "SELECT *, int(raise_error('cannot compute')) AS x FROM {spine}"
    )
    with pytest.raises(PySparkException, match="cannot compute"):
        dry_run(
            bank.project.entity(),
            bank.read,
            timestamp=NOW,
            definitions=[EMAIL, failing_definition],
        )


def test_template_substitutes_placeholders():
    template = FeatureTemplate(
        "{product}_visits_in_{time_window}", "Visits to {product} in {time_window}"
    )
    assert (
        template.describe("e.konto_plus_visits_in_7d") == "Visits to e.konto_plus in 7d"
    )
    assert template.describe("spend_in_7d") is None


def test_fill_from_metadata_is_idempotent(odd_bank):
    metadata_df = odd_bank.read("account_metadata")
    keys = ["account_id", "customer_id"]
    filled_df = fill_from_metadata(
        odd_bank.read("account_features"), metadata_df, keys
    ).drop("filled_cells")
    assert collect_sorted(fill_from_metadata(filled_df, metadata_df, keys)) == [
        (*row, 0) for row in collect_sorted(filled_df)
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_upsert_keeps_entire_latest_row_regardless_of_batch_order(
    spark, odd_bank, order
):
    batches = [
        [(1, NOW, 1, "old"), (2, NOW, 1, "only")],
        [(1, NOW, 2, None), (1, NOW, 2, None)],
    ]
    schema = "customer_id bigint, snapshot_ts timestamp, version int, band string"
    table = odd_bank.store().table("t")
    for batch_index in order:
        table.upsert(literal_frame(spark, batches[batch_index], schema), "version")
    assert collect_sorted(table.read()) == [(1, NOW, 2, None), (2, NOW, 1, "only")]


def test_training_set_has_nulls_without_point_in_time_match(bank):
    run_features(bank, timestamp=NOW, definitions=[MORTGAGE_COUNTS])
    expected = [
        (1, days_ago(1), None, "sale"),
        (1, NOW, 1, "sale"),
        (9, NOW, None, "sale"),
    ]
    assert (
        collect_sorted(
            load_training_set(bank, "sale", [FeatureLookup("product_features")])
        )
        == expected
    )
    with pytest.raises(ValueError, match="has no feature shoe_size"):
        load_training_set(
            bank, "sale", [FeatureLookup.parse("product_features:shoe_size")]
        )


def test_backfill_skips_completed_snapshots_and_retries_failed_snapshot(
    bank, monkeypatch
):
    def run_backfill(**options):
        return backfill(
            bank,
            days_ago(14),
            7,
            3,
            definitions=[TRANSACTION_SUMS],
            snapshots_per_pass=1,
            **options,
        )

    def simulate_failure(*_):
        raise OSError("cluster lost")

    assert run_backfill(max_passes=1) == [days_ago(14)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(Table, "append", simulate_failure)
        run_backfill()
    assert not bank.store().latest_table.exists()
    assert run_backfill() == [days_ago(7), NOW]
    assert read_stored_spend(bank) == {days_ago(14): 5, days_ago(7): 5, NOW: 6_000}
    assert bank.store().table("product_features").read().count() == 6
    assert bank.store().newest_snapshot() == NOW


def test_backfill_reports_quality_per_snapshot_and_recomputes_changed_definition(bank):
    run_backfill = partial(backfill, bank, days_ago(7), 7, 2)
    run_backfill(definitions=[MORTGAGE_COUNTS, TRANSACTION_SUMS])
    averages_df = bank.operations.read(QUALITY_RESULTS_TABLE).filter("metric = 'avg'")
    assert collect_sorted(averages_df.select("snapshot_ts", "metric_value")) == [
        (days_ago(7), 5),
        (NOW, 6_000),
    ]
    assert run_backfill(definitions=[MORTGAGE_COUNTS]) == []
    assert run_backfill(
        definitions=[visit_counts(["hypoteky", "sporeni"], ["30d"])]
    ) == [days_ago(7), NOW]
    assert collect_sorted(
        bank.latest().select(visit_feature("sporeni", "30d"), SPEND_FEATURE)
    ) == [(0, 0), (0, 6_000)]


def test_roll_forward_reports_same_quality_checks_as_full_run(bank_of):
    old_payment = (7, 2, days_ago(300), 7.0, None, None, None, None, days_ago(299))
    bank = bank_of(
        bank_customers=CUSTOMERS,
        card_transactions=[make_payment(days_ago(2), 9.0), old_payment],
    )
    roll_forward(bank, TRANSACTION_SUMS, days_ago(1), days_ago(1))
    checks = roll_forward(bank, TRANSACTION_SUMS, NOW, NOW).checks
    assert [(check.metric_value, check.rows_checked) for check in checks] == [
        (50, 2),
        (50, 2),
        (50, 2),
        (9, 2),
    ]


def test_feature_sql_binds_run_parameters(bank):
    definition = custom(
        "SELECT *, concat_ws(' ', :target, unix_seconds(:timestamp), :timeshift) AS x FROM {spine}"
    )
    run_features(bank, timestamp="1970-01-09", timeshift="7", definitions=[definition])
    backfill(bank, "1970-01-03", 1, 2, definitions=[definition])
    stored_df = bank.store().table("custom_features").read().filter("customer_id = 1")
    assert [row[2] for row in collect_sorted(stored_df)] == [
        "no target 691200 7",
        "no target 172800 0",
        "no target 259200 0",
    ]


def test_expire_history_retains_rows_needed_for_lookups_and_is_idempotent(spark, bank):
    history = [(1, days_ago(age)) for age in (40, 3, 2, 0.75, 0.5, -1)] + [
        (2, days_ago(age)) for age in (40, 30)
    ]
    table = bank.store().table("history")
    table.merge(
        literal_frame(spark, history, "customer_id bigint, snapshot_ts timestamp")
    )
    expected = [
        (1, 2, "target"),
        (1, 0.5, "at_cutoff"),
        (1, -1, "recent"),
        (2, 30, "at_cutoff"),
    ]
    for _ in range(2):
        retained_df = expire_history(table, NOW, build_all_targets_spine(bank.read))
        assert collect_sorted(retained_df) == [
            (customer, days_ago(age), reason) for customer, age, reason in expected
        ]


def test_roll_forward_is_incremental_and_idempotent(bank_of):
    yesterday, delay = days_ago(1), timedelta(hours=2)
    on_time = [
        make_payment(days_ago(30), 1.0, days_ago(29)),
        make_payment(days_ago(29.5), 20.0, yesterday + delay),
    ]
    bank = bank_of(
        bank_customers=CUSTOMERS,
        card_transactions=[*on_time, make_payment(days_ago(5), 300.0, loaded_at=NOW)],
    )
    incremental_bank = bank.with_inputs(
        card_transactions=bank.read("card_transactions").filter("amount_czk = 300")
    )
    for workspace, snapshot_ts in (
        (bank, yesterday),
        (incremental_bank, NOW),
        (bank, yesterday),
        (bank, NOW),
    ):
        roll_forward(workspace, TRANSACTION_SUMS, snapshot_ts, snapshot_ts + delay)
        if snapshot_ts == NOW:
            assert read_stored_spend(bank) == {yesterday: 21, NOW: 320}
    with pytest.raises(ValueError, match="in order"):
        roll_forward(bank, TRANSACTION_SUMS, days_ago(2), days_ago(2))


@pytest.mark.parametrize(
    ("definition", "night"), [(EMAIL, NOW), (TRANSACTION_SUMS, days_ago(0.5))]
)
def test_roll_forward_requires_windowed_sums_and_midnight_snapshot(
    odd_bank, definition, night
):
    with pytest.raises(ValueError, match="windowed sums|midnight"):
        roll_forward(odd_bank, definition, night, night)
