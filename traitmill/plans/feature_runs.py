"""Plans that write to the feature store."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from traitmill.bank.browsing import (
    catalogue_visit_counts,
    nonzero_visit_counts,
    product_columns,
)
from traitmill.bank.definitions import (
    CUSTOMER_DEFINITIONS,
    EMAIL,
    INCOME,
    INVESTMENTS,
    LOANS,
    MORTGAGES,
    PRODUCT_DEFINITIONS,
    PRODUCT_FEATURES,
    SPEND_FEATURES,
    SPEND_WINDOWS,
    TRANSACTION_SUMS,
    visit_counts,
    visit_feature,
)
from traitmill.concurrency import run_concurrently
from traitmill.features.backfill import backfill
from traitmill.features.compute import compute_features
from traitmill.features.roll_forward import roll_forward
from traitmill.features.run import LatestUpdateMode, run_features, store_features
from traitmill.features.store import FeatureStore
from traitmill.features.tables import PartitionPeriod
from traitmill.features.training import FeatureLookup, load_training_set
from traitmill.functions.instants import every_month, every_n_days, parse_instant
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.plans.common import (
    MORTGAGE_TARGET,
    RUN_TIME,
    new_workspace,
    build_all_targets_spine,
)
from traitmill.session import WIDE_TABLE_SETTINGS, override_settings
from traitmill.sources.scratch import materialize

KEYS = ("customer_id", SNAPSHOT_COLUMN)
# Delay between the midnight snapshot and the start of the nightly job that computes its features.
NIGHTLY_START = timedelta(hours=2)


def daily_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job to compute, validate and store all customer features. Returns the latest table."""
    workspace = new_workspace(spark, data_dir)
    run_features(workspace, timestamp=RUN_TIME)
    return workspace.latest().select(*KEYS, "customer_email", *PRODUCT_FEATURES)


def target_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job as of each customer's first mortgage payment. Returns both feature tables, joined."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    run_features(workspace, target=MORTGAGE_TARGET)
    store = workspace.store()
    return (
        store.table("simple_features")
        .read()
        .join(store.table("product_features").read(), list(KEYS))
    )


def account_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job for accounts, adding card spend to their upstream features. Returns their latest table."""
    workspace = new_workspace(spark, data_dir)
    run_features(workspace, timestamp=RUN_TIME, entity="account")
    card_sums = [f"card_sum_amount_in_last_{window}" for window in SPEND_WINDOWS]
    return workspace.latest("account").select(
        "account_id", SNAPSHOT_COLUMN, "customer_id", INCOME, "currency", *card_sums
    )


def timeshift_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a snapshot 30 days before an existing one, which must remain the latest. Returns the feature table."""
    workspace = new_workspace(spark, data_dir)
    for timeshift in (0, 30):
        run_features(workspace, timestamp=RUN_TIME, timeshift=timeshift)
    return _with_is_latest(workspace.store(), "product_features").select(
        *KEYS, "is_latest", *PRODUCT_FEATURES
    )


def selected_feature_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all features at the nightly cutoff, then recompute only the payment sums to include late-arriving data.

    Returns the shared feature table, joined with the 30-day sum stored by the first run.
    """
    workspace = new_workspace(spark, data_dir)
    on_time_payments = workspace.read("card_transactions").filter(
        col("loaded_at") <= RUN_TIME + NIGHTLY_START
    )
    run_features(
        workspace.with_inputs(card_transactions=on_time_payments), timestamp=RUN_TIME
    )
    table = workspace.store().table("product_features")
    first_run = materialize(
        table.read().select(*KEYS, col(SPEND_FEATURES[0]).alias("first_run_sum_30d"))
    )
    run_features(workspace, timestamp=RUN_TIME, definitions=[TRANSACTION_SUMS.name])
    return table.read().join(first_run, list(KEYS), "left")


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an initial run without validation, publish payment sums only for snapshots that pass the quality rules."""
    workspace = new_workspace(spark, data_dir)
    run_features(
        workspace,
        timestamp="2020-08-12",
        definitions=[TRANSACTION_SUMS.without_rules()],
    )
    for timestamp in ("2020-09-12", "2020-12-12", "2021-06-12"):
        run_features(
            workspace,
            timestamp=timestamp,
            definitions=[TRANSACTION_SUMS],
            require_quality=True,
        )
    return _with_is_latest(workspace.store(), "product_features").select(
        *KEYS, "is_latest", *SPEND_FEATURES
    )


def feature_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 26 weekly snapshots, stopping after the first pass and resuming. Returns the feature table."""
    workspace = new_workspace(spark, data_dir)
    run_backfill = partial(
        backfill,
        workspace,
        RUN_TIME,
        step_days=7,
        count=26,
        definitions=PRODUCT_DEFINITIONS,
    )
    run_backfill(max_passes=1)
    run_backfill()
    return workspace.store().table("product_features").read()


def feature_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update payment sums from newly loaded rows over seven nightly runs. Returns the feature table."""
    workspace = new_workspace(spark, data_dir)
    for snapshot in every_n_days("2020-12-06", step_days=1, count=7):
        roll_forward(
            workspace, TRANSACTION_SUMS, snapshot, loaded_until=snapshot + NIGHTLY_START
        )
    return workspace.store().table(TRANSACTION_SUMS.table).read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of profile rows and replay the second, keeping the latest version of each row."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    profiles = workspace.read("profile_features")
    table = workspace.store().table("profile")
    written_at = col("written_at")
    january = parse_instant("2021-01-01")
    july = parse_instant("2021-07-01")
    second_batch_filter = (written_at >= january) & (written_at < july)
    for batch_filter in (
        written_at < january,
        second_batch_filter,
        written_at >= july,
        second_batch_filter,
    ):
        table.upsert(profiles.filter(batch_filter), version="written_at")
    return table.read()


def feature_table_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve a table's schema when its definition adds a product and a window. New columns are null in older rows."""
    workspace = new_workspace(spark, data_dir)
    products = (MORTGAGES, "sporeni")
    windows = ("7d", "30d")
    run_features(
        workspace,
        timestamp="2020-11-12",
        definitions=[visit_counts([MORTGAGES], ["30d"])],
    )
    run_features(
        workspace, timestamp=RUN_TIME, definitions=[visit_counts(products, windows)]
    )
    features = [
        visit_feature(product, window) for product in products for window in windows
    ]
    return workspace.store().table("product_features").read().select(*KEYS, *features)


def product_feature_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visit counts for all products and five windows in one wide table. Returns the non-zero counts."""
    workspace = new_workspace(spark, data_dir)
    products = product_columns(workspace.read("bank_products"))
    window_days = (7, 14, 30, 90, 180)
    definition = catalogue_visit_counts(products, window_days)
    store = workspace.store()
    with override_settings(spark, WIDE_TABLE_SETTINGS):
        store_features(
            workspace,
            workspace.spine_at(RUN_TIME),
            [definition],
            latest=LatestUpdateMode.NEVER,
        )
    return nonzero_visit_counts(
        store.table(definition.table).read(), products, window_days
    )


def feature_metadata_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer metadata table from the definitions, and compute each feature's customer coverage."""
    workspace = new_workspace(spark, data_dir)
    computed = compute_features(
        workspace.spine_at(RUN_TIME),
        workspace.read,
        CUSTOMER_DEFINITIONS,
        checked=False,
    )
    store = workspace.store()
    store.describe(computed.features, keep_others=False)
    metadata = store.metadata().withColumn(
        "feature_tags", array_join("feature_tags", ",")
    )
    coverage = computed.coverage().withColumnRenamed(
        "rows_with_value", "customers_with_value"
    )
    return metadata.join(coverage, "feature_name")


def latest_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest table from upstream profiles and target-time visit counts, each with its own snapshot time."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    store, read = workspace.store(), workspace.read

    def store_visit_counts() -> None:
        store_features(
            workspace,
            build_all_targets_spine(read),
            [replace(visit_counts([MORTGAGES], ["30d"]), table="visit")],
        )

    def store_profiles() -> None:
        store.table("profile").upsert(read("profile_features"), version="written_at")

    run_concurrently(spark, store_visit_counts, store_profiles)
    store.rebuild_latest(["profile", "visit"])
    return store.latest().drop(SNAPSHOT_COLUMN, "written_at")


def training_set_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a year of monthly snapshots, then look up features as of each first mortgage payment."""
    workspace = new_workspace(spark, data_dir)
    monthly_spine = workspace.spine_at(*every_month(RUN_TIME, 13))
    definitions = [visit_counts([INVESTMENTS, LOANS], ["14d"]), EMAIL]
    store_features(workspace, monthly_spine, definitions, latest=LatestUpdateMode.LATER)
    lookups = [
        FeatureLookup(
            "product_features",
            [visit_feature(INVESTMENTS, "14d"), visit_feature(LOANS, "14d")],
        ),
        FeatureLookup("simple_features", ["customer_email"]),
    ]
    return load_training_set(workspace, MORTGAGE_TARGET, lookups)


def _with_is_latest(store: FeatureStore, table: str) -> DataFrame:
    """Read a feature table and add an ``is_latest`` flag marking rows whose keys are in the stored latest table."""
    latest_keys = store.latest().select(*KEYS, lit(True).alias("is_latest"))
    return (
        store.table(table)
        .read()
        .join(latest_keys, list(KEYS), "left")
        .fillna({"is_latest": False})
    )
