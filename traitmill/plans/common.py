"""Parameters and setup helpers shared across plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from traitmill.bank import get_bank_sources, load_bank_project
from traitmill.bank.definitions import (
    EMAIL,
    PRODUCT_DEFINITIONS,
    PRODUCTS,
    visit_counts,
    visit_feature,
)
from traitmill.features.compute import compute_filled_features
from traitmill.features.definition import FeatureDefinition
from traitmill.features.tables import PartitionPeriod
from traitmill.functions.instants import parse_instant
from traitmill.operators.spine import Spine
from traitmill.sources.inputs import Sources
from traitmill.sources.warehouse import Warehouse
from traitmill.workspace import Workspace

RUN_TIME = parse_instant("2020-12-12")
HALF_YEAR_LATER = parse_instant("2021-06-12")
YEAR_LATER = parse_instant("2021-12-12")

MORTGAGE_TARGET = "first_mortgage_payment"
PROFILE_FEATURES = ("balance_czk", "products_held", "risk_band", "has_mobile_app")

INVESTMENT_EXPORT = "upsell_uc: upsell_uc_investment_interest"
LOAN_EXPORT = "upsell_uc: upsell_uc_loan_interest"

# A customer counts as interested in a product if they visited one of its pages within this many days.
INTEREST_DAYS = 30
INTEREST_COUNTS = visit_counts(PRODUCTS, [INTEREST_DAYS])
INTEREST_FEATURES = {
    product: visit_feature(product, f"{INTEREST_DAYS}d") for product in PRODUCTS
}
INTEREST_SEGMENTS = {
    product: f"{feature} > 0" for product, feature in INTEREST_FEATURES.items()
}


def new_workspace(
    spark: SparkSession, data_dir: str, period: PartitionPeriod = PartitionPeriod.DAY
) -> Workspace:
    """Create a workspace for the bank project over the tables in ``data_dir``, with a new, empty warehouse."""
    return Workspace(
        load_bank_project(),
        Warehouse.temporary(spark),
        get_bank_sources(spark, data_dir),
        period,
    )


def get_customer_ids(sources: Sources) -> DataFrame:
    """Return the distinct customer ids."""
    return sources("bank_customers").select("customer_id").distinct()


def build_all_targets_spine(sources: Sources) -> Spine:
    """Build a customer spine from all stored target events, regardless of target name."""
    return Spine.of_events(sources("customer_targets"), "customer_id", "target_ts")


def compute_customer_features(
    sources: Sources,
    definitions: Sequence[FeatureDefinition] = PRODUCT_DEFINITIONS,
    snapshots: Sequence[datetime] = (RUN_TIME,),
) -> DataFrame:
    """Compute null-filled features for all customers without storing them, rounding monetary sums to two decimals."""
    features = compute_filled_features(
        Spine.at(sources("bank_customers"), "customer_id", *snapshots),
        sources,
        definitions,
    )
    return features.selectExpr(
        *[
            f"round({name}, 2) AS {name}" if dtype == "double" else name
            for name, dtype in features.dtypes
        ]
    )


def publish_latest(
    workspace: Workspace,
    snapshot: datetime = RUN_TIME,
    definitions: Sequence[FeatureDefinition] = (EMAIL, INTEREST_COUNTS),
) -> Workspace:
    """Publish only the latest customer feature table, which is all that exports and streams need from a feature run."""
    workspace.store().publish_latest(
        compute_customer_features(workspace.read, definitions, [snapshot])
    )
    return workspace
