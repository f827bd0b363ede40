"""Retail bank project: input tables, feature definitions, segments and exports."""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from traitmill.project import Project
from traitmill.sources.inputs import Sources, parquet_inputs

PROJECT_FOLDER = Path(__file__).parent

SCHEMAS = {
    "bank_customers": "customer_id bigint, customer_email string",
    "web_visits": "customer_id bigint, visit_timestamp timestamp, url string",
    "web_visits_stream": "arrival_id bigint, customer_id bigint, visit_timestamp timestamp, url string, batch_no int",
    "card_transactions": (
        "transaction_id bigint, customer_id bigint, process_date timestamp, amount_czk double, account_id bigint, "
        "merchant_category string, reward_points bigint, is_online boolean, loaded_at timestamp"
    ),
    "customer_targets": "customer_id bigint, target_name string, target_ts timestamp",
    "account_features": (
        "account_id bigint, customer_id bigint, incoming_transactions_sum_amount_in_last_90d double, "
        "currency string, overdraft_days_in_last_90d bigint"
    ),
    "profile_features": (
        "customer_id bigint, snapshot_ts timestamp, written_at timestamp, balance_czk double, products_held bigint, "
        "risk_band string, has_mobile_app boolean"
    ),
    "account_metadata": (
        "feature_name string, category string, description string, feature_tags array<string>, fillna_with string"
    ),
    "bank_products": "product string, product_group string",
    "segment_rules": "segment string, feature_name string, min_value double, max_value double",
    "export_segments": "use_case string, export_name string, segment string, segment_name string",
}


@cache
def load_bank_project() -> Project:
    """Load and cache the bank's project configuration."""
    return Project.load(PROJECT_FOLDER)


def get_bank_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return the bank's source tables, each stored as a Parquet file or folder in ``data_dir``."""
    return parquet_inputs(spark, data_dir, SCHEMAS)
