"""Plans that run data quality checks on inputs and features, and profile feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, unix_micros

from traitmill.bank import get_bank_sources, load_bank_project
from traitmill.bank.definitions import (
    PRODUCT_FEATURES,
    SPEND_FEATURES,
    TRANSACTION_SUMS,
    VALID_EMAIL,
    VISIT_FEATURES,
)
from traitmill.features import statistics
from traitmill.features.quarantine import quarantine_invalid_rows
from traitmill.features.run import dry_run
from traitmill.functions.instants import DAY, every_month, to_micros
from traitmill.operators.quality import check
from traitmill.operators.reshape import union_by_name
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine
from traitmill.plans.common import (
    HALF_YEAR_LATER,
    RUN_TIME,
    YEAR_LATER,
    compute_customer_features,
    new_workspace,
)
from traitmill.plans.feature_frames import labels_with_profiles
from traitmill.sources.audit import audit_events
from traitmill.sources.small_tables import literal_frame

EVENT_TIMES = {
    "web_visits": "visit_timestamp",
    "card_transactions": "process_date",
    "customer_targets": "target_ts",
}
# Inclusive upper bounds of the bins used to compare distributions.
COUNT_BINS = (0, 1, 2, 5)
SPEND_BINS = (0, 5_000, 20_000, 50_000)
STALE_AFTER_DAYS = 30


def feature_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all customer features and report quality check results without writing any tables."""
    return dry_run(
        load_bank_project().entity("customer"),
        get_bank_sources(spark, data_dir),
        timestamp=YEAR_LATER,
    )


def email_check_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate emails and quarantine customers whose address is missing or invalid."""
    workspace = new_workspace(spark, data_dir)
    return quarantine_invalid_rows(
        workspace, "emails", workspace.read("bank_customers").distinct(), VALID_EMAIL
    ).rows


def quality_checks_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on transaction sums for each of 18 monthly snapshots, scanning the transactions once."""
    read = get_bank_sources(spark, data_dir)
    months = every_month("2020-07-12", 18)
    sums = TRANSACTION_SUMS.frame(
        Spine.at(read("bank_customers"), "customer_id", *months), read
    )
    return check(
        sums,
        TRANSACTION_SUMS.rules,
        groups=literal_frame(spark, zip(months), f"{SNAPSHOT_COLUMN} timestamp"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each event table for duplicate rows, null IDs and timestamps, unknown customers and key skew."""
    read = get_bank_sources(spark, data_dir)
    customers = read("bank_customers")
    audits = (
        audit_events(name, read(name), "customer_id", time_col, customers)
        for name, time_col in EVENT_TIMES.items()
    )
    return union_by_name(audits).withColumnsRenamed(
        {"entities": "customers", "top_entity_rows": "top_customer_rows"}
    )


def lookup_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profile lookup coverage and staleness per target, counting matches written after the label time."""
    age_micros = unix_micros("target_ts") - unix_micros(SNAPSHOT_COLUMN)
    return (
        labels_with_profiles(spark, data_dir, features=())
        .groupBy("target_name")
        .agg(
            count("*").alias("label_count"),
            count(SNAPSHOT_COLUMN).alias("matched_count"),
            count_if(age_micros > to_micros(STALE_AFTER_DAYS * DAY)).alias(
                "stale_count"
            ),
            count_if(col("written_at") > col("target_ts")).alias("hindsight_count"),
            avg(age_micros / to_micros(DAY)).alias("avg_age_days"),
            F.max(age_micros / to_micros(DAY)).alias("max_age_days"),
        )
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each numeric feature to help choose rule and segment thresholds."""
    features = compute_customer_features(get_bank_sources(spark, data_dir))
    return statistics.profile(features, PRODUCT_FEATURES).withColumnRenamed(
        "entities", "customers"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature's non-zero values, for use as segment thresholds."""
    features = compute_customer_features(get_bank_sources(spark, data_dir))
    return statistics.nonzero_percentiles(
        features, PRODUCT_FEATURES, percents=(1, 5, 25, 50, 75, 95, 99)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift over six months."""
    features = compute_customer_features(
        get_bank_sources(spark, data_dir), snapshots=(RUN_TIME, HALF_YEAR_LATER)
    )
    bin_edges = dict.fromkeys(VISIT_FEATURES, COUNT_BINS) | dict.fromkeys(
        SPEND_FEATURES, SPEND_BINS
    )
    return statistics.compute_drift(
        features, bin_edges, old=RUN_TIME, new=HALF_YEAR_LATER
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations, which are robust to outliers, to identify redundant features."""
    features = compute_customer_features(get_bank_sources(spark, data_dir))
    return statistics.rank_correlations(features, "customer_id", PRODUCT_FEATURES)
