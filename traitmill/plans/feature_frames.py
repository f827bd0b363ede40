"""Plans that compute features without storing them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from traitmill.bank import get_bank_sources, behaviour, browsing, spending
from traitmill.bank.definitions import (
    ACCOUNT_IDS,
    MORTGAGES,
    PRODUCT_DEFINITIONS,
    PRODUCTS,
    TRANSACTION_SUMS,
    VISIT_WINDOWS,
    visit_counts,
)
from traitmill.features.compute import compute_filled_features
from traitmill.features.definition import FeatureContext, FeatureDefinition
from traitmill.features.metadata import fill_from_metadata
from traitmill.functions.text import lower_contains
from traitmill.functions.windows import register_window_functions
from traitmill.operators.asof import AsOfTable, asof_join
from traitmill.operators.spine import NO_TARGET, SNAPSHOT_COLUMN, Spine, build_spine
from traitmill.plans.common import (
    MORTGAGE_TARGET,
    PROFILE_FEATURES,
    RUN_TIME,
    get_customer_ids,
    build_all_targets_spine,
)
from traitmill.sources.inputs import run_sql
from traitmill.sources.scratch import materialize

SAMPLE_SIZE = 1_000

MASKED_PAYMENTS = """
    SELECT transaction_id,
           process_date,
           is_time_window(snapshot_ts, process_date, '30 days') AS in_window,
           time_windowed_string(merchant_category, snapshot_ts, process_date, '30 days') AS windowed_category,
           time_windowed_long(reward_points, snapshot_ts, process_date, '30 days') AS windowed_points,
           time_windowed_double(amount_czk, snapshot_ts, process_date, '30 days') AS windowed_amount,
           time_windowed_boolean(is_online, snapshot_ts, process_date, '30 days') AS windowed_online
    FROM {payments}
"""


def target_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two spines as exposed to SQL features: all customers a week before the run, and first mortgage payments."""
    read = get_bank_sources(spark, data_dir)
    customers = read("bank_customers")
    targets = read("customer_targets")

    def query_spine(target: str) -> DataFrame:
        spine = build_spine(
            customers,
            targets,
            "customer_id",
            target=target,
            timestamp=RUN_TIME,
            timeshift=7,
        )
        spine_df = FeatureContext(spine, read).sql("SELECT * FROM {spine}")
        return spine_df.select(
            "customer_id", lit(target).alias("target_name"), SNAPSHOT_COLUMN
        )

    return query_spine(NO_TARGET).unionByName(query_spine(MORTGAGE_TARGET))


def customer_id_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 customers with the lowest IDs as a deterministic development sample."""
    return (
        get_bank_sources(spark, data_dir)("bank_customers")
        .distinct()
        .orderBy("customer_id")
        .limit(SAMPLE_SIZE)
    )


def visit_count_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit counts, without filling nulls, for customers with at least one visit as of the run time."""
    read = get_bank_sources(spark, data_dir)
    spine = Spine.at(read("bank_customers"), "customer_id", RUN_TIME)
    return visit_counts(PRODUCTS, VISIT_WINDOWS).frame(spine, read)


def transaction_sum_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment sums, without filling nulls, at each target timestamp for customers with a payment by then."""
    read = get_bank_sources(spark, data_dir)
    return TRANSACTION_SUMS.evaluate(
        FeatureContext(build_all_targets_spine(read), read)
    )


def features_at_every_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time correct features for every historical mortgage-page visit."""
    read = get_bank_sources(spark, data_dir)
    spine = Spine.of_events(
        read("web_visits").filter(lower_contains("url", MORTGAGES)),
        "customer_id",
        "visit_timestamp",
    )
    return compute_filled_features(
        replace(spine, rows=materialize(spine.rows)), read, PRODUCT_DEFINITIONS
    )


def windowed_values_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each payment's string, long, double and boolean values using the SQL time-window functions."""
    payments = get_bank_sources(spark, data_dir)("card_transactions").withColumn(
        SNAPSHOT_COLUMN, lit(RUN_TIME)
    )
    register_window_functions(spark)
    return run_sql(spark, MASKED_PAYMENTS, {"payments": payments}.get)


def account_features_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the upstream account features with the defaults declared in their metadata."""
    read = get_bank_sources(spark, data_dir)
    return fill_from_metadata(
        read("account_features"), read("account_metadata"), keys=ACCOUNT_IDS
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each target to the latest version of the profile that was valid at the target timestamp."""
    return labels_with_profiles(spark, data_dir).drop("written_at")


def labels_with_profiles(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = PROFILE_FEATURES
) -> DataFrame:
    """As-of join distinct target rows without nulls to the profile timestamps and selected profile features."""
    read = get_bank_sources(spark, data_dir)
    version_columns = [SNAPSHOT_COLUMN, "written_at"]
    profiles = AsOfTable(
        read("profile_features"),
        SNAPSHOT_COLUMN,
        [*version_columns, *features],
        rank_by=version_columns,
    )
    return asof_join(
        read("customer_targets").dropna().distinct(),
        "customer_id",
        "target_ts",
        profiles,
    )


def customer_account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account features per customer, so that customer segments can use them without join fan-out."""
    return _compute_features_at_run_time(spark, data_dir, behaviour.ACCOUNT_ROLLUP)


def spend_statistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card payment statistics per customer over 30, 60 and 90 days."""
    read = get_bank_sources(spark, data_dir)
    spine = Spine.at(read("bank_customers"), "customer_id", RUN_TIME)
    window_days = [30, 60, 90]
    statistics = spending.spend_statistics(
        spine, read("card_transactions"), window_days
    ).drop(SNAPSHOT_COLUMN)
    customer_windows = get_customer_ids(read).withColumn(
        "window_days", explode(lit(window_days))
    )
    return customer_windows.join(statistics, customer_windows.columns, "left").fillna(
        0, ["payments", "categories", "points"]
    )


def top_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's top spending category over 90 days and its share of their total spend."""
    return _compute_features_at_run_time(spark, data_dir, behaviour.TOP_CATEGORY)


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most recent visit, mortgage-page visit and payment before each target timestamp."""
    read = get_bank_sources(spark, data_dir)
    return browsing.recency(
        build_all_targets_spine(read), read("web_visits"), read("card_transactions")
    )


def visit_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's browsing sessions over the last 90 days."""
    return _compute_features_at_run_time(spark, data_dir, behaviour.SESSIONS)


def approx_distinct_pages_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs each customer visited over 14, 30 and 90 days."""
    read = get_bank_sources(spark, data_dir)
    return browsing.estimate_distinct_urls(
        get_customer_ids(read), read("web_visits"), RUN_TIME, (14, 30, 90)
    )


def _compute_features_at_run_time(
    spark: SparkSession, data_dir: str, definition: FeatureDefinition
) -> DataFrame:
    read = get_bank_sources(spark, data_dir)
    return compute_filled_features(
        Spine.at(read("bank_customers"), "customer_id", RUN_TIME), read, [definition]
    ).drop(SNAPSHOT_COLUMN)
