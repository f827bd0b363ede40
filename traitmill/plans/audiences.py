"""Plans that size, compare and refine segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from traitmill.bank import get_bank_sources
from traitmill.bank.browsing import product_groups
from traitmill.bank.definitions import (
    EMAIL,
    EMAIL_PATTERN,
    INCOME,
    INVESTMENTS,
    PRODUCT_FEATURES,
    PRODUCTS,
    TRANSACTION_SUMS,
    spend_feature,
    visit_counts,
)
from traitmill.bank.relationships import resolve_households
from traitmill.functions.instants import DAY
from traitmill.functions.text import matches_fully
from traitmill.operators.ranking import top_n_per_group
from traitmill.operators.reshape import explode_mentions
from traitmill.plans.common import (
    INTEREST_COUNTS,
    INTEREST_DAYS,
    INTEREST_FEATURES,
    INTEREST_SEGMENTS,
    RUN_TIME,
    YEAR_LATER,
    compute_customer_features,
    get_customer_ids,
)
from traitmill.segments import analysis
from traitmill.segments.membership import select_members_by_rules, get_segment_names
from traitmill.segments.over_time import RecentEventSegments
from traitmill.sources.inputs import Sources

CAMPAIGN_SIZE = 100
VISIT_STEPS = (1, 2, 3, 5, 10)
INCOME_STEPS = (50_000, 100_000, 150_000, 200_000, 300_000, 500_000)


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise overlap of the rule table's segments, so campaigns can avoid targeting the same customers."""
    sources = get_bank_sources(spark, data_dir)
    members = select_members_by_rules(
        compute_customer_features(sources),
        "customer_id",
        PRODUCT_FEATURES,
        sources("segment_rules"),
    )
    return analysis.compute_segment_overlap(
        members, "customer_id", get_segment_names(sources("segment_rules"))
    )


def segment_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sizes, entries and exits of the interest segments over one year."""
    sources = get_bank_sources(spark, data_dir)
    return _build_year_interest_segments(sources, PRODUCTS).sizes(
        among=get_customer_ids(sources)
    )


def segment_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous period of a customer's membership in an interest segment, over one year."""
    sources = get_bank_sources(spark, data_dir)
    return _build_year_interest_segments(sources, PRODUCTS).spells(
        among=get_customer_ids(sources)
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitors in each product's interest segment for each day of one year."""
    sources = get_bank_sources(spark, data_dir)
    product_segments = _build_year_interest_segments(
        sources, list(product_groups(sources("bank_products")))
    )
    return product_segments.estimated_sizes().withColumnsRenamed(
        {"segment": "product", "members": "reach"}
    )


def segment_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day conversion lift of interest segment members over other customers, for each target."""
    sources = get_bank_sources(spark, data_dir)
    flags = [
        f"{condition} AS {segment}" for segment, condition in INTEREST_SEGMENTS.items()
    ]
    population = compute_customer_features(sources, [INTEREST_COUNTS]).selectExpr(
        "customer_id", *flags
    )
    return analysis.compute_conversion_lift(
        population, "customer_id", sources("customer_targets"), RUN_TIME, 90 * DAY
    )


def segment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the investment segment over a grid of visit and income thresholds."""
    sources = get_bank_sources(spark, data_dir)
    segment_sizes = analysis.sweep_thresholds(
        compute_customer_features(
            sources, [visit_counts([INVESTMENTS], [INTEREST_DAYS])]
        ),
        sources("account_features"),
        "customer_id",
        activity=(INTEREST_FEATURES[INVESTMENTS], VISIT_STEPS),
        amount=(INCOME, INCOME_STEPS),
    )
    return segment_sizes.toDF(
        "min_visits", "min_income", "accounts", "customers", "income_total"
    )


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers with a valid email in each interest segment, ranked by visits, then spend."""
    features = compute_customer_features(
        get_bank_sources(spark, data_dir), [EMAIL, INTEREST_COUNTS, TRANSACTION_SUMS]
    )
    renames = {feature: segment for segment, feature in INTEREST_FEATURES.items()} | {
        spend_feature("30d"): "spend"
    }
    contactable = features.filter(
        matches_fully(col("customer_email"), EMAIL_PATTERN)
    ).withColumnsRenamed(renames)
    candidates = contactable.unpivot(
        ["customer_id", "customer_email", "spend"], list(PRODUCTS), "segment", "visits"
    )
    order_by = [desc("visits"), desc("spend"), "customer_id"]
    top_customers = top_n_per_group(
        candidates.filter("visits > 0"),
        ["segment"],
        order_by,
        CAMPAIGN_SIZE,
        "list_position",
    )
    return top_customers.select(
        "segment", "list_position", "customer_id", "customer_email", "visits", "spend"
    )


def spend_decile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact rank and decile among customers with positive 90-day spend."""
    features = compute_customer_features(
        get_bank_sources(spark, data_dir), [TRANSACTION_SUMS]
    )
    spend = features.select("customer_id", col(spend_feature("90d")).alias("spend"))
    tiers = analysis.assign_positive_value_tiers(spend, "spend", tiers=10)
    return tiers.withColumnsRenamed({"rows_below": "spenders_below", "tier": "decile"})


def household_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to a household, so exports can be deduplicated by household."""
    sources = get_bank_sources(spark, data_dir)
    return resolve_households(
        sources("bank_customers"),
        sources("account_features"),
        sources("card_transactions"),
    )


def _build_year_interest_segments(
    sources: Sources, products: Sequence[str]
) -> RecentEventSegments:
    events = explode_mentions(sources("web_visits"), "url", products, "segment")
    return RecentEventSegments(
        events,
        products,
        "customer_id",
        "visit_timestamp",
        INTEREST_DAYS,
        RUN_TIME,
        YEAR_LATER,
    )
