"""Plans that train and apply ML models on the bank's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from traitmill.bank import get_bank_sources
from traitmill.bank.browsing import product_groups
from traitmill.bank.definitions import (
    PRODUCT_DEFINITIONS,
    PRODUCTS,
    spend_feature,
    visit_feature,
)
from traitmill.models.clusters import cluster_entities
from traitmill.models.next_product import recommend_next_products
from traitmill.models.propensity import TargetModels
from traitmill.operators.reshape import explode_mentions
from traitmill.plans.common import (
    HALF_YEAR_LATER,
    MORTGAGE_TARGET,
    RUN_TIME,
    compute_customer_features,
    get_customer_ids,
    new_workspace,
)
from traitmill.segments.history import ExportHistory, ExportRun


def mortgage_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 180-day first-mortgage propensity model, then score prospects six months later."""
    models = TargetModels(
        new_workspace(spark, data_dir), MORTGAGE_TARGET, PRODUCT_DEFINITIONS
    )
    model = models.train_propensity(
        "mortgage_propensity", RUN_TIME, horizon_days=180, first_time_only=True
    )
    return models.score_prospects(model, HALF_YEAR_LATER)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers without a fund by similarity to fund buyers, and store the top 10% as a segment."""
    workspace = new_workspace(spark, data_dir)
    ranked = TargetModels(
        workspace, "first_fund_purchase", PRODUCT_DEFINITIONS
    ).lookalikes(RUN_TIME, percent=10)
    segment = "fund_lookalikes"
    run = ExportRun("upsell_uc", segment, RUN_TIME, {segment: "Resembles fund buyers"})
    ExportHistory(workspace).store_members(
        [run], ranked.filter("in_audience").withColumn("segment", lit(segment))
    )
    return ranked


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by 90-day product interest and card spending."""
    feature_names = [
        *(visit_feature(product, "90d") for product in PRODUCTS),
        spend_feature("90d"),
    ]
    return cluster_entities(
        compute_customer_features(get_bank_sources(spark, data_dir)),
        "customer_id",
        feature_names,
        clusters=5,
    )


def next_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three products that each customer has not yet viewed, ranked best first."""
    read = get_bank_sources(spark, data_dir)
    products = list(product_groups(read("bank_products")))
    views = explode_mentions(
        read("web_visits").filter(col("visit_timestamp") < RUN_TIME),
        "url",
        products,
        "product",
    )
    return recommend_next_products(views, get_customer_ids(read), products, offers=3)
