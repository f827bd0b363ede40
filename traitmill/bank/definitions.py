"""Feature definitions for the bank's nightly job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from traitmill.features.definition import (
    STORED_METADATA,
    FeatureContext,
    FeatureDefinition,
    FeatureTemplate,
)
from traitmill.features.metadata import fill_from_metadata
from traitmill.features.windowed import WindowedSums
from traitmill.functions.text import lower_contains
from traitmill.functions.windows import WindowLike
from traitmill.operators.quality import Rule
from traitmill.operators.trailing import WINDOW_PLACEHOLDER, Measure

# URL keywords that identify each product's pages.
INVESTMENTS, LOANS, MORTGAGES = PRODUCTS = ("investice", "pujcky", "hypoteky")
# Trailing windows for visit counts and card payment sums.
VISIT_WINDOWS = ("14d", "30d", "90d")
SPEND_WINDOWS = ("30d", "60d", "90d")
# A valid email address must match this pattern in full.
EMAIL_PATTERN = "[a-zA-Z0-9.]+@[a-zA-Z0-9.-]+"

INCOME = "incoming_transactions_sum_amount_in_last_90d"
ACCOUNT_IDS = ("account_id", "customer_id")


def visit_feature(product: str, window: str) -> str:
    """Return the name of the feature that counts visits to a product's pages."""
    return f"{product}_web_visits_count_in_last_{window}"


def spend_feature(window: str) -> str:
    """Return the name of the feature that sums a customer's card payments."""
    return f"transactions_sum_amount_in_last_{window}"


VISIT_FEATURES = tuple(
    visit_feature(product, window) for product in PRODUCTS for window in VISIT_WINDOWS
)
SPEND_FEATURES = tuple(spend_feature(window) for window in SPEND_WINDOWS)
PRODUCT_FEATURES = VISIT_FEATURES + SPEND_FEATURES


def visit_counts(
    products: Sequence[str] = PRODUCTS, windows: Sequence[WindowLike] = VISIT_WINDOWS
) -> FeatureDefinition:
    """Build the definition that counts visits per customer and product. A URL may match multiple products."""

    def build_measures() -> list[Measure]:
        return [
            Measure.count(
                visit_feature(product, WINDOW_PLACEHOLDER),
                lower_contains("url", product),
            )
            for product in products
        ]

    template = FeatureTemplate(
        name=visit_feature("{product}", "{time_window}"),
        description="Number of {product} web visits in last {time_window}",
        fillna_with=0,
    )
    return FeatureDefinition(
        name="visit_counts",
        table="product_features",
        category="web_visits",
        templates=[template],
        compute=WindowedSums("web_visits", "visit_timestamp", build_measures, windows),
    )


def _card_sums(feature_name: str) -> WindowedSums:
    def build_measures() -> list[Measure]:
        return [Measure.money(feature_name, col("amount_czk"))]

    return WindowedSums(
        "card_transactions", "process_date", build_measures, SPEND_WINDOWS
    )


VISIT_COUNTS = visit_counts()

VALID_EMAIL = Rule.parse(
    "invalid_count(customer_email) = 0", valid_pattern=EMAIL_PATTERN
)

EMAIL = FeatureDefinition(
    name="email",
    table="simple_features",
    category="personal",
    templates=[
        FeatureTemplate("customer_email", "User's email", tags=["email", "sensitive"])
    ],
    # A customer's rows are exact duplicates. Grouping by ID alone leaves the result partitioned on the spine join key.
    compute="SELECT customer_id, max(customer_email) AS customer_email FROM {bank_customers} GROUP BY customer_id",
    rules=[VALID_EMAIL],
)

TRANSACTION_SUMS = FeatureDefinition(
    name="transaction_sums",
    table="product_features",
    category="transactions",
    templates=[
        FeatureTemplate(
            name=spend_feature("{time_window}"),
            description="Total volume of transactions in last {time_window}",
            fillna_with=0,
        )
    ],
    compute=_card_sums(spend_feature(WINDOW_PLACEHOLDER)),
    rules=[
        Rule("missing_percent", spend_feature("30d"), "<", 5),
        Rule("missing_percent", spend_feature("60d"), "<", 10),
        Rule("missing_percent", spend_feature("90d"), "<", 15),
        Rule("avg", spend_feature("30d"), ">=", 5000),
    ],
)


def _load_delivered_accounts(context: FeatureContext) -> DataFrame:
    """Load the accounts team's features and fill nulls according to the stored metadata."""
    account_features = context.read("account_features")
    metadata = context.read(STORED_METADATA)
    return fill_from_metadata(account_features, metadata, keys=ACCOUNT_IDS).drop(
        "filled_cells"
    )


DELIVERED_ACCOUNT_FEATURES = FeatureDefinition(
    name="delivered",
    table="delivered_features",
    category="delivered",
    templates=[FeatureTemplate("{feature}", "{feature}")],
    compute=_load_delivered_accounts,
    delivered=True,
)

ACCOUNT_CARD_SUMS = FeatureDefinition(
    name="card_sums",
    table="card_features",
    category="transactions",
    templates=[
        FeatureTemplate(
            name="card_sum_amount_in_last_{time_window}",
            description="Card spending in last {time_window}",
            fillna_with=0,
        )
    ],
    compute=_card_sums("card_sum_amount_in_last_{time_window}"),
)

PRODUCT_DEFINITIONS = (VISIT_COUNTS, TRANSACTION_SUMS)
CUSTOMER_DEFINITIONS = (EMAIL, *PRODUCT_DEFINITIONS)
ACCOUNT_DEFINITIONS = (DELIVERED_ACCOUNT_FEATURES, ACCOUNT_CARD_SUMS)
