"""Behavioural feature definitions. They work with any spine but are not part of the nightly job."""

from __future__ import annotations

from traitmill.bank import browsing, relationships, spending
from traitmill.features.definition import FeatureDefinition, FeatureTemplate

WINDOW_DAYS = 90

_WINDOW_DESCRIPTION = f"in last {WINDOW_DAYS}d"

SPEND_STATISTICS = FeatureDefinition(
    name="spend_statistics",
    table="spending_features",
    category="transactions",
    templates=[
        FeatureTemplate(
            "payments", f"Number of card payments {_WINDOW_DESCRIPTION}", fillna_with=0
        ),
        FeatureTemplate("avg_amount", f"Mean card payment {_WINDOW_DESCRIPTION}"),
        FeatureTemplate("max_amount", f"Largest card payment {_WINDOW_DESCRIPTION}"),
        FeatureTemplate("median_amount", f"Median card payment {_WINDOW_DESCRIPTION}"),
        FeatureTemplate(
            "stddev_amount",
            f"Standard deviation of card payments {_WINDOW_DESCRIPTION}",
        ),
        FeatureTemplate(
            "categories",
            f"Number of merchant categories paid {_WINDOW_DESCRIPTION}",
            fillna_with=0,
        ),
        FeatureTemplate(
            "points", f"Reward points earned {_WINDOW_DESCRIPTION}", fillna_with=0
        ),
        FeatureTemplate(
            "online_share", f"Share of card payments made online {_WINDOW_DESCRIPTION}"
        ),
    ],
    compute=lambda ctx: spending.spend_statistics(
        ctx.spine, ctx.read("card_transactions"), [WINDOW_DAYS]
    ).drop("window_days"),
)

TOP_CATEGORY = FeatureDefinition(
    name="top_category",
    table="spending_features",
    category="transactions",
    templates=[
        FeatureTemplate(
            "top_category",
            f"Merchant category with the highest spend {_WINDOW_DESCRIPTION}",
        ),
        FeatureTemplate(
            "top_amount", f"Spend in the top category {_WINDOW_DESCRIPTION}"
        ),
        FeatureTemplate(
            "top_share", f"The top category's share of all spend {_WINDOW_DESCRIPTION}"
        ),
    ],
    compute=lambda ctx: spending.top_category(
        ctx.spine, ctx.read("card_transactions"), WINDOW_DAYS
    ),
)

SESSIONS = FeatureDefinition(
    name="sessions",
    table="activity_features",
    category="web_visits",
    templates=[
        FeatureTemplate(
            "sessions",
            f"Number of browsing sessions {_WINDOW_DESCRIPTION}",
            fillna_with=0,
        ),
        FeatureTemplate(
            "mortgage_sessions",
            f"Sessions with a mortgage page {_WINDOW_DESCRIPTION}",
            fillna_with=0,
        ),
        FeatureTemplate(
            "max_session_visits",
            f"Most page views in one session {_WINDOW_DESCRIPTION}",
            fillna_with=0,
        ),
        FeatureTemplate(
            "total_seconds",
            f"Total length of all sessions {_WINDOW_DESCRIPTION}",
            fillna_with=0,
        ),
    ],
    compute=lambda ctx: browsing.compute_session_features(
        ctx.spine, ctx.read("web_visits"), WINDOW_DAYS
    ),
)

RECENCY = FeatureDefinition(
    name="recency",
    table="activity_features",
    category="recency",
    templates=[
        FeatureTemplate("last_visit_ts", "Time of the last page view"),
        FeatureTemplate("last_url", "Address of the last page view"),
        FeatureTemplate(
            "last_mortgage_visit_ts", "Time of the last view of a mortgage page"
        ),
        FeatureTemplate("days_since_payment", "Whole days since the last card payment"),
    ],
    compute=lambda ctx: browsing.recency(
        ctx.spine, ctx.read("web_visits"), ctx.read("card_transactions"), ctx.scratch
    ),
)

ACCOUNT_ROLLUP = FeatureDefinition(
    name="account_rollup",
    table="relationship_features",
    category="accounts",
    templates=[
        FeatureTemplate("accounts", "Number of accounts owned", fillna_with=0),
        FeatureTemplate(
            "funded_accounts", "Number of well-funded accounts", fillna_with=0
        ),
        FeatureTemplate(
            "income_total", "Income of all accounts in last 90d", fillna_with=0
        ),
        FeatureTemplate("currencies", "Number of account currencies", fillna_with=0),
        FeatureTemplate("main_account_id", "The account with the highest income"),
        FeatureTemplate("main_currency", "Currency of the main account"),
    ],
    compute=lambda ctx: relationships.account_rollup(ctx.read("account_features")),
)

BEHAVIOUR_DEFINITIONS = (
    SPEND_STATISTICS,
    TOP_CATEGORY,
    SESSIONS,
    RECENCY,
    ACCOUNT_ROLLUP,
)
