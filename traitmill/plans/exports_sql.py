"""DuckDB reference queries defining the expected results of the plans in ``exports``."""

from traitmill.plans.common_sql import (
    INCOME_FEATURE,
    RULE_MEMBERS,
    RUN_TIME,
    feature_ctes,
    interest_segment_members,
    build_query,
    snapshots_on,
)

_INVESTMENT_SEGMENT = "customer_account_investment_interest"
_LOAN_SEGMENT = "customer_loan_interest"
_MORTGAGE_SEGMENT = "customer_mortgage_interest"
_CREDIT_MEMBERS = f"""
    SELECT snapshot_ts, if(segment = 'pujcky', '{_LOAN_SEGMENT}', '{_MORTGAGE_SEGMENT}') AS segment, customer_id
    FROM interest WHERE segment != 'investice'
"""

UPSELL_CTES = {
    "interest": interest_segment_members(),
    "display_names": f"""
        FROM (VALUES ('{_INVESTMENT_SEGMENT}', 'Interested in investment'),
                     ('{_LOAN_SEGMENT}', 'Interested in loan'),
                     ('{_MORTGAGE_SEGMENT}', 'Interested in mortgages')) AS listed (segment, name)
    """,
    "members": f"""
        SELECT '{_INVESTMENT_SEGMENT}' AS segment, customer_id, account_id, customer_email, currency
        FROM interest JOIN account_features USING (customer_id) JOIN customers USING (customer_id)
        WHERE interest.segment = 'investice' AND {INCOME_FEATURE} >= 150000
        UNION ALL
        SELECT segment, customer_id, NULL, customer_email, NULL
        FROM ({_CREDIT_MEMBERS}) JOIN customers USING (customer_id)
    """,
}


def _csv_export_query(segments: list[str], columns: str) -> str:
    final_select = f"""
        SELECT name, segment, {columns}
        FROM display_names LEFT JOIN members USING (segment) WHERE segment IN {segments}
    """
    return build_query(final_select, **UPSELL_CTES)


def _platform_export_query(title: str, segments: list[str], columns: str) -> str:
    final_select = f"""
        SELECT md5('{title}') AS export_id, '{title}' AS export_title, {columns}
        FROM members WHERE segment IN {segments}
    """
    return build_query(final_select, **UPSELL_CTES)


_CUSTOMER_ACCOUNT_COLUMNS = """
    customer_id, account_id, nullif(customer_email, '') AS customer_email, nullif(currency, '') AS currency
"""

INVESTMENT_INTEREST_EXPORT = _csv_export_query(
    [_INVESTMENT_SEGMENT], _CUSTOMER_ACCOUNT_COLUMNS
)

LOAN_INTEREST_EXPORT = _csv_export_query(
    [_LOAN_SEGMENT, _MORTGAGE_SEGMENT],
    "customer_id, nullif(customer_email, '') AS customer_email",
)

MIXED_ENTITY_EXPORT = _csv_export_query(
    [_LOAN_SEGMENT, _INVESTMENT_SEGMENT], _CUSTOMER_ACCOUNT_COLUMNS
)

MAILING_PLATFORM_EXPORT = _platform_export_query(
    "upsell_uc_investment_interest",
    [_INVESTMENT_SEGMENT],
    "customer_email AS subscriber_key, currency",
)

AD_PLATFORM_EXPORT = _platform_export_query(
    "upsell_uc_loan_interest",
    [_LOAN_SEGMENT, _MORTGAGE_SEGMENT],
    "customer_email AS email",
)

PLATFORM_AUDIENCE_DELIVERY = _platform_export_query(
    "upsell_uc_investment_interest",
    [_INVESTMENT_SEGMENT],
    "nullif(customer_email, '') AS subscriber_key, nullif(currency, '') AS currency",
)

EXPORT_HISTORY_APPEND = build_query(
    f"""
    SELECT 'upsell_uc_loan_interest' AS export_name, *, count(*) OVER (PARTITION BY snapshot_ts, segment) AS logged_rows
    FROM ({_CREDIT_MEMBERS})
    """,
    interest=interest_segment_members(
        snapshots_on("2020-12-10", "2020-12-11", "2020-12-12")
    ),
)

RULE_SEGMENTS_MEMBERSHIP = build_query(RULE_MEMBERS, **feature_ctes())

ALL_EXPORTS_RUN = build_query(
    """
    SELECT use_case, export_name, segment_name AS name, segment, customer_id, customer_email
    FROM export_segments LEFT JOIN members USING (segment) LEFT JOIN customers USING (customer_id)
    """,
    **feature_ctes(),
    members=RULE_MEMBERS,
)

SEGMENT_CHANGES_EXPORT = build_query(
    f"""
    SELECT segment, customer_id, if(max(snapshot_ts) = {RUN_TIME}, 'added', 'removed') AS change_type, customer_email
    FROM interest JOIN customers USING (customer_id)
    GROUP BY ALL
    HAVING count(*) = 1
    """,
    interest=interest_segment_members(snapshots_on("2020-12-05", "2020-12-12")),
)
