"""DuckDB reference queries defining the expected results of the ``workflows`` plans."""

from traitmill.plans.common_sql import build_query
from traitmill.plans.exports_sql import UPSELL_CTES


def _describe_table_sql(name: str, query: str) -> str:
    return f"""
        SELECT '{name}' AS table_name,
               (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS column_names,
               count(*) AS row_count,
               (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM ({query})))::BIGINT
                   AS null_cells
        FROM ({query})
    """


_INPUT_TABLES = (
    "bank_customers",
    "card_transactions",
    "web_visits",
    "customer_targets",
    "account_features",
    "account_metadata",
)
_RAW_TABLE_QUERIES = {name: f"FROM {name}" for name in _INPUT_TABLES} | {
    "live_visits": "FROM web_visits WHERE false"
}

RAW_TABLES_LOAD = " UNION ALL ".join(
    _describe_table_sql(name, query) for name, query in _RAW_TABLE_QUERIES.items()
)

FULL_WORKFLOW_RUN = build_query(
    """
    SELECT if(segment LIKE '%investment%', 'upsell_uc_investment_interest', 'upsell_uc_loan_interest') AS export_name,
           segment, count(customer_id) AS member_rows, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (customer_email != '') AS rows_with_email
    FROM display_names LEFT JOIN members USING (segment)
    GROUP BY ALL
    """,
    **UPSELL_CTES,
)
