"""DuckDB reference queries that define the expected results of the plans in ``audiences``."""

from traitmill.plans.common_sql import (
    INCOME_FEATURE,
    PRODUCTS,
    RULE_MEMBERS,
    RUN_TIME,
    customer_spine_at,
    feature_ctes,
    interest_segment_members,
    is_valid_email,
    money_sum,
    snapshot_series,
    spend_sums,
    build_query,
    in_trailing_window,
)

_DAILY_SNAPSHOTS = snapshot_series("2020-12-12", "2021-12-12", "1 DAY")

SEGMENT_OVERLAP = build_query(
    """
    SELECT a.segment AS segment_a, b.segment AS segment_b, len(a.ids) AS size_a, len(b.ids) AS size_b,
           len(list_intersect(a.ids, b.ids)) AS in_both, in_both / (size_a + size_b - in_both) AS jaccard
    FROM listed AS a JOIN listed AS b ON a.segment < b.segment
    """,
    **feature_ctes(),
    listed=f"SELECT segment, list(customer_id) AS ids FROM ({RULE_MEMBERS}) GROUP BY ALL",
)

SEGMENT_SIZE_HISTORY = build_query(
    """
    SELECT snapshot_ts::DATE AS snapshot_date, segment, count(is_in) AS members,
           count(*) FILTER (is_in AND was_in IS NULL) AS entered, count(*) FILTER (was_in AND is_in IS NULL) AS exited
    FROM grid LEFT JOIN compared USING (snapshot_ts, segment)
    GROUP BY ALL
    """,
    interest=interest_segment_members(
        snapshot_series("2020-12-11", "2021-12-12", "1 DAY")
    ),
    today="SELECT snapshot_ts, segment, customer_id, true AS is_in FROM interest",
    yesterday="SELECT snapshot_ts + INTERVAL 1 DAY AS snapshot_ts, segment, customer_id, true AS was_in FROM interest",
    compared="FROM today FULL JOIN yesterday USING (snapshot_ts, segment, customer_id)",
    grid=f"SELECT snapshot_ts, unnest({list(PRODUCTS)}) AS segment FROM ({_DAILY_SNAPSHOTS})",
)

SEGMENT_MEMBERSHIP_SPELLS = build_query(
    """
    SELECT segment, customer_id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS days_in_segment,
           max(day) = DATE '2021-12-12' AS is_current
    FROM numbered GROUP BY segment, customer_id, day - position
    """,
    numbered=f"""
        SELECT *, snapshot_ts::DATE AS day,
               (row_number() OVER (PARTITION BY segment, customer_id ORDER BY snapshot_ts))::INT AS position
        FROM ({interest_segment_members(_DAILY_SNAPSHOTS)})
    """,
)

EXACT_ROLLING_REACH = build_query(
    f"""
    SELECT snapshot_ts::DATE AS snapshot_date, grid.product, count(DISTINCT customer_id) AS reach
    FROM grid LEFT JOIN product_visits ON product_visits.product = grid.product AND {in_trailing_window("visit_timestamp", 30)}
    GROUP BY ALL
    """,
    grid=f"SELECT snapshot_ts, unnest((SELECT list(product) FROM bank_products)) AS product FROM ({_DAILY_SNAPSHOTS})",
    product_visits="""
        SELECT product, customer_id, visit_timestamp FROM visits JOIN bank_products ON contains(lower(url), product)
    """,
)

SEGMENT_CONVERSION_LIFT = build_query(
    """
    SELECT segment, target_name,
           count(*) FILTER (is_member) AS members, count(*) FILTER (is_member AND converted) AS member_converters,
           count(*) FILTER (NOT is_member) AS non_members,
           count(*) FILTER (NOT is_member AND converted) AS other_converters,
           (member_converters / nullif(members, 0)) / (nullif(other_converters, 0) / non_members) AS lift
    FROM flagged GROUP BY segment, target_name
    """,
    interest=interest_segment_members(),
    conversions=f"""
        SELECT DISTINCT customer_id, target_name, true AS converted FROM targets
        WHERE target_ts >= {RUN_TIME} AND target_ts < {RUN_TIME} + INTERVAL 90 DAY
    """,
    grid=f"""
        SELECT *, unnest((SELECT list(DISTINCT target_name) FROM targets WHERE target_name IS NOT NULL)) AS target_name
        FROM (SELECT customer_id, unnest({list(PRODUCTS)}) AS segment FROM customers)
    """,
    flagged="""
        SELECT segment, target_name, interest.visits IS NOT NULL AS is_member, converted
        FROM grid LEFT JOIN interest USING (segment, customer_id) LEFT JOIN conversions USING (customer_id, target_name)
    """,
)

SEGMENT_THRESHOLD_SWEEP = build_query(
    f"""
    SELECT min_visits, min_income, count(account_id) AS accounts, count(DISTINCT customer_id) AS customers,
           coalesce({money_sum("true", INCOME_FEATURE)}, 0) AS income_total
    FROM grid LEFT JOIN candidates ON candidates.visits >= min_visits AND {INCOME_FEATURE} >= min_income
    GROUP BY ALL
    """,
    grid="""
        SELECT *, unnest([50000, 100000, 150000, 200000, 300000, 500000]) AS min_income
        FROM (SELECT unnest([1, 2, 3, 5, 10]) AS min_visits)
    """,
    candidates=f"FROM ({interest_segment_members()}) JOIN account_features USING (customer_id) WHERE segment = 'investice'",
)

TOP_CUSTOMERS_PER_SEGMENT = build_query(
    f"""
    SELECT segment,
           (row_number() OVER (PARTITION BY segment ORDER BY interest.visits DESC, spend DESC, customer_id))::INT
               AS list_position,
           customer_id, customer_email, interest.visits, spend
    FROM interest JOIN customers USING (customer_id) JOIN spending USING (customer_id)
    WHERE {is_valid_email("customer_email")}
    QUALIFY list_position <= 100
    """,
    interest=interest_segment_members(),
    spine=customer_spine_at(),
    spending=f"SELECT customer_id, round(transactions_sum_amount_in_last_30d, 2) AS spend FROM ({spend_sums()})",
)

SPEND_DECILE_SEGMENTS = build_query(
    """
    SELECT customer_id, spend,
           CASE WHEN spend > 0 THEN rank() OVER (PARTITION BY spend > 0 ORDER BY spend) - 1 END AS spenders_below,
           (1 + 10 * spenders_below // count(*) OVER (PARTITION BY spend > 0))::INT AS decile
    FROM spending
    """,
    spine=customer_spine_at(),
    spending=f"SELECT customer_id, round(transactions_sum_amount_in_last_90d, 2) AS spend FROM ({spend_sums()})",
)

HOUSEHOLD_AUDIENCE = build_query(
    "SELECT customer_id, min(relative_id) AS household_id, count(*) AS household_size FROM reached GROUP BY ALL",
    holdings=f"""
        SELECT customer_id, lower(trim(customer_email, ' ')) AS shared FROM customers WHERE {is_valid_email("shared")}
        UNION
        SELECT customer_id, account_id::VARCHAR FROM account_features SEMI JOIN customers USING (customer_id)
        UNION
        SELECT customer_id, account_id::VARCHAR FROM payments SEMI JOIN customers USING (customer_id)
    """,
    links="""
        SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
        FROM holdings AS a JOIN holdings AS b USING (shared)
    """,
    reached="""
        SELECT customer_id, customer_id AS relative_id FROM customers
        UNION
        SELECT customer_id, other FROM reached JOIN links ON one = relative_id
    """,
)
