"""DuckDB reference queries defining the expected results of the plans in ``feature_frames``."""

from traitmill.plans.common_sql import (
    INCOME_FEATURE,
    LABELS_WITH_PROFILES,
    PRODUCTS,
    RUN_TIME,
    TARGET_TIMES,
    UNFILLED_SPEND_SUMS,
    customer_spine_at,
    feature_ctes,
    money_sum,
    build_query,
    in_trailing_window,
)

TARGET_SPINE = build_query(
    """
    SELECT DISTINCT * FROM candidates
    WHERE target_name IN ('no target', 'first_mortgage_payment') AND customer_id IS NOT NULL AND snapshot_ts IS NOT NULL
    """,
    candidates=f"""
        SELECT customer_id, 'no target' AS target_name, {RUN_TIME} - INTERVAL 7 DAY AS snapshot_ts FROM customers
        UNION ALL
        SELECT customer_id, target_name, target_ts FROM targets
    """,
)

CUSTOMER_ID_SAMPLE = build_query("FROM customers ORDER BY customer_id LIMIT 1000")

_UNFILLED_COUNTS = ", ".join(
    f"(sum(contains(lower(url), '{product}')::INT) FILTER {in_trailing_window('visit_timestamp', days)})::BIGINT "
    f"AS {product}_web_visits_count_in_last_{days}d"
    for product in PRODUCTS
    for days in (14, 30, 90)
)
VISIT_COUNT_FRAME = build_query(
    f"""
    SELECT customer_id, snapshot_ts, {_UNFILLED_COUNTS}
    FROM spine JOIN visits USING (customer_id)
    WHERE visit_timestamp <= snapshot_ts
    GROUP BY ALL
    """,
    spine=customer_spine_at(),
)

TRANSACTION_SUM_FRAME = build_query(UNFILLED_SPEND_SUMS, spine=TARGET_TIMES)

FEATURES_AT_EVERY_VISIT = build_query(
    "FROM features",
    **feature_ctes("""
        SELECT DISTINCT customer_id, visit_timestamp AS snapshot_ts FROM visits
        WHERE contains(lower(url), 'hypoteky') AND customer_id IS NOT NULL AND visit_timestamp IS NOT NULL
    """),
)

WINDOWED_VALUES_ALL_TYPES = build_query(f"""
    SELECT transaction_id, process_date, {in_trailing_window("process_date", 30, RUN_TIME)} AS in_window,
           CASE WHEN in_window THEN merchant_category END AS windowed_category,
           CASE WHEN in_window THEN reward_points END AS windowed_points,
           CASE WHEN in_window THEN amount_czk END AS windowed_amount,
           CASE WHEN in_window THEN is_online END AS windowed_online
    FROM payments
""")

ACCOUNT_FEATURES_FILL = build_query(
    f"""
    SELECT account_id, customer_id,
           coalesce({INCOME_FEATURE}, income_fill) AS {INCOME_FEATURE},
           coalesce(currency, currency_fill) AS currency,
           coalesce(overdraft_days_in_last_90d, overdraft_fill) AS overdraft_days_in_last_90d,
           ({INCOME_FEATURE} IS NULL AND income_fill IS NOT NULL)::INT
               + (currency IS NULL AND currency_fill IS NOT NULL)::INT
               + (overdraft_days_in_last_90d IS NULL AND overdraft_fill IS NOT NULL)::INT AS filled_cells
    FROM with_fills
    """,
    with_fills=f"""
        SELECT *,
            (SELECT try_cast(fillna_with AS DOUBLE) FROM account_metadata
             WHERE feature_name = '{INCOME_FEATURE}') AS income_fill,
            (SELECT fillna_with FROM account_metadata WHERE feature_name = 'currency') AS currency_fill,
            (SELECT try_cast(fillna_with AS BIGINT) FROM account_metadata
             WHERE feature_name = 'overdraft_days_in_last_90d') AS overdraft_fill
        FROM account_features
    """,
)

POINT_IN_TIME_LOOKUP = build_query(
    "SELECT * EXCLUDE (written_at) FROM found", found=LABELS_WITH_PROFILES
)

CUSTOMER_ACCOUNT_ROLLUP = build_query(f"""
    SELECT customer_id,
           count(account_id) AS accounts,
           count(*) FILTER ({INCOME_FEATURE} >= 150000) AS funded_accounts,
           coalesce({money_sum("true", INCOME_FEATURE)}, 0) AS income_total,
           count(DISTINCT currency) AS currencies,
           first(account_id ORDER BY {INCOME_FEATURE} DESC NULLS LAST, account_id) AS main_account_id,
           first(currency ORDER BY {INCOME_FEATURE} DESC NULLS LAST, account_id) AS main_currency
    FROM customers LEFT JOIN account_features USING (customer_id)
    GROUP BY ALL
""")

SPEND_STATISTICS_FEATURES = build_query(
    f"""
    SELECT grid.customer_id, window_days,
           count(transaction_id) AS payments,
           avg(amount_czk) AS avg_amount,
           max(amount_czk) AS max_amount,
           median(amount_czk) AS median_amount,
           stddev_samp(amount_czk) AS stddev_amount,
           count(DISTINCT merchant_category) AS categories,
           coalesce(sum(reward_points), 0)::BIGINT AS points,
           avg(is_online::INT) AS online_share
    FROM grid
    LEFT JOIN payments
        ON payments.customer_id = grid.customer_id AND {in_trailing_window("process_date", "window_days", RUN_TIME)}
    GROUP BY ALL
    """,
    grid="SELECT customer_id, unnest([30, 60, 90]) AS window_days FROM customers",
)

TOP_CATEGORY_FEATURES = build_query(
    """
    SELECT customer_id,
           first(category ORDER BY round(amount, 2) DESC, category) AS top_category,
           first(amount ORDER BY round(amount, 2) DESC, category) AS top_amount,
           top_amount / sum(amount) AS top_share
    FROM customers LEFT JOIN per_category USING (customer_id)
    GROUP BY customer_id
    """,
    per_category=f"""
        SELECT customer_id, coalesce(nullif(lower(trim(merchant_category, ' ')), ''), 'unknown') AS category,
               {money_sum("true")} AS amount
        FROM payments
        WHERE amount_czk > 0 AND {in_trailing_window("process_date", 90, RUN_TIME)}
        GROUP BY ALL
    """,
)

RECENCY_FEATURES = build_query(
    """
    SELECT spine.*, last_visit_ts, last_url, last_mortgage_visit_ts,
           (epoch_us(snapshot_ts) - epoch_us(process_date)) // 86400000000 AS days_since_payment
    FROM spine
    ASOF LEFT JOIN any_page ON any_page.customer_id = spine.customer_id AND snapshot_ts > last_visit_ts
    ASOF LEFT JOIN mortgage_page
        ON mortgage_page.customer_id = spine.customer_id AND snapshot_ts > last_mortgage_visit_ts
    ASOF LEFT JOIN payments ON payments.customer_id = spine.customer_id AND snapshot_ts > process_date
    """,
    spine=TARGET_TIMES,
    any_page="SELECT customer_id, visit_timestamp AS last_visit_ts, max(url) AS last_url FROM visits GROUP BY ALL",
    mortgage_page="""
        SELECT customer_id, visit_timestamp AS last_mortgage_visit_ts
        FROM visits WHERE contains(lower(url), 'hypoteky')
    """,
)

VISIT_SESSION_FEATURES = build_query(
    """
    SELECT customer_id,
           count(session_no) AS sessions,
           count(*) FILTER (about_mortgages) AS mortgage_sessions,
           coalesce(max(depth), 0) AS max_session_visits,
           coalesce(sum(micros), 0) / 1e6 AS total_seconds
    FROM customers LEFT JOIN sittings USING (customer_id)
    GROUP BY ALL
    """,
    paused=f"""
        SELECT *, visit_timestamp > lag(visit_timestamp) OVER (PARTITION BY customer_id ORDER BY visit_timestamp)
                                    + INTERVAL 30 MINUTE AS after_pause
        FROM visits WHERE {in_trailing_window("visit_timestamp", 90, RUN_TIME)}
    """,
    numbered="""
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY visit_timestamp) AS session_no
        FROM paused
    """,
    sittings="""
        SELECT customer_id, session_no, count(*) AS depth, bool_or(contains(lower(url), 'hypoteky')) AS about_mortgages,
               epoch_us(max(visit_timestamp)) - epoch_us(min(visit_timestamp)) AS micros
        FROM numbered GROUP BY ALL
    """,
)

EXACT_DISTINCT_PAGES = build_query(
    f"""
    SELECT grid.customer_id, window_days, count(url) AS visits, count(DISTINCT lower(url)) AS distinct_urls
    FROM grid
    LEFT JOIN visits ON visits.customer_id = grid.customer_id AND {in_trailing_window("visit_timestamp", "window_days", RUN_TIME)}
    GROUP BY ALL
    """,
    grid="SELECT customer_id, unnest([14, 30, 90]) AS window_days FROM customers",
)
