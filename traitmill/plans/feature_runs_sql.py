"""DuckDB reference queries defining the expected results of the plans in ``feature_runs``."""

from traitmill.plans.common_sql import (
    INCOME_FEATURE,
    RUN_TIME,
    TARGET_TIMES,
    UNFILLED_SPEND_SUMS,
    customer_spine_at,
    feature_ctes,
    money_sum,
    snapshot_series,
    spend_sums,
    build_query,
    snapshots_on,
    visit_counts,
    in_trailing_window,
)

_MORTGAGE_TIMES = f"{TARGET_TIMES} AND target_name = 'first_mortgage_payment'"
_LOADED_BY_NIGHTLY_CUTOFF = "loaded_at <= snapshot_ts + INTERVAL 2 HOUR"
_FEATURES_WITH_EMAIL = """
    SELECT customer_id, snapshot_ts, customer_email, COLUMNS('_in_last_')
    FROM features LEFT JOIN customers USING (customer_id)
"""

DAILY_FEATURE_RUN = build_query(_FEATURES_WITH_EMAIL, **feature_ctes())

TARGET_FEATURE_RUN = build_query(_FEATURES_WITH_EMAIL, **feature_ctes(_MORTGAGE_TIMES))

ACCOUNT_FEATURE_RUN = build_query(
    f"""
    SELECT account_id, snapshot_ts, accounts.customer_id, {INCOME_FEATURE}, currency,
           coalesce({money_sum(in_trailing_window("process_date", 30))}, 0) AS card_sum_amount_in_last_30d,
           coalesce({money_sum(in_trailing_window("process_date", 60))}, 0) AS card_sum_amount_in_last_60d,
           coalesce({money_sum(in_trailing_window("process_date", 90))}, 0) AS card_sum_amount_in_last_90d
    FROM accounts LEFT JOIN payments USING (account_id)
    GROUP BY ALL
    """,
    accounts=f"SELECT *, {RUN_TIME} AS snapshot_ts FROM account_features",
)

TIMESHIFT_FEATURE_RUN = build_query(
    f"SELECT customer_id, snapshot_ts, snapshot_ts = {RUN_TIME} AS is_latest, COLUMNS('_in_last_') FROM features",
    **feature_ctes(customer_spine_at(snapshots_on("2020-12-12", "2020-11-12"))),
)

SELECTED_FEATURE_RERUN = build_query(
    """
    SELECT features.*, first_run.transactions_sum_amount_in_last_30d AS first_run_sum_30d
    FROM features JOIN first_run USING (customer_id)
    """,
    **feature_ctes(),
    first_run=spend_sums(_LOADED_BY_NIGHTLY_CUTOFF),
)

QUALITY_GATED_PUBLISH = build_query(
    """
    SELECT customer_id, snapshot_ts, snapshot_ts = max(snapshot_ts) OVER () AS is_latest, COLUMNS('_in_last_')
    FROM filled
    WHERE snapshot_ts = TIMESTAMP '2020-08-12' OR snapshot_ts IN (FROM passing)
    """,
    spine=customer_spine_at(
        snapshots_on("2020-08-12", "2020-09-12", "2020-12-12", "2021-06-12")
    ),
    filled=spend_sums(),
    passing=f"""
        SELECT snapshot_ts FROM ({UNFILLED_SPEND_SUMS})
        GROUP BY ALL
        HAVING 100 * count_if(transactions_sum_amount_in_last_30d IS NULL) < 5 * count(*)
           AND 100 * count_if(transactions_sum_amount_in_last_60d IS NULL) < 10 * count(*)
           AND 100 * count_if(transactions_sum_amount_in_last_90d IS NULL) < 15 * count(*)
           AND avg(transactions_sum_amount_in_last_30d) >= 5000
    """,
)

FEATURE_BACKFILL_RESUME = build_query(
    "FROM features",
    **feature_ctes(
        customer_spine_at(snapshot_series("2020-12-12", "2021-06-05", "7 DAY"))
    ),
)

FEATURE_ROLL_FORWARD = build_query(
    spend_sums(_LOADED_BY_NIGHTLY_CUTOFF),
    spine=customer_spine_at(snapshot_series("2020-12-06", "2020-12-12", "1 DAY")),
)

FEATURE_TABLE_UPSERT = build_query(
    "FROM profiles QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_ts ORDER BY written_at DESC) = 1"
)

FEATURE_TABLE_ADD_COLUMNS = build_query(
    f"""
    {visit_counts(["hypoteky", "sporeni"], [7, 30], spine="december")}
    UNION ALL BY NAME
    {visit_counts(["hypoteky"], [30], spine="november")}
    """,
    november=customer_spine_at(snapshots_on("2020-11-12")),
    december=customer_spine_at(snapshots_on("2020-12-12")),
)

PRODUCT_FEATURE_FANOUT = build_query(f"""
    SELECT customer_id, product, window_days, count(*) AS visits
    FROM visits
    JOIN customers USING (customer_id)
    JOIN bank_products ON contains(lower(url), product)
    JOIN (SELECT unnest([7, 14, 30, 90, 180]) AS window_days) ON {in_trailing_window("visit_timestamp", "window_days", RUN_TIME)}
    GROUP BY ALL
""")

FEATURE_METADATA_CATALOG = build_query(
    """
    SELECT 'customer_email' AS feature_name, 'simple_features' AS table_name, 'personal' AS category,
           'User''s email' AS description, 'email,sensitive' AS feature_tags, NULL AS fillna_with,
           count(customer_email) AS customers_with_value
    FROM customers
    UNION ALL
    SELECT feature_name, 'product_features', if(words[1] = 'transactions', 'transactions', 'web_visits'),
           if(words[1] = 'transactions', 'Total volume of transactions', 'Number of ' || words[1] || ' web visits')
               || ' in last ' || words[-1],
           NULL, '0', with_value
    FROM counted
    """,
    **feature_ctes(),
    counted="""
        SELECT feature_name, split(feature_name, '_') AS words, count(*) FILTER (value != 0) AS with_value
        FROM cells GROUP BY ALL
    """,
)

LATEST_ACROSS_TABLES = build_query(
    """
    SELECT customer_id, profile.snapshot_ts AS profile_snapshot_ts,
           balance_czk, products_held, risk_band, has_mobile_app,
           visit.snapshot_ts AS visit_snapshot_ts, hypoteky_web_visits_count_in_last_30d
    FROM profile FULL JOIN visit USING (customer_id)
    """,
    profile="""
        FROM profiles
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_ts DESC, written_at DESC) = 1
    """,
    spine=f"SELECT customer_id, max(snapshot_ts) AS snapshot_ts FROM ({TARGET_TIMES}) GROUP BY ALL",
    visit=visit_counts(["hypoteky"], [30]),
)

TRAINING_SET_LOAD = build_query(
    """
    SELECT label.customer_id, label.snapshot_ts AS target_ts, COLUMNS('_in_last_'), customer_email,
           'first_mortgage_payment' AS target_name
    FROM label ASOF LEFT JOIN runs ON runs.customer_id = label.customer_id AND label.snapshot_ts >= runs.snapshot_ts
    """,
    label=_MORTGAGE_TIMES,
    spine=customer_spine_at(snapshot_series("2020-12-12", "2021-12-12", "1 MONTH")),
    runs=f"FROM ({visit_counts(['investice', 'pujcky'], [14])}) JOIN customers USING (customer_id)",
)
