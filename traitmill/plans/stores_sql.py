"""DuckDB reference queries defining the expected results of the ``stores`` plans."""

from traitmill.plans.common_sql import (
    INCOME_FEATURE,
    RUN_TIME,
    TARGET_TIMES,
    customer_spine_at,
    interest_segment_members,
    money_sum,
    snapshot_series,
    spend_sums,
    build_query,
    snapshots_on,
    visit_counts,
    in_trailing_window,
)
from traitmill.plans.feature_frames_sql import ACCOUNT_FEATURES_FILL
from traitmill.plans.feature_runs_sql import ACCOUNT_FEATURE_RUN

_LATEST_PROFILE_VERSIONS = """
    FROM profiles QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_ts ORDER BY written_at DESC) = 1
"""

SHARED_STORE_RUNS = build_query(
    f"""
    SELECT unnest(if(snapshot_ts = {RUN_TIME}, [1, 2, 3], [4])) AS run_no, snapshot_ts,
           if(segment = 'pujcky', 'customer_loan_interest', 'customer_mortgage_interest') AS segment,
           customer_id, customer_email, transactions_sum_amount_in_last_30d
    FROM members JOIN customers USING (customer_id) JOIN sums USING (customer_id, snapshot_ts)
    """,
    spine=customer_spine_at(snapshots_on("2020-12-12", "2020-12-13")),
    sums=spend_sums(),
    members=f"FROM ({interest_segment_members(snapshots_on('2020-12-12', '2020-12-13'))}) WHERE segment != 'investice'",
)

BEHAVIOUR_FEATURE_RUN = build_query(
    """
    SELECT customer_id, snapshot_ts, max_amount, median_amount, coalesce(categories, 0) AS categories, online_share,
           top_category, coalesce(sittings, 0) AS sessions, days_since_payment, coalesce(owned, 0) AS accounts,
           coalesce(sittings, 0) >= 3 AS in_segment
    FROM spine
    LEFT JOIN figures USING (customer_id, snapshot_ts)
    LEFT JOIN favourite USING (customer_id, snapshot_ts)
    LEFT JOIN browsing USING (customer_id, snapshot_ts)
    LEFT JOIN last_paid USING (customer_id, snapshot_ts)
    LEFT JOIN (SELECT customer_id, count(*) AS owned FROM account_features GROUP BY ALL) USING (customer_id)
    """,
    spine=f"{TARGET_TIMES} AND target_name = 'advisor_meeting'",
    recent=f"FROM spine JOIN payments USING (customer_id) WHERE {in_trailing_window('process_date', 90)}",
    figures="""
        SELECT customer_id, snapshot_ts, max(amount_czk) AS max_amount, median(amount_czk) AS median_amount,
               count(DISTINCT merchant_category) AS categories, avg(is_online::INT) AS online_share
        FROM recent GROUP BY ALL
    """,
    per_category=f"""
        SELECT customer_id, snapshot_ts, {money_sum("true")} AS amount,
               coalesce(nullif(lower(trim(merchant_category, ' ')), ''), 'unknown') AS category
        FROM recent WHERE amount_czk > 0 GROUP BY ALL
    """,
    favourite="""
        SELECT customer_id, snapshot_ts, first(category ORDER BY round(amount, 2) DESC, category) AS top_category
        FROM per_category GROUP BY ALL
    """,
    paused=f"""
        SELECT *, lag(visit_timestamp) OVER (PARTITION BY customer_id, snapshot_ts ORDER BY visit_timestamp) AS previous
        FROM spine JOIN visits USING (customer_id) WHERE {in_trailing_window("visit_timestamp", 90)}
    """,
    browsing="""
        SELECT customer_id, snapshot_ts,
               count(*) FILTER (previous IS NULL OR visit_timestamp > previous + INTERVAL 30 MINUTE) AS sittings
        FROM paused GROUP BY ALL
    """,
    last_paid="""
        SELECT customer_id, snapshot_ts,
               min(epoch_us(snapshot_ts) - epoch_us(process_date)) // 86400000000 AS days_since_payment
        FROM spine JOIN payments USING (customer_id) WHERE process_date < snapshot_ts GROUP BY ALL
    """,
)

PROJECT_FILES_RUN = build_query(
    """
    SELECT 'online_spenders' AS segment, * FROM features WHERE online_amount >= 5000
    UNION ALL
    SELECT 'savings_readers', * FROM features WHERE savings_visits > 0
    """,
    spine=customer_spine_at(snapshots_on("2020-12-05")),
    spent=f"""
        SELECT customer_id, {money_sum(in_trailing_window("process_date", 30))} AS czk
        FROM spine LEFT JOIN (FROM payments WHERE is_online AND loaded_at <= {RUN_TIME}) USING (customer_id)
        GROUP BY ALL
    """,
    features=f"""
        SELECT customer_id, snapshot_ts, 'no target' AS run_target, customer_email,
               round(coalesce(czk, 0), 2) AS online_amount, sporeni_web_visits_count_in_last_30d AS savings_visits
        FROM ({visit_counts(["sporeni"], [30])}) JOIN spent USING (customer_id) JOIN customers USING (customer_id)
    """,
)

_ACCOUNT_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}', count({name}), coalesce(sum({name}::DOUBLE), 0) FROM latest"
    for name in (
        INCOME_FEATURE,
        "overdraft_days_in_last_90d",
        *(f"card_sum_amount_in_last_{days}d" for days in (30, 60, 90)),
    )
)
ACCOUNT_STORE_IMPORT = build_query(
    "FROM described LEFT JOIN measured USING (feature_name)",
    computed="""
        SELECT 'card_sum_amount_in_last_' || span AS feature_name, 'transactions' AS category,
               'Card spending in last ' || span AS description, NULL AS feature_tags, '0' AS fillna_with
        FROM (SELECT unnest(['30d', '60d', '90d']) AS span)
    """,
    described="""
        SELECT feature_name, category, description,
               if(feature_tags IS NULL, NULL, coalesce(list_aggr(feature_tags, 'string_agg', ','), '')) AS feature_tags,
               fillna_with
        FROM account_metadata ANTI JOIN computed USING (feature_name)
        UNION ALL FROM computed
    """,
    latest=f"""
        FROM ({ACCOUNT_FEATURES_FILL})
        JOIN (SELECT account_id, COLUMNS('card_sum') FROM ({ACCOUNT_FEATURE_RUN})) USING (account_id)
    """,
    measured=f"""
        SELECT 'currency' AS feature_name, count(currency) AS accounts_with_value, NULL::DOUBLE AS value_total
        FROM latest UNION ALL {_ACCOUNT_TOTALS}
    """,
)

ACCOUNT_TRAINING_SET = build_query(
    """
    SELECT label.*, runs.snapshot_ts AS account_snapshot_ts, card_sum_amount_in_last_30d,
           owners.snapshot_ts AS owner_snapshot_ts, balance_czk, risk_band, 'first_fund_purchase' AS target_name
    FROM label
    ASOF LEFT JOIN runs ON runs.account_id = label.account_id AND target_ts >= runs.snapshot_ts
    ASOF LEFT JOIN owners ON owners.customer_id = label.customer_id AND target_ts >= owners.snapshot_ts
    """,
    label="""
        SELECT DISTINCT account_id, customer_id, target_ts FROM account_features JOIN targets USING (customer_id)
        WHERE target_name = 'first_fund_purchase' AND target_ts IS NOT NULL
    """,
    months=snapshot_series("2020-12-12", "2021-12-12", "1 MONTH"),
    spine="SELECT account_id, unnest((SELECT list(snapshot_ts) FROM months)) AS snapshot_ts FROM account_features",
    runs=f"""
        SELECT account_id, snapshot_ts,
               coalesce({money_sum(in_trailing_window("process_date", 30))}, 0) AS card_sum_amount_in_last_30d
        FROM spine LEFT JOIN payments USING (account_id) GROUP BY ALL
    """,
    owners=_LATEST_PROFILE_VERSIONS,
)

FEATURE_HISTORY_RETENTION = build_query(
    "FROM judged WHERE kept_for IS NOT NULL",
    versions=_LATEST_PROFILE_VERSIONS,
    valid="""
        SELECT *, coalesce(lead(snapshot_ts) OVER (PARTITION BY customer_id ORDER BY snapshot_ts), 'infinity') AS until
        FROM versions
    """,
    judged="""
        SELECT * EXCLUDE (until), CASE
            WHEN snapshot_ts > TIMESTAMP '2021-09-01' THEN 'recent'
            WHEN until > TIMESTAMP '2021-09-01' THEN 'at_cutoff'
            WHEN EXISTS (
                FROM targets
                WHERE targets.customer_id = valid.customer_id AND target_ts >= snapshot_ts AND target_ts < until
            ) THEN 'target'
        END AS kept_for
        FROM valid
    """,
)
