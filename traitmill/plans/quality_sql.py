"""DuckDB reference queries defining the expected results of the ``quality`` plans."""

from traitmill.plans.common_sql import (
    LABELS_WITH_PROFILES,
    RUN_TIME,
    UNFILLED_SPEND_SUMS,
    customer_spine_at,
    feature_ctes,
    is_valid_email,
    snapshot_series,
    build_query,
    snapshots_on,
)


def _spend_check_sql(days: int, metric: str, pass_condition: str) -> str:
    feature = f"transactions_sum_amount_in_last_{days}d"
    missing_percent = (
        f"100 * (count(customer_id) - count({feature})) / nullif(count(customer_id), 0)"
    )
    return f"""
        SELECT snapshot_ts, '{feature}' AS feature_name, '{metric}' AS metric,
               {f"avg({feature})" if metric == "avg" else missing_percent} AS metric_value,
               count(customer_id) AS rows_checked, metric_value {pass_condition} AS passed
        FROM snapshots LEFT JOIN sums USING (snapshot_ts)
        GROUP BY snapshot_ts
    """


def _spend_check_ctes(snapshots: str) -> dict[str, str]:
    rules = [
        (30, "missing_percent", "< 5"),
        (60, "missing_percent", "< 10"),
        (90, "missing_percent", "< 15"),
        (30, "avg", ">= 5000"),
    ]
    checks = " UNION ALL ".join(_spend_check_sql(*rule) for rule in rules)
    return {
        "snapshots": snapshots,
        "spine": customer_spine_at(snapshots),
        "sums": UNFILLED_SPEND_SUMS,
        "checks": checks,
    }


def _audit_sql(table: str, time_col: str) -> str:
    return f"""
        SELECT '{table}' AS table_name,
               count(*) AS row_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
               count(*) - count(customer_id) AS null_id_rows,
               count(*) - count({time_col}) AS null_time_rows,
               count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) AS unknown_id_rows,
               count(DISTINCT customer_id) AS customers,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(customer_id) AS n FROM {table} GROUP BY customer_id))
                   AS top_customer_rows
        FROM {table}
    """


FEATURE_DRY_RUN = build_query(
    f"""
    SELECT * EXCLUDE (snapshot_ts) FROM checks
    UNION ALL
    SELECT 'customer_email', 'invalid_count', count(*) FILTER (NOT {is_valid_email("customer_email")}) AS invalid,
           count(*), invalid = 0
    FROM customers
    """,
    **_spend_check_ctes(snapshots_on("2021-12-12")),
)

EMAIL_CHECK_QUARANTINE = build_query(f"""
    SELECT *, if(customer_email IS NULL, 'missing', 'invalid') AS reason
    FROM customers WHERE {is_valid_email("customer_email")} IS NOT TRUE
""")

QUALITY_CHECKS_BY_SNAPSHOT = build_query(
    "FROM checks",
    **_spend_check_ctes(snapshot_series("2020-07-12", "2021-12-12", "1 MONTH")),
)

SOURCE_AUDIT = build_query(
    " UNION ALL ".join(
        [
            _audit_sql("web_visits", "visit_timestamp"),
            _audit_sql("card_transactions", "process_date"),
            _audit_sql("customer_targets", "target_ts"),
        ]
    )
)

LOOKUP_COVERAGE_REPORT = build_query(
    """
    SELECT target_name, count(*) AS label_count, count(snapshot_ts) AS matched_count,
           count(*) FILTER (target_ts > snapshot_ts + INTERVAL 30 DAY) AS stale_count,
           count(*) FILTER (written_at > target_ts) AS hindsight_count,
           avg(age_days) AS avg_age_days, max(age_days) AS max_age_days
    FROM found GROUP BY ALL
    """,
    found=f"""
        SELECT *, (epoch_us(target_ts) - epoch_us(snapshot_ts)) / 86400e6 AS age_days
        FROM ({LABELS_WITH_PROFILES})
    """,
)

FEATURE_PROFILE = build_query(
    """
    SELECT feature_name, count(*) AS customers, count(*) FILTER (value = 0) AS zero_count,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
           stddev_samp(value) AS stddev_value,
           median(value) FILTER (value != 0) AS nonzero_median
    FROM cells GROUP BY ALL
    """,
    **feature_ctes(),
)

SORTED_NONZERO_FEATURE_VALUES = build_query(
    "SELECT feature_name, list(value ORDER BY value) FILTER (value != 0) AS sorted_values FROM cells GROUP BY ALL",
    **feature_ctes(),
)

FEATURE_DRIFT = build_query(
    """
    SELECT feature_name, any_value(old_mean) AS old_avg, any_value(new_mean) AS new_avg,
           sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
    FROM shares GROUP BY ALL
    """,
    **feature_ctes(customer_spine_at(snapshots_on("2020-12-12", "2021-06-12"))),
    binned=f"""
        SELECT feature_name, value, snapshot_ts = {RUN_TIME} AS is_old, unnest(range(5)) AS bin,
               if(feature_name LIKE 'transactions%',
                  (value > 0)::INT + (value > 5000)::INT + (value > 20000)::INT + (value > 50000)::INT,
                  CASE WHEN value <= 2 THEN value WHEN value <= 5 THEN 3 ELSE 4 END) AS own_bin
        FROM cells
    """,
    shares="""
        SELECT feature_name, bin, avg(value) FILTER (is_old) AS old_mean, avg(value) FILTER (NOT is_old) AS new_mean,
               (count(*) FILTER (is_old AND own_bin = bin) + 1) / (count(*) FILTER (is_old) + 5) AS old_share,
               (count(*) FILTER (NOT is_old AND own_bin = bin) + 1) / (count(*) FILTER (is_old) + 5) AS new_share
        FROM binned GROUP BY ALL
    """,
)

FEATURE_CORRELATIONS = build_query(
    """
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
           CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
                THEN corr(a.place, b.place) END AS rank_correlation
    FROM ranked AS a JOIN ranked AS b ON a.customer_id = b.customer_id AND a.feature_name < b.feature_name
    GROUP BY ALL
    """,
    **feature_ctes(),
    ranked="""
        SELECT customer_id, feature_name, (rank() OVER by_value + count(*) OVER by_value) / 2 AS place
        FROM cells WINDOW by_value AS (PARTITION BY feature_name ORDER BY value)
    """,
)
