"""DuckDB reference queries defining the expected results of the ``streams`` plans."""

from traitmill.plans.common_sql import (
    PLACEHOLDER_SCORE,
    PRODUCTS,
    RUN_TIME,
    customer_spine_at,
    interest_segment_members,
    build_query,
    snapshots_on,
    visit_counts,
)

_IS_VALID_VISIT = "customer_id IS NOT NULL AND visit_timestamp IS NOT NULL"
_FEED_WITH_DAILY_WINDOW = (
    "SELECT *, date_trunc('day', visit_timestamp)::TIMESTAMP AS window_start FROM feed"
)
_PRIOR_MAX_EVENT_TIME = "max(visit_timestamp) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _first_arrival_ctes(batch_filter: str = "true") -> dict[str, str]:
    return {
        "screened": f"""
            SELECT *, {_PRIOR_MAX_EVENT_TIME} - INTERVAL 24 HOUR AS cutoff_ts
            FROM ({_FEED_WITH_DAILY_WINDOW}) WHERE {batch_filter}
        """,
        "kept": f"""
            FROM screened WHERE {_IS_VALID_VISIT} AND (cutoff_ts IS NULL OR visit_timestamp > cutoff_ts)
            QUALIFY row_number() OVER (PARTITION BY customer_id, window_start ORDER BY batch_no, arrival_id) = 1
        """,
    }


_ALERT_CTES = _first_arrival_ctes() | {"alerts": f"""
        SELECT *, {PLACEHOLDER_SCORE} AS score FROM kept JOIN customers USING (customer_id)
        WHERE contains(url, 'hypoteky') AND score >= 0.8
    """}

MORTGAGE_ALERT_STREAM = build_query(
    """
    SELECT customer_id, window_start, visit_timestamp, url, customer_email, hypoteky_web_visits_count_in_last_30d, score
    FROM alerts JOIN counts USING (customer_id)
    """,
    **_ALERT_CTES,
    spine=customer_spine_at(),
    counts=visit_counts(["hypoteky"], [30]),
)

MORTGAGE_ALERT_RESTART = build_query(
    f"""
    SELECT customer_id, window_start, arrival_id, snapshot_ts, hypoteky_web_visits_count_in_last_30d, score
    FROM alerts JOIN counts USING (customer_id)
    WHERE (batch_no <= 6) = (snapshot_ts = {RUN_TIME})
    """,
    **_ALERT_CTES,
    spine=customer_spine_at(snapshots_on("2020-12-12", "2020-12-16")),
    counts=visit_counts(["hypoteky"], [30]),
)

MORTGAGE_ALERT_ANY_VISIT = build_query(
    f"""
    SELECT DISTINCT customer_id, window_start, customer_email, hypoteky_web_visits_count_in_last_30d,
           {PLACEHOLDER_SCORE} AS score
    FROM on_page JOIN customers USING (customer_id) JOIN counts USING (customer_id)
    WHERE score >= 0.8 AND (visit_timestamp <= date_trunc('millisecond', newest_before) - INTERVAL 24 HOUR) IS NOT TRUE
    """,
    on_page=f"""
        SELECT *, {_PRIOR_MAX_EVENT_TIME} AS newest_before
        FROM ({_FEED_WITH_DAILY_WINDOW}) WHERE {_IS_VALID_VISIT} AND contains(url, 'hypoteky') AND epoch_us(visit_timestamp) > 0
    """,
    spine=customer_spine_at(),
    counts=visit_counts(["hypoteky"], [30]),
)

MORTGAGE_ALERT_BACKTEST = build_query(
    """
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS customer_days,
           count(*) FILTER (score >= 0.8 AND contains(first_url, 'hypoteky')) AS alerts_first_visit,
           count(*) FILTER (score >= 0.8 AND any_mortgage_page) AS alerts_any_visit
    FROM days GROUP BY ALL
    """,
    days=f"""
        SELECT customer_id, visit_timestamp::DATE AS day, {PLACEHOLDER_SCORE} AS score,
               first(url ORDER BY visit_timestamp, url NULLS LAST) AS first_url,
               bool_or(contains(url, 'hypoteky')) AS any_mortgage_page
        FROM visits SEMI JOIN customers USING (customer_id)
        WHERE {_IS_VALID_VISIT}
        GROUP BY ALL
    """,
)

VISIT_TABLE_APPEND = build_query("""
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
                   WHEN visit_timestamp IS NULL THEN 'no_time'
                   ELSE 'stored' END AS outcome
    FROM feed
""")

STREAM_FIRST_VISIT_PER_DAY = build_query(f"""
    SELECT customer_id, window_start, window_start + INTERVAL 1 DAY AS window_end, arrival_id, visit_timestamp, url
    FROM ({_FEED_WITH_DAILY_WINDOW}) WHERE {_IS_VALID_VISIT}
    QUALIFY row_number() OVER (PARTITION BY customer_id, window_start ORDER BY visit_timestamp, arrival_id) = 1
""")

STREAM_LATE_ROW_REPORT = build_query(
    """
    SELECT batch_no, cutoff_ts, count(*) AS input_rows,
           count(*) FILTER (fate = 'unusable') AS unusable_rows, count(*) FILTER (fate = 'late') AS late_rows,
           count(*) FILTER (fate = 'repeat') AS repeat_rows, count(*) FILTER (fate = 'kept') AS kept_rows
    FROM classified GROUP BY ALL
    """,
    **_first_arrival_ctes(),
    classified=f"""
        SELECT *, CASE WHEN NOT ({_IS_VALID_VISIT}) THEN 'unusable'
                       WHEN visit_timestamp <= cutoff_ts THEN 'late'
                       WHEN arrival_id IN (SELECT arrival_id FROM kept) THEN 'kept'
                       ELSE 'repeat' END AS fate
        FROM screened
    """,
)

STREAM_START_FROM_NEWEST = build_query(
    "SELECT customer_id, window_start, arrival_id, visit_timestamp, url, batch_no FROM kept",
    **_first_arrival_ctes("batch_no > 3"),
)

STREAM_CLOSED_DAYS = build_query(
    """
    SELECT customer_id, window_start, count(*) AS visits,
           first(arrival_id ORDER BY batch_no, arrival_id) AS first_arrival_id,
           first(url ORDER BY batch_no, arrival_id) AS first_url
    FROM usable
    WHERE closes_at <= (SELECT max(visit_timestamp) FROM usable) AND (closes_at <= newest_before) IS NOT TRUE
    GROUP BY ALL
    """,
    usable=f"""
        SELECT *, window_start + INTERVAL 48 HOUR AS closes_at, {_PRIOR_MAX_EVENT_TIME} AS newest_before
        FROM ({_FEED_WITH_DAILY_WINDOW}) WHERE {_IS_VALID_VISIT} AND epoch_us(visit_timestamp) >= 0
    """,
)

STREAM_DAILY_PRODUCT_COUNTS = build_query("""
    SELECT visit_timestamp::DATE AS visit_date, product, product_group, count(*) AS visits,
           count(*) - count(customer_id) AS anonymous_visits, count(DISTINCT customer_id) AS visitors
    FROM feed JOIN bank_products ON contains(lower(url), product)
    WHERE visit_timestamp IS NOT NULL
    GROUP BY ALL
""")

STREAM_FEATURE_UPSERT = build_query(
    visit_counts(visits="history_and_feed"),
    spine=customer_spine_at(snapshots_on("2020-12-18")),
    history_and_feed=f"FROM (FROM visits WHERE visit_timestamp < {RUN_TIME} UNION ALL BY NAME FROM feed)",
)

STREAM_SEGMENT_ENTRIES = build_query(
    f"""
    SELECT segment, customer_id, arrival_id, visit_timestamp, customer_email
    FROM feed
    JOIN customers USING (customer_id)
    JOIN (SELECT unnest({list(PRODUCTS)}) AS segment) ON contains(lower(url), segment)
    ANTI JOIN interest USING (segment, customer_id)
    WHERE visit_timestamp >= {RUN_TIME}
    QUALIFY row_number() OVER (PARTITION BY segment, customer_id ORDER BY batch_no, arrival_id) = 1
    """,
    interest=interest_segment_members(),
)

STREAM_POINT_IN_TIME_ENRICHMENT = build_query("""
    SELECT arrival_id, feed.customer_id, visit_timestamp, snapshot_ts, balance_czk, risk_band
    FROM feed
    LEFT JOIN profiles
        ON profiles.customer_id = feed.customer_id AND snapshot_ts <= visit_timestamp AND written_at <= visit_timestamp
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY snapshot_ts DESC, written_at DESC) = 1
""")

KNOWN_VISITOR_DAYS = build_query(f"""
    SELECT DISTINCT customer_id, visit_timestamp::DATE AS visit_date
    FROM feed SEMI JOIN customers USING (customer_id)
    WHERE {_IS_VALID_VISIT}
""")
