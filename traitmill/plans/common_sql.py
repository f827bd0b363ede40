"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The queries favour clarity over performance: they are stateless and use plain range joins and full-table windows.
"""

from __future__ import annotations

from collections.abc import Sequence

RUN_TIME = "TIMESTAMP '2020-12-12'"
PRODUCTS = ("investice", "pujcky", "hypoteky")
INCOME_FEATURE = "incoming_transactions_sum_amount_in_last_90d"
VISIT_FEATURES = [
    f"{product}_web_visits_count_in_last_{days}d"
    for product in PRODUCTS
    for days in (14, 30, 90)
]
SPEND_FEATURES = [f"transactions_sum_amount_in_last_{days}d" for days in (30, 60, 90)]
PLACEHOLDER_SCORE = (
    "('0x' || left(md5(customer_id || ':10'), 8))::BIGINT / 4294967296.0"
)


def _select_in_utc(table: str, *columns: str) -> str:
    utc_columns = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({utc_columns}) FROM {table}"


_INPUT_CTES = {
    "customers": "SELECT DISTINCT customer_id, customer_email FROM bank_customers",
    "visits": _select_in_utc("web_visits", "visit_timestamp"),
    "feed": _select_in_utc("web_visits_stream", "visit_timestamp"),
    "payments": _select_in_utc("card_transactions", "process_date", "loaded_at"),
    "targets": _select_in_utc("customer_targets", "target_ts"),
    "profiles": _select_in_utc("profile_features", "snapshot_ts", "written_at"),
}

TARGET_TIMES = """
    SELECT DISTINCT customer_id, target_ts AS snapshot_ts FROM targets
    WHERE customer_id IS NOT NULL AND target_ts IS NOT NULL
"""


def build_query(final_select: str, **ctes: str) -> str:
    """Build a query from the UTC-normalised input CTEs, the given ``ctes`` in order, and ``final_select``."""
    cte_sql = ",\n".join(
        f"{name} AS ({query})" for name, query in (_INPUT_CTES | ctes).items()
    )
    return f"WITH RECURSIVE {cte_sql}\n{final_select}"


def is_valid_email(value: str) -> str:
    """Return a predicate checking that the entire value is a valid email address."""
    return f"regexp_full_match({value}, '[a-zA-Z0-9.]+@[a-zA-Z0-9.-]+')"


def in_trailing_window(
    event_time: str, days: int | str, snapshot: str = "snapshot_ts"
) -> str:
    """Return a predicate checking that ``event_time`` is within ``days`` before the snapshot (bounds exclusive)."""
    return (
        f"({event_time} > {snapshot} - to_days({days}) AND {event_time} < {snapshot})"
    )


def snapshots_on(*dates: str) -> str:
    """Return a query with one ``snapshot_ts`` row per date, at midnight."""
    return f"SELECT unnest({list(dates)}::TIMESTAMP[]) AS snapshot_ts"


def snapshot_series(start: str, end: str, step: str) -> str:
    """Return a query with one ``snapshot_ts`` row per ``step`` from ``start`` to ``end``, inclusive."""
    return f"SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL {step})) AS snapshot_ts"


def customer_spine_at(snapshots: str = snapshots_on("2020-12-12")) -> str:
    """Return a spine query that cross joins customers with the given snapshots."""
    return f"SELECT customer_id, unnest((SELECT list(snapshot_ts) FROM ({snapshots}))) AS snapshot_ts FROM customers"


def visit_counts(
    products: Sequence[str] = PRODUCTS,
    windows: Sequence[int] = (14, 30, 90),
    spine: str = "spine",
    visits: str = "visits",
) -> str:
    """Return a query for the zero-filled visit counts of each spine row."""
    counts = ", ".join(
        f"count(*) FILTER (contains(lower(url), '{product}') AND {in_trailing_window('visit_timestamp', days)}) "
        f"AS {product}_web_visits_count_in_last_{days}d"
        for product in products
        for days in windows
    )
    return f"SELECT customer_id, snapshot_ts, {counts} FROM {spine} LEFT JOIN {visits} USING (customer_id) GROUP BY ALL"


def money_sum(condition: str, amount: str = "amount_czk") -> str:
    """Return an expression that sums matching amounts using exact decimal arithmetic; null if none match."""
    return f"(sum({amount}::DECIMAL(24, 6)) FILTER ({condition}))::DOUBLE"


def spend_sums(payment_filter: str = "true") -> str:
    """Return a query for the zero-filled sums of payments matching ``payment_filter``, per ``spine`` row."""
    sums = ", ".join(
        f"coalesce({money_sum(in_trailing_window('process_date', days) + ' AND ' + payment_filter)}, 0) AS {name}"
        for name, days in zip(SPEND_FEATURES, (30, 60, 90), strict=True)
    )
    return f"SELECT customer_id, snapshot_ts, {sums} FROM spine LEFT JOIN payments USING (customer_id) GROUP BY ALL"


UNFILLED_SPEND_SUMS = f"""
    SELECT customer_id, snapshot_ts,
           {money_sum(in_trailing_window("process_date", 30))} AS transactions_sum_amount_in_last_30d,
           {money_sum(in_trailing_window("process_date", 60))} AS transactions_sum_amount_in_last_60d,
           {money_sum(in_trailing_window("process_date", 90))} AS transactions_sum_amount_in_last_90d
    FROM spine JOIN payments USING (customer_id)
    WHERE process_date <= snapshot_ts
    GROUP BY ALL
"""


def feature_ctes(spine: str = customer_spine_at()) -> dict[str, str]:
    """Return CTEs for the twelve zero-filled features: ``features`` (wide format) and ``cells`` (long, rounded)."""
    unpivoted = " UNION ALL ".join(
        f"SELECT customer_id, snapshot_ts, '{name}' AS feature_name, round({name}::DOUBLE, 2) AS value FROM features"
        for name in VISIT_FEATURES + SPEND_FEATURES
    )
    features = f"SELECT * FROM ({visit_counts()}) JOIN ({spend_sums()}) USING (customer_id, snapshot_ts)"
    return {"spine": spine, "features": features, "cells": unpivoted}


def interest_segment_members(snapshots: str = snapshots_on("2020-12-12")) -> str:
    """Return a query for interest segment members per snapshot, with their 30-day count of qualifying ``visits``."""
    return f"""
        SELECT snapshot_ts, segment, customer_id, count(*) AS visits
        FROM visits
        JOIN customers USING (customer_id)
        JOIN (SELECT unnest({list(PRODUCTS)}) AS segment) ON contains(lower(url), segment)
        JOIN ({snapshots}) ON {in_trailing_window("visit_timestamp", 30)}
        GROUP BY ALL
    """


RULE_MEMBERS = """
    SELECT segment, customer_id
    FROM segment_rules AS held JOIN cells USING (feature_name)
    WHERE coalesce(value >= min_value, true) AND coalesce(value < max_value, true)
    GROUP BY segment, customer_id
    HAVING count(*) = (SELECT count(*) FROM segment_rules WHERE segment = held.segment)
"""

LABELS_WITH_PROFILES = """
    SELECT label.*, profiles.* EXCLUDE (customer_id)
    FROM (SELECT DISTINCT * FROM targets WHERE COLUMNS(*) IS NOT NULL) AS label
    LEFT JOIN profiles ON profiles.customer_id = label.customer_id AND snapshot_ts <= target_ts
    QUALIFY row_number() OVER (
        PARTITION BY label.customer_id, target_name, target_ts ORDER BY snapshot_ts DESC, written_at DESC
    ) = 1
"""
