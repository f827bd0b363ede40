"""Web browsing features that supplement the nightly visit counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from traitmill.bank.definitions import MORTGAGES, visit_counts, visit_feature
from traitmill.features.definition import FeatureContext, FeatureDefinition
from traitmill.functions.instants import DAY, floor_div, to_micros
from traitmill.functions.text import (
    lower_contains,
    quote_identifier,
    sql_string_literal,
)
from traitmill.functions.windows import TrailingWindow, WindowLike
from traitmill.operators.reshape import explode_mentions, union_by_name
from traitmill.operators.sessions import sessionize
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine
from traitmill.operators.timeline import TIME_COLUMN, aggregate_events_asof
from traitmill.operators.trailing import (
    events_in_window,
    one_row_per_window,
    trailing_aggregates,
)
from traitmill.sources.scratch import Scratch

SESSION_GAP = timedelta(minutes=30)


def product_groups(products: DataFrame) -> dict[str, str | None]:
    """Map each product's URL keyword to its product group, sorted by keyword in code point order."""
    rows = products.select("product", "product_group").collect()
    return {
        row.product: row.product_group
        for row in sorted(rows, key=lambda row: row.product)
    }


def product_columns(products: DataFrame) -> list[str]:
    """Return the products that get feature columns, deduplicated case-insensitively.

    Column names are case-insensitive. The lowercase variant is kept because it is the only one that can match a URL.
    """
    return list(
        {product.lower(): product for product in product_groups(products)}.values()
    )


def catalogue_visit_counts(
    products: Sequence[str], windows: Sequence[WindowLike]
) -> FeatureDefinition:
    """Build a definition equivalent to ``visit_counts``, optimized for a large product catalogue.

    A visit matches only one or two products. For a single snapshot, visits are therefore aggregated in long format by
    customer and product, then pivoted to wide format once per customer.
    """
    base_definition = visit_counts(products, windows)
    labels = [TrailingWindow.of(window).label for window in windows]

    def count_visits(window: TrailingWindow, in_window: Column) -> list[Column]:
        return [count_if(in_window).alias(f"in_{window.label}")]

    def compute(context: FeatureContext) -> DataFrame:
        if context.keep_gaps or len(context.spine.shared_snapshots) != 1:
            return base_definition.evaluate(context)
        (snapshot,) = context.spine.shared_snapshots
        visits = explode_mentions(
            context.read("web_visits"), "url", products, "product"
        )
        counts = trailing_aggregates(
            visits,
            ["customer_id", "product"],
            "visit_timestamp",
            snapshot,
            windows,
            count_visits,
        )
        entry = struct("product", struct(*[f"in_{label}" for label in labels]))
        per_customer = counts.groupBy("customer_id").agg(
            map_from_entries(collect_list(entry)).alias("visits")
        )
        feature_exprs = [
            f"visits[{sql_string_literal(product)}].in_{label} AS {quote_identifier(visit_feature(product, label))}"
            for product in products
            for label in labels
        ]
        return per_customer.withColumn(SNAPSHOT_COLUMN, lit(snapshot)).selectExpr(
            *context.spine.keys, *feature_exprs
        )

    return replace(
        base_definition,
        name="catalogue_visit_counts",
        table="catalogue_features",
        compute=compute,
    )


def nonzero_visit_counts(
    features: DataFrame, products: Sequence[str], window_days: Sequence[int]
) -> DataFrame:
    """Unpivot wide visit counts into rows of ``product``, ``window_days`` and ``visits``, dropping zeros.

    Most customers visit few products, so only products with a visit in the longest window are exploded.
    """

    def build_counts_expr(product: str) -> str:
        columns = {
            days: quote_identifier(visit_feature(product, f"{days}d"))
            for days in window_days
        }
        map_args = ", ".join(f"{days}, {column}" for days, column in columns.items())
        return f"if({columns[max(window_days)]} != 0, struct({sql_string_literal(product)}, map({map_args})), NULL)"

    entries = expr(f"array({', '.join(map(build_counts_expr, products))})")
    typed_entries = entries.cast(
        "array<struct<product: string, counts: map<int, bigint>>>"
    )
    visited = features.select(
        "customer_id", array_compact(typed_entries).alias("visited")
    )
    per_product = visited.select("customer_id", inline("visited"))
    per_window = per_product.select(
        "customer_id", "product", explode("counts").alias("window_days", "visits")
    )
    return per_window.filter("visits != 0")


def compute_session_features(
    spine: Spine, visits: DataFrame, window: WindowLike
) -> DataFrame:
    """Compute the session count, mortgage session count, maximum visits per session and total duration.

    Spine rows with no visits in the window are omitted.
    """
    page_views = visits.select(
        "customer_id",
        "visit_timestamp",
        lower_contains("url", MORTGAGES).alias("on_mortgages"),
    )
    recent_views = events_in_window(spine, page_views, "visit_timestamp", window)
    count_conditions = {"visits": lit(True), "mortgage_visits": col("on_mortgages")}
    sessions = sessionize(
        recent_views, spine.keys, "visit_timestamp", SESSION_GAP, count_conditions
    )
    return sessions.groupBy(spine.keys).agg(
        count("*").alias("sessions"),
        count_if(col("mortgage_visits") > 0).alias("mortgage_sessions"),
        F.max("visits").alias("max_session_visits"),
        (F.sum(col("last") - col("first")) / 1e6).alias("total_seconds"),
    )


def estimate_distinct_urls(
    customers: DataFrame,
    visits: DataFrame,
    snapshot: datetime,
    window_days: Sequence[int],
) -> DataFrame:
    """Count ``visits`` with a non-null URL and estimate ``distinct_urls`` per customer and window.

    URLs are hashed to 64 bits before the shuffle. This is cheaper than a sketch for a typical customer, distributes
    skewed customers across all tasks, and is exact except for hash collisions.
    """
    url_hash = xxhash64(lower("url")).alias("page")
    page_views = visits.dropna(subset=["customer_id", "url"]).select(
        "customer_id", "visit_timestamp", url_hash
    )

    def count_visits(window: TrailingWindow, in_window: Column) -> list[Column]:
        return [count_if(in_window).alias(f"visits_{window.label}")]

    per_page = trailing_aggregates(
        page_views,
        ["customer_id", "page"],
        "visit_timestamp",
        snapshot,
        window_days,
        count_visits,
    )
    per_customer = per_page.groupBy("customer_id").agg(
        *[expr(f"sum(visits_{days}d) AS visits_{days}d") for days in window_days],
        *[
            expr(f"count_if(visits_{days}d > 0) AS distinct_urls_{days}d")
            for days in window_days
        ],
    )
    all_customers = customers.join(per_customer, "customer_id", "left")
    return one_row_per_window(
        all_customers, ["customer_id"], window_days, ["visits", "distinct_urls"]
    ).fillna(0)


def recency(
    spine: Spine, visits: DataFrame, payments: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Find the latest visit, mortgage page visit and payment strictly before each spine row, with no lookback limit."""

    def to_effective_time(time_column: str) -> Column:
        return (unix_micros(time_column) + 1).alias(TIME_COLUMN)

    visit_events = spine.in_reach(visits, "visit_timestamp").select(
        "customer_id",
        to_effective_time("visit_timestamp"),
        expr("struct(visit_timestamp AS last_visit_ts, url AS last_url) AS visit"),
        when(lower_contains("url", MORTGAGES), col("visit_timestamp")).alias(
            "last_mortgage_visit_ts"
        ),
    )
    payment_events = spine.in_reach(payments, "process_date").select(
        "customer_id", to_effective_time("process_date"), "process_date"
    )
    lookups = spine.rows.withColumn(TIME_COLUMN, unix_micros(SNAPSHOT_COLUMN))
    latest = aggregate_events_asof(
        lookups,
        union_by_name([visit_events, payment_events]),
        "customer_id",
        F.max,
        scratch=scratch,
    )
    days_since_payment = floor_div(
        col(TIME_COLUMN) - unix_micros("process_date"), to_micros(DAY)
    )
    return latest.select(
        *spine.keys,
        "visit.*",
        "last_mortgage_visit_ts",
        days_since_payment.alias("days_since_payment"),
    )
