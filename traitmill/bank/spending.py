"""Card spending features that supplement the nightly sums. Snapshots with no payments are omitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    stddev_samp,
    try_divide,
    unix_micros,
)

from traitmill.functions.instants import DAY, to_micros
from traitmill.functions.money import CENTS, sum_money, to_cents
from traitmill.functions.windows import WindowLike
from traitmill.operators.ranking import exact_median
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine
from traitmill.operators.trailing import events_in_window


def spend_statistics(
    spine: Spine, payments: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Compute payment statistics per spine row and window.

    Includes count, mean, maximum, exact median, standard deviation, distinct categories, reward points and online
    share. No single task has to hold all of a customer's payments: ranking is distributed, and the other statistics
    use partial aggregation.
    """
    age_micros = unix_micros(SNAPSHOT_COLUMN) - unix_micros("process_date")
    amount = col("amount_czk")
    windowed = (
        events_in_window(spine, payments, "process_date", max(window_days))
        .withColumn("window_days", explode(lit(list(window_days))))
        .filter(age_micros < col("window_days") * to_micros(DAY))
    )
    keys = [*spine.keys, "window_days"]
    statistics = windowed.groupBy(keys).agg(
        count("*").alias("payments"),
        try_divide(sum_money(amount), count(amount)).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
        stddev_samp(amount).alias("stddev_amount"),
        count_distinct("merchant_category").alias("categories"),
        F.sum("reward_points").alias("points"),
        avg(col("is_online").cast("int")).alias("online_share"),
    )
    amount_columns = ["avg_amount", "max_amount", "median_amount", "stddev_amount"]
    with_median = statistics.join(
        exact_median(windowed, "amount_czk", keys, "median_amount"), keys, "left"
    )
    return with_median.select(
        *keys, "payments", *amount_columns, "categories", "points", "online_share"
    )


def top_category(spine: Spine, payments: DataFrame, window: WindowLike) -> DataFrame:
    """Return each spine row's top merchant category by spend, with its amount and share, excluding refunds.

    Categories are lowercased and trimmed. Ties are broken by category name in ascending code point order.
    """
    purchases = events_in_window(
        spine, payments.filter("amount_czk > 0"), "process_date", window
    )
    category = expr(
        "coalesce(nullif(lower(trim(merchant_category)), ''), 'unknown') AS category"
    )
    per_category = purchases.groupBy(*spine.keys, category).agg(
        F.sum(to_cents(col("amount_czk"))).alias("cents")
    )
    per_snapshot = per_category.groupBy(spine.keys).agg(
        expr("min(struct(-round(cents) AS place, category, cents)) AS top"),
        F.sum("cents").alias("all_cents"),
    )
    return per_snapshot.select(
        *spine.keys,
        col("top.category").alias("top_category"),
        (col("top.cents") / CENTS).alias("top_amount"),
        (col("top.cents") / col("all_cents")).alias("top_share"),
    )
