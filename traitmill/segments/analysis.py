"""Pre-campaign segment analysis: overlap, conversion lift, threshold sweeps and value tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
)

from traitmill.functions.money import CENTS, to_cents
from traitmill.functions.text import quote_identifier, sql_string_literal
from traitmill.operators.ranking import rank_distinct_values
from traitmill.operators.reshape import union_by_name
from traitmill.operators.skew import join_salted
from traitmill.sources.scratch import materialize
from traitmill.sources.small_tables import literal_frame


def compute_segment_overlap(
    members_df: DataFrame, id_column: str, segments: Sequence[str]
) -> DataFrame:
    """Compute sizes, intersection size and Jaccard index for all pairs of non-empty segments, including disjoint ones.

    Avoids a self-join on members: entities are counted per combination of segments, and those counts are then summed
    per segment, with one conditional aggregate for each other segment.
    """
    profiles_df = members_df.groupBy(id_column).agg(
        sort_array(collect_set("segment")).alias("profile")
    )
    profile_counts_df = (
        profiles_df.groupBy("profile")
        .count()
        .withColumn("segment_a", explode("profile"))
    )
    overlap_sql = ", ".join(
        f"{sql_string_literal(s)}, sum(if(array_contains(profile, {sql_string_literal(s)}), count, 0))"
        for s in segments
    )
    per_segment_df = profile_counts_df.groupBy("segment_a").agg(
        F.sum("count").alias("size_a"),
        expr(f"CAST(map({overlap_sql}) AS map<string, bigint>) AS shared"),
    )
    per_segment_df = materialize(per_segment_df)
    pairs_df = per_segment_df.selectExpr(
        "segment_a", "size_a", "explode(shared) AS (segment_b, in_both)"
    )
    sizes_df = per_segment_df.selectExpr("segment_a AS segment_b", "size_a AS size_b")
    return (
        pairs_df.filter("segment_a < segment_b")
        .join(sizes_df, "segment_b")
        .selectExpr(
            "segment_a",
            "segment_b",
            "size_a",
            "size_b",
            "in_both",
            "in_both / (size_a + size_b - in_both) AS jaccard",
        )
    )


def compute_conversion_lift(
    population_df: DataFrame,
    id_column: str,
    targets_df: DataFrame,
    start: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Compute the conversion lift of members over non-members per segment and target in ``[start, start + horizon)``.

    ``population_df`` has one row per entity: its id and one boolean column per segment. ``targets_df`` has the id,
    ``target_name`` and ``target_ts``. ``lift`` is null if the segment is empty or no non-member converted.
    """
    segment_columns = [
        quote_identifier(name) for name in population_df.columns if name != id_column
    ]
    population_df = materialize(population_df)
    targets_df = targets_df.filter(col("target_name").isNotNull())
    in_window_df = targets_df.filter(
        (col("target_ts") >= start) & (col("target_ts") < start + horizon)
    )
    converters_df = (
        in_window_df.select(id_column, "target_name")
        .distinct()
        .join(population_df, id_column)
    )

    def count_by_membership(
        df: DataFrame, keys: list[str], member_alias: str, other_alias: str
    ) -> DataFrame:
        grouped = df.unpivot(keys, segment_columns, "segment", "is_member").groupBy(
            "segment", *keys
        )
        return grouped.agg(
            count_if("is_member").alias(member_alias),
            count_if(~col("is_member")).alias(other_alias),
        )

    segment_expr = explode(
        lit([name for name in population_df.columns if name != id_column])
    ).alias("segment")
    grid_df = (
        targets_df.select("target_name").distinct().select(segment_expr, "target_name")
    )
    sizes_df = count_by_membership(population_df, [], "members", "non_members")
    conversions_df = count_by_membership(
        converters_df, ["target_name"], "member_converters", "other_converters"
    )
    counts_df = grid_df.join(sizes_df, "segment", "left").join(
        conversions_df, grid_df.columns, "left"
    )
    return counts_df.fillna(0).selectExpr(
        "segment",
        "target_name",
        "members",
        "member_converters",
        "non_members",
        "other_converters",
        "try_divide(try_divide(member_converters, members), try_divide(other_converters, non_members)) AS lift",
    )


def sweep_thresholds(
    owners_df: DataFrame,
    items_df: DataFrame,
    owner_key: str,
    activity: tuple[str, Sequence[int]],
    amount: tuple[str, Sequence[int]],
) -> DataFrame:
    """Compute the size of a two-entity segment for every combination of two thresholds, in a single pass.

    An item qualifies if its amount and its owner's activity both meet their thresholds. ``activity`` and ``amount``
    are ``(column, thresholds)`` pairs. Items are pre-aggregated per owner to avoid join skew. The result has
    ``min_activity``, ``min_amount``, the counts of qualifying ``items`` and their ``owners``, and ``amount_total``.
    """
    (activity_column, activity_thresholds), (amount_column, amount_thresholds) = (
        activity,
        amount,
    )
    exploded_df = items_df.withColumn(
        "min_amount", explode(lit(list(amount_thresholds)))
    )
    per_owner_df = (
        exploded_df.filter(col(amount_column) >= col("min_amount"))
        .groupBy(owner_key, "min_amount")
        .agg(
            count("*").alias("items"),
            F.sum(to_cents(col(amount_column))).alias("cents"),
        )
    )
    active_df = per_owner_df.join(
        owners_df.filter(col(activity_column) >= min(activity_thresholds)), owner_key
    )
    qualifying_df = active_df.withColumn(
        "min_activity", explode(lit(list(activity_thresholds)))
    ).filter(col(activity_column) >= col("min_activity"))
    totals_df = qualifying_df.groupBy("min_activity", "min_amount").agg(
        F.sum("items").alias("items"),
        count("*").alias("owners"),
        (F.sum("cents") / CENTS).alias("amount_total"),
    )
    grid_df = literal_frame(
        items_df.sparkSession,
        product(activity_thresholds, amount_thresholds),
        "min_activity int, min_amount int",
    )
    return grid_df.join(totals_df, grid_df.columns, "left").fillna(0)


def assign_positive_value_tiers(
    df: DataFrame, value_column: str, tiers: int
) -> DataFrame:
    """Assign an exact rank and quantile tier to each row with a positive ``value_column``.

    ``rows_below`` counts the rows with a strictly lower positive value and ``tier`` ranges from 1 to ``tiers``, so
    ties always share a tier. Both are null for rows with a null or non-positive value, which bypass the join.
    """
    df = materialize(df)
    is_positive = coalesce(col(value_column) > 0, lit(False))
    ranks_df = rank_distinct_values(df.filter(is_positive), value_column).selectExpr(
        value_column,
        "rows_before AS rows_below",
        f"int(1 + {tiers} * rows_before div group_rows) AS tier",
    )
    return union_by_name(
        [
            df.filter(~is_positive),
            join_salted(df.filter(is_positive), ranks_df, [value_column], df.columns),
        ]
    )
