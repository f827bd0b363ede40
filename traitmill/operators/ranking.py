"""Exact ranks, medians and top-N selection without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, spark_partition_id

from traitmill.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_rows_before(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``rows_before``, the count (or total ``weight``) of preceding rows in the group, and ``group_rows``.

    ``by`` must not be null and ``order`` must be unique within a group. Rows are range-partitioned evenly and each
    partition is numbered in its own task, offset by the total of the preceding partitions. The partitions are
    materialized first, because their bounds are sampled and would differ between evaluations.
    """
    row_weight = col(weight) if weight else lit(1)
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )

    # One row per group and partition, so this window stays small regardless of data volume.
    group_window = Window.partitionBy(*by)
    partition_sizes = partitioned_df.groupBy(*by, _RANGE_COLUMN).agg(
        F.sum(row_weight).alias("_size")
    )
    offsets = partition_sizes.select(
        *by,
        _RANGE_COLUMN,
        (F.sum("_size").over(group_window.orderBy(_RANGE_COLUMN)) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_rows"),
    )

    running_window = (
        Window.partitionBy(*by, _RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = partitioned_df.withColumn(
        "rows_before", F.sum(row_weight).over(running_window) - row_weight
    ).join(offsets, [*by, _RANGE_COLUMN])
    return ranked_df.withColumn(
        "rows_before", col("rows_before") + col("_offset")
    ).drop(_RANGE_COLUMN, "_offset")


def rank_distinct_values(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``tied_rows``, ``rows_before`` and ``group_rows``."""
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("tied_rows"))
    )
    return with_rows_before(value_counts, [value_col], by, weight="tied_rows")


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact median for groups of any size: the middle value, or the mean of the middle two.

    Spark's built-in ``median`` collects a group's distinct values in one task; prefer it for groups known to be small.
    """
    is_middle = "rows_before <= group_rows div 2 AND rows_before + tied_rows > (group_rows - 1) div 2"
    return (
        rank_distinct_values(df, value_col, by)
        .filter(is_middle)
        .groupBy(*by)
        .agg(avg(value_col).alias(output_col))
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``rank_col``."""
    if count <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        # For small limits, Spark keeps only each task's top rows before the shuffle.
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked_df.filter(col(rank_col) <= count)
    top_df = with_rows_before(df, order, by).filter(col("rows_before") < count)
    return top_df.select(
        *df.columns, (col("rows_before") + 1).cast("int").alias(rank_col)
    )
