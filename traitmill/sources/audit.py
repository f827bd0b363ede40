"""Table profiling and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from traitmill.functions.text import quote_identifier


def describe_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return a single-row summary with the table name, column names, row count and total null count."""
    null_count_sql = " + ".join(
        f"count_if({quote_identifier(column)} IS NULL)" for column in df.columns
    )
    return df.select(
        lit(table_name).alias("table_name"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("row_count"),
        expr(null_count_sql).alias("null_cells"),
    )


def audit_events(
    table_name: str,
    events_df: DataFrame,
    id_column: str,
    time_column: str,
    known_ids_df: DataFrame,
) -> DataFrame:
    """Summarize issues that would distort features in one row: duplicates, null ids and timestamps, unknown ids, skew.

    Events are aggregated per distinct row and then per id, so each id appears only once in the ``known_ids_df`` join.
    """
    row_counts_df = events_df.groupBy(*map(quote_identifier, events_df.columns)).agg(
        count("*").alias("_copies")
    )
    per_id_df = row_counts_df.groupBy(col(id_column).alias("id")).agg(
        expr("sum(_copies) AS total"),
        expr("sum(_copies - 1) AS repeated"),
        expr(
            f"sum(if({quote_identifier(time_column)} IS NULL, _copies, 0)) AS timeless"
        ),
    )
    lookup_df = (
        known_ids_df.select(col(id_column).alias("id"))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    metrics_df = per_id_df.join(lookup_df, "id", "left").selectExpr(
        "sum(total) AS row_count",
        "sum(repeated) AS repeated_rows",
        "sum(total) FILTER (WHERE id IS NULL) AS null_id_rows",
        "sum(timeless) AS null_time_rows",
        "sum(total) FILTER (WHERE id IS NOT NULL AND is_known IS NULL) AS unknown_id_rows",
        "count(id) AS entities",
        "max(total) FILTER (WHERE id IS NOT NULL) AS top_entity_rows",
    )
    return metrics_df.fillna(0).select(lit(table_name).alias("table_name"), "*")
