"""Expire feature table snapshots that are no longer needed for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from traitmill.features.tables import FeatureTable
from traitmill.functions.instants import Instant, parse_instant
from traitmill.operators.asof import AsOfTable, asof_join
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine
from traitmill.sources.scratch import Scratch, materialize

RETENTION_REASON_COLUMN = "kept_for"


def expire_history(table: FeatureTable, cutoff: Instant, protected: Spine) -> DataFrame:
    """Delete rows not needed for as-of lookups at a ``protected`` time, or at or after ``cutoff``.

    Returns the retained rows with the first matching reason in ``kept_for``: 'recent' for rows after the cutoff,
    'at_cutoff' for an entity's latest row as of the cutoff, and 'target' for its latest row as of a protected time.
    Every entity keeps at least one row. Retained rows stay readable if the job fails, and the operation is idempotent.
    """
    cutoff = parse_instant(cutoff)
    id_column = protected.id_column
    history_df = table.read_until(cutoff).select(table.keys)
    cutoff_keys_df = (
        history_df.groupBy(id_column)
        .agg(F.max(SNAPSHOT_COLUMN).alias(SNAPSHOT_COLUMN))
        .withColumn(RETENTION_REASON_COLUMN, lit("at_cutoff"))
    )
    lookups_df = protected.rows.filter(col(SNAPSHOT_COLUMN) < cutoff).withColumnRenamed(
        SNAPSHOT_COLUMN, "_asked"
    )
    with Scratch(history_df.sparkSession) as scratch:
        joined_df = asof_join(
            lookups_df,
            id_column,
            "_asked",
            AsOfTable(history_df, SNAPSHOT_COLUMN, [SNAPSHOT_COLUMN]),
            until=cutoff,
            scratch=scratch,
        )
        target_keys_df = joined_df.select(
            *table.keys, lit("target").alias(RETENTION_REASON_COLUMN)
        ).dropna()
        retained_keys_df = materialize(
            cutoff_keys_df.unionByName(target_keys_df)
            .groupBy(table.keys)
            .agg(F.min(RETENTION_REASON_COLUMN).alias(RETENTION_REASON_COLUMN))
        )
    table.retain(retained_keys_df, until=cutoff)
    return (
        table.read()
        .join(retained_keys_df, table.keys, "left")
        .fillna({RETENTION_REASON_COLUMN: "recent"})
    )
