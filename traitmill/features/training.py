"""Labelled training sets with point-in-time correct features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from traitmill.functions.instants import EPOCH, Instant, time_span
from traitmill.operators.asof import AsOfTable, asof_join
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.workspace import Workspace

LABEL_TIME = "target_ts"


@dataclass(frozen=True)
class FeatureLookup:
    """Features to look up from one feature table. Selects all features if none are specified.

    The table may belong to a different ``entity`` than the labels. ``key`` and ``time`` are the labels' join key and
    timestamp columns; ``key`` defaults to the entity's id column. ``found_at`` names an output column for the
    timestamp of the matched row.
    """

    table: str
    features: Sequence[str] = ()
    entity: str | None = None
    key: str | None = None
    time: str = LABEL_TIME
    found_at: str | None = None

    @classmethod
    def parse(cls, spec: str) -> FeatureLookup:
        """Parse ``"table"`` or ``"table:feature,feature"``."""
        table, _, features = spec.partition(":")
        return cls(table, features.split(",") if features else ())


def load_training_set(
    workspace: Workspace,
    target: str,
    lookups: Sequence[FeatureLookup],
    *,
    labels: DataFrame | None = None,
    timestamp: Instant | None = None,
    timeshift: int | str = 0,
    entity: str | None = None,
) -> DataFrame:
    """Return one row per label with its original columns, the looked-up features, and ``target`` as ``target_name``.

    ``labels`` defaults to the entity's stored events for the target, as id and ``target_ts``. Each table is as-of
    joined to get the latest row for the key at or before the label timestamp. Its features are null if none matches.
    """
    if labels is None:
        spine = workspace.project.entity(entity).spine(
            workspace.read, target, timestamp, timeshift
        )
        labels = spine.rows.withColumnRenamed(SNAPSHOT_COLUMN, LABEL_TIME)
    max_times = {
        column: (time_span(labels, column) or [EPOCH])[-1]
        for column in {lookup.time for lookup in lookups}
    }

    tables_by_join_columns = defaultdict(list)
    for lookup in lookups:
        store = workspace.store(lookup.entity or entity)
        table, join_key = store.table(lookup.table), lookup.key or store.id_column
        history_df = table.read_until(max_times[lookup.time])
        available = [name for name in history_df.columns if name not in table.keys]
        if unknown := [name for name in lookup.features if name not in available]:
            raise ValueError(
                f"feature table {lookup.table!r} has no feature {', '.join(unknown)}"
            )
        found_at_columns = (
            {lookup.found_at: col(SNAPSHOT_COLUMN)} if lookup.found_at else {}
        )
        features_df = history_df.withColumns(
            {join_key: col(store.id_column), **found_at_columns}
        )
        tables_by_join_columns[join_key, lookup.time].append(
            AsOfTable(
                features_df,
                SNAPSHOT_COLUMN,
                [*found_at_columns, *(lookup.features or available)],
            )
        )

    for (join_key, time_column), asof_tables in tables_by_join_columns.items():
        labels = asof_join(
            labels, join_key, time_column, *asof_tables, until=max_times[time_column]
        )
    return labels.withColumn("target_name", lit(target))
