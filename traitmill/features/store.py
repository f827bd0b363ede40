"""Per-entity feature store, consisting of feature tables, a metadata table and a latest table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    max_by,
    struct,
    unix_micros,
)

from traitmill.features.compute import ComputedFeatures
from traitmill.features.definition import Feature
from traitmill.features.metadata import METADATA_SCHEMA, build_metadata_df
from traitmill.features.nightly import DefinitionSnapshot, NightlyRunState
from traitmill.features.tables import FeatureTable, PartitionPeriod
from traitmill.functions.instants import from_micros
from traitmill.functions.text import quote_identifier
from traitmill.operators.reshape import union_by_name
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import Table, Warehouse

_ENTITY = "entity"

logger = logging.getLogger(__name__)


def latest_table_name(entity: str) -> str:
    """Return the table name that segments and streams use to read an entity's latest features."""
    return f"features_{entity}_latest"


class FeatureStore:
    """Manages the tables in a warehouse's ``features_<entity>`` namespace."""

    def __init__(
        self,
        warehouse: Warehouse,
        entity: str,
        id_column: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        self.entity = entity
        self.id_column = id_column
        self.namespace = warehouse.namespace(f"features_{entity}")
        self.latest_table = self.namespace.table(latest_table_name(entity))
        self.metadata_table = self.namespace.table("metadata")
        self._run_notes = self.latest_table.folder / ".nightly_runs"
        self._period = period
        self._spark = warehouse.spark

    def table(self, name: str) -> FeatureTable:
        """Return the named feature table. The table is created on the first merge."""
        if name in (self.latest_table.name, self.metadata_table.name):
            raise ValueError(f"{name!r} is reserved and cannot name a feature table")
        return FeatureTable(self.namespace.table(name), self.id_column, self._period)

    def table_names(self) -> list[str]:
        """Return the names of the existing feature tables."""
        reserved_names = (self.latest_table.name, self.metadata_table.name)
        return [
            table.name
            for table in self.namespace.tables()
            if table.name not in reserved_names
        ]

    def clear(self) -> None:
        """Drop all tables and reset the nightly run state."""
        self._forget_runs()
        for table in self.namespace.tables():
            table.drop()

    def metadata(self) -> DataFrame:
        """Return the metadata table, with one row per registered feature."""
        if not self.metadata_table.exists():
            return literal_frame(self._spark, [], METADATA_SCHEMA)
        return self._swapped_in(self.metadata_table)

    def describe(
        self, features: Sequence[Feature], *, keep_others: bool = True
    ) -> None:
        """Upsert the metadata for ``features``, or overwrite the whole table if ``keep_others`` is false."""
        metadata_df = build_metadata_df(self._spark, features)
        if keep_others and self.metadata_table.exists():
            metadata_df = union_by_name(
                [self.metadata().join(metadata_df, "feature_name", "anti"), metadata_df]
            )
        self.publish_metadata(metadata_df)

    def publish_metadata(self, df: DataFrame) -> None:
        """Overwrite the metadata table with ``df``, which must have one row per feature."""
        self._swap(self.metadata_table, df.coalesce(1))

    def latest(self) -> DataFrame:
        """Return one row per entity, with per-table times in ``<table>_snapshot_ts`` and the max in ``snapshot_ts``."""
        return self._swapped_in(self.latest_table)

    def newest_snapshot(self) -> datetime | None:
        """Return the most recent snapshot time in the latest table, or ``None`` if there are no timestamped rows."""
        snapshot_micros = NightlyRunState.read(self._run_notes).snapshot
        if (
            snapshot_micros is None
            and self.latest_table.exists()
            and SNAPSHOT_COLUMN in (latest_df := self.latest()).columns
        ):
            (snapshot_micros,) = latest_df.select(
                unix_micros(F.max(SNAPSHOT_COLUMN))
            ).first()
        return None if snapshot_micros is None else from_micros(snapshot_micros)

    def publish_latest(self, df: DataFrame) -> None:
        """Overwrite the latest table with ``df`` (one row per entity) until the next nightly run replaces it."""
        self._swap(self.latest_table, df)
        self._forget_runs()

    def rebuild_latest(self, table_names: Sequence[str]) -> None:
        """Rebuild the latest table from each entity's entire most recent row in each of the given tables.

        Use this for tables that are delivered or refreshed on their own schedules. All rows are scanned, so do not
        pass a table containing target run rows that should be excluded.
        """

        def read_as_struct(name: str) -> DataFrame:
            table_df = (
                self.table(name)
                .read()
                .withColumnRenamed(SNAPSHOT_COLUMN, _time_column(name))
            )
            row_struct = struct(
                *[
                    quote_identifier(column)
                    for column in table_df.columns
                    if column != self.id_column
                ]
            )
            return table_df.select(self.id_column, row_struct.alias(f"{name}_row"))

        time_fields = {
            f"{name}_row": f"{name}_row.{_time_column(name)}" for name in table_names
        }
        latest_exprs = [
            max_by(column, time_field).alias(column)
            for column, time_field in time_fields.items()
        ]
        latest_df = (
            union_by_name(map(read_as_struct, table_names))
            .groupBy(self.id_column)
            .agg(*latest_exprs)
        )
        max_snapshot = array_max(array(*time_fields.values())).alias(SNAPSHOT_COLUMN)
        self.publish_latest(
            latest_df.select(
                self.id_column, max_snapshot, *[f"{column}.*" for column in time_fields]
            )
        )

    def note_nightly_run(self, computed: ComputedFeatures) -> None:
        """Record that these features are now stored for every entity at their snapshots."""
        NightlyRunState.read(self._run_notes).with_run(
            DefinitionSnapshot.all_of(computed)
        ).write(self._run_notes)

    def advance_latest(
        self,
        ids_df: DataFrame,
        configured_definitions: Collection[str],
        computed: ComputedFeatures | None = None,
    ) -> None:
        """Advance the latest table to the newest complete nightly snapshot for ``ids_df``; see ``NightlyRunState``.

        Only that snapshot is read, so the cost does not grow with history and rows from target runs are excluded.
        If ``computed`` already contains everything the table needs, the feature tables are not read at all.
        """
        state = NightlyRunState.read(self._run_notes)
        next_state = state.advanced(configured_definitions)
        if next_state is None:
            if state.waiting:
                logger.warning(
                    "the latest %s features stay until all their definitions have run",
                    self.entity,
                )
            return
        can_reuse_computed = computed is not None and set(next_state.held) == set(
            DefinitionSnapshot.all_of(computed)
        )
        latest_df = (
            computed.filled()
            if can_reuse_computed
            else self._assemble(ids_df, next_state)
        )
        timestamps = {SNAPSHOT_COLUMN: next_state.snapshot} | {
            _time_column(entry.table): entry.snapshot for entry in next_state.held
        }
        feature_columns = dict.fromkeys(
            quote_identifier(name)
            for entry in next_state.held
            for name in entry.features
        )
        timestamp_exprs = [
            f"timestamp_micros({micros}) AS {name}"
            for name, micros in timestamps.items()
        ]
        self._swap(
            self.latest_table,
            latest_df.selectExpr(self.id_column, *timestamp_exprs, *feature_columns),
        )
        next_state.write(self._run_notes)

    def _assemble(self, ids_df: DataFrame, state: NightlyRunState) -> DataFrame:
        joined_df = ids_df
        for name, snapshot in dict.fromkeys(
            (entry.table, entry.snapshot) for entry in state.held
        ):
            feature_names = {
                feature
                for entry in state.held
                if entry.table == name
                for feature in entry.features
            }
            new_columns = map(
                quote_identifier, sorted(feature_names - set(joined_df.columns))
            )
            snapshot_df = (
                self.table(name)
                .read_at(from_micros(snapshot))
                .select(self.id_column, *new_columns)
            )
            # Use a sort-merge join: a snapshot has a row per entity and must not be broadcast, however small its files.
            joined_df = joined_df.join(
                snapshot_df.hint("merge"), self.id_column, "left"
            )
        return joined_df

    def _forget_runs(self) -> None:
        if self._run_notes.names():
            NightlyRunState().write(self._run_notes)

    def _swap(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table, keeping the existing rows readable until the write completes."""
        output_df = df.withColumn(_ENTITY, lit(self.entity))
        if table.exists() and set(table.read().dtypes) <= set(output_df.dtypes):
            table.replace_partitions(output_df, _ENTITY)
        else:
            table.replace(output_df, [_ENTITY])

    def _swapped_in(self, table: Table) -> DataFrame:
        """Read the entity's partition. The filter lets Spark estimate its size to choose a join strategy."""
        return table.read().filter(col(_ENTITY) == self.entity).drop(_ENTITY)


def _time_column(table_name: str) -> str:
    return f"{table_name}_{SNAPSHOT_COLUMN}"
