"""The execution context shared by all jobs: a project, its output warehouse and its input sources."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from traitmill.features.store import FeatureStore
from traitmill.features.tables import PartitionPeriod
from traitmill.functions.instants import Instant
from traitmill.operators.spine import Spine
from traitmill.project import Project
from traitmill.sources.folders import Folder
from traitmill.sources.inputs import Sources, with_tables
from traitmill.sources.warehouse import Namespace, Warehouse


@dataclass(frozen=True)
class Workspace:
    """Job execution context. Jobs read ``inputs``, defaulting to the raw warehouse tables published by the setup job.

    Methods that take an ``entity`` default to the project's first. New feature tables are partitioned by ``period``.
    """

    project: Project
    warehouse: Warehouse
    inputs: Sources | None = None
    period: PartitionPeriod = PartitionPeriod.DAY

    @property
    def spark(self) -> SparkSession:
        """The Spark session that runs the jobs."""
        return self.warehouse.spark

    @property
    def raw(self) -> Namespace:
        """The namespace for published input tables."""
        return self.warehouse.namespace("raw")

    @property
    def segments(self) -> Namespace:
        """The namespace for segment membership and the export run log."""
        return self.warehouse.namespace("segments")

    @property
    def operations(self) -> Namespace:
        """The namespace for operational data: data quality results, quarantined rows and incremental subtotals."""
        return self.warehouse.namespace("operations")

    @property
    def exports_folder(self) -> Folder:
        """The root output folder for export destinations."""
        return self.warehouse.root / "exports"

    @property
    def models_folder(self) -> Folder:
        """The folder for saved models."""
        return self.warehouse.root / "models"

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return (self.inputs or self.raw.read)(name)

    def with_inputs(self, **overrides: DataFrame) -> Workspace:
        """Return a copy of the workspace with some inputs overridden, for example with data as of an earlier time."""
        return replace(self, inputs=with_tables(self.read, **overrides))

    def store(self, entity: str | None = None) -> FeatureStore:
        """Return an entity's feature store."""
        entity_config = self.project.entity(entity)
        return FeatureStore(
            self.warehouse, entity_config.name, entity_config.id_column, self.period
        )

    def latest(self, entity: str | None = None) -> DataFrame:
        """Return an entity's latest features from the store, falling back to externally supplied features."""
        store = self.store(entity)
        external_table = self.project.entity(entity).delivered_latest
        return (
            self.read(external_table)
            if external_table and not store.latest_table.exists()
            else store.latest()
        )

    def spine_at(self, *snapshots: Instant, entity: str | None = None) -> Spine:
        """Build a spine with every ID of an entity at each of the given snapshot times."""
        entity_config = self.project.entity(entity)
        return Spine.at(
            self.read(entity_config.master), entity_config.id_column, *snapshots
        )
