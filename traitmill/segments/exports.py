"""Export jobs: select members, join attributes, write the destination's files and record the history."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from traitmill.concurrency import run_concurrently
from traitmill.functions.instants import Instant, parse_instant
from traitmill.functions.text import quote_identifier
from traitmill.operators.skew import join_skewed
from traitmill.project import choose
from traitmill.segments.exporters import EXPORTERS, Exporter, with_display_names
from traitmill.segments.history import (
    RUN_COLUMNS,
    RUN_ID,
    ExportHistory,
    ExportRun,
    build_run_segments,
)
from traitmill.segments.membership import select_members_by_sql
from traitmill.sources.csv_files import write_csv
from traitmill.sources.scratch import Scratch, materialize
from traitmill.workspace import Workspace

logger = logging.getLogger(__name__)


class ExportJob:
    """One run of a configured export, identified by ``"use_case: export"``.

    ``destination`` overrides the configured destination. The run is recorded under ``snapshot``, which defaults to
    the most recent one in the latest tables. The exporter is looked up by destination type among the built-in
    exporters, the project's exporters and any additional ``exporters``.
    """

    def __init__(
        self,
        workspace: Workspace,
        address: str,
        *,
        destination: str | None = None,
        snapshot: Instant | None = None,
        exporters: Mapping[str, Exporter] | None = None,
    ):
        project = workspace.project
        self._workspace = workspace
        self._export = project.export(address)
        self._destination = choose(
            project.destinations, destination or self._export.destination, "destination"
        )
        exporters_by_type = {**EXPORTERS, **project.exporters, **(exporters or {})}
        self._exporter = choose(
            exporters_by_type, self._destination.type, "destination type"
        )
        self.path = (
            workspace.exports_folder / self._destination.path / self._export.name
        ).path
        self.identity = ExportRun(
            self._export.use_case,
            self._export.name,
            (
                _get_latest_snapshot(workspace)
                if snapshot is None
                else parse_instant(snapshot)
            ),
            {segment.key: segment.display_name for segment in self._export.segments},
            self._destination.name,
        )

    def members(self) -> DataFrame:
        """Return the current members (``segment`` and ids) from the latest tables, without writing anything."""
        return select_members_by_sql(self._workspace, self._export.segments)

    def run(self) -> DataFrame:
        """Run the export and return the rows written to the destination. Safe to retry after any failure."""
        spark = self._workspace.spark
        history = ExportHistory(self._workspace)
        destination = self._destination
        with Scratch(spark) as scratch:
            # Read the latest tables once so that the output files, the history and the log reflect the same rows.
            audience_df = scratch.materialize(
                with_attributes(self._workspace, self.members(), destination.attributes)
            )
            output_df, stats, _ = run_concurrently(
                spark,
                partial(
                    self._exporter, audience_df, self.identity, destination, self.path
                ),
                partial(history.measure, audience_df, destination.columns),
                partial(history.store_members, [self.identity], audience_df),
            )
        history.log([self.identity], stats)
        logger.info("exported %s to %s", self._export.address, self.path)
        return output_df


def export_catalogue(
    workspace: Workspace,
    members_df: DataFrame,
    exports_df: DataFrame,
    destination: str,
    snapshot: Instant,
) -> DataFrame:
    """Run multiple CSV exports in a single pass over ``members_df`` and return all exported rows.

    ``exports_df`` has ``use_case``, ``export_name``, ``segment`` and ``segment_name``. The output is partitioned as
    ``use_case=<use case>/export_name=<export>`` under the destination, so export names cannot collide across use cases.
    """
    dest_config = choose(workspace.project.destinations, destination, "destination")
    segments = defaultdict(dict)
    for row in exports_df.collect():
        segments[row.use_case, row.export_name][row.segment] = row.segment_name
    runs = [
        ExportRun(*export, parse_instant(snapshot), names, dest_config.name)
        for export, names in segments.items()
    ]

    spark = workspace.spark
    history = ExportHistory(workspace)
    names_df = build_run_segments(spark, runs).select(
        "use_case", "export_name", "name", "segment"
    )
    exported_members_df = members_df.join(names_df, "segment", "left_semi")
    audience_df = materialize(
        with_attributes(workspace, exported_members_df, dest_config.attributes)
    )
    output_df = with_display_names(audience_df, names_df)
    _, stats, _ = run_concurrently(
        spark,
        partial(
            write_csv,
            output_df,
            (workspace.exports_folder / dest_config.path).path,
            split_by=("use_case", "export_name"),
        ),
        partial(history.measure, audience_df, dest_config.columns),
        partial(history.store_members, runs, audience_df),
    )
    history.log(runs, stats)
    return output_df


def export_changes(
    workspace: Workspace, old_run: ExportRun, new_run: ExportRun, destination: str
) -> DataFrame:
    """Write the members 'added' to or 'removed' from each segment between two stored runs as CSV, and return them."""
    dest_config = choose(workspace.project.destinations, destination, "destination")
    members_df = ExportHistory(workspace).members(old_run, new_run)
    keys = [name for name in members_df.columns if name not in RUN_COLUMNS]
    presence_df = members_df.groupBy(keys).agg(
        bool_or(col(RUN_ID) == old_run.run_id).alias("before"),
        bool_or(col(RUN_ID) == new_run.run_id).alias("after"),
    )
    changes_df = presence_df.filter("before != after").selectExpr(
        *keys, "if(after, 'added', 'removed') AS change_type"
    )
    output_df = with_attributes(workspace, changes_df, dest_config.attributes)
    write_csv(
        output_df,
        (
            workspace.exports_folder
            / dest_config.path
            / f"{new_run.export_name}_changes"
        ).path,
    )
    return output_df


def with_attributes(
    workspace: Workspace, members_df: DataFrame, attributes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Join each entity's ``attributes`` from its latest table. They are null if the id is null, absent or unmatched."""
    for name, columns in attributes.items():
        entity = workspace.project.entity(name)
        latest_df = workspace.latest(name).select(
            entity.id_column, *map(quote_identifier, columns)
        )
        if entity.id_column in members_df.columns:
            # Force a sort-merge join: Spark greatly underestimates the size of a few columns from a wide, compressed
            # table and would broadcast the attributes of millions of entities.
            members_df = join_skewed(
                members_df, latest_df.hint("merge"), entity.id_column
            )
        else:
            null_columns = {
                column: lit(None).cast(latest_df.schema[column].dataType)
                for column in columns
            }
            members_df = members_df.withColumns(null_columns)
    return members_df


def _get_latest_snapshot(workspace: Workspace) -> datetime | None:
    snapshots = (
        workspace.store(name).newest_snapshot() for name in workspace.project.entities
    )
    return max(filter(None, snapshots), default=None)
