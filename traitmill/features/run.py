"""Entry points for the feature job and its dry run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, Row

from traitmill.concurrency import run_concurrently
from traitmill.features.compute import ComputedFeatures, compute_features
from traitmill.features.definition import (
    STORED_METADATA,
    FeatureDefinition,
    RunParameters,
)
from traitmill.features.metadata import build_metadata_df
from traitmill.features.store import FeatureStore
from traitmill.functions.instants import Instant
from traitmill.functions.text import fingerprint
from traitmill.operators.quality import RESULT_SCHEMA, log_outcome
from traitmill.operators.spine import NO_TARGET, SNAPSHOT_COLUMN, Spine
from traitmill.project import Entity
from traitmill.sources.inputs import Sources, with_tables
from traitmill.sources.scratch import Scratch
from traitmill.sources.small_tables import literal_frame
from traitmill.workspace import Workspace

QUALITY_RESULTS_TABLE = "quality_results"

_RESULTS_SCHEMA = f"entity string, target_name string, snapshot_ts timestamp, published boolean, {RESULT_SCHEMA}, run_id string"


class LatestUpdateMode(Enum):
    """When full snapshots can be published to the latest table: during the run, on ``advance_latest``, or never."""

    NOW = auto()
    LATER = auto()
    NEVER = auto()


@dataclass(frozen=True)
class RunReport:
    """A feature run's quality check results, one row per rule, and whether its features were published."""

    checks: Sequence[Row]
    published: bool


def run_features(
    workspace: Workspace,
    *,
    timestamp: Instant | None = None,
    target: str = NO_TARGET,
    timeshift: int | str = 0,
    definitions: Iterable[str | FeatureDefinition] | None = None,
    entity: str | None = None,
    require_quality: bool = False,
) -> RunReport:
    """Compute and validate an entity's features, and merge them into its feature, metadata and latest tables.

    The run covers every id at ``timestamp`` minus ``timeshift`` days or, for a stored ``target``, each target event
    at its own time. Only the columns of the selected ``definitions`` are updated, and runs are idempotent.
    The latest table advances to a snapshot once all its definitions have run for it, and never includes target rows.

    Every rule's outcome is logged and written to the ``quality_results`` table. A failed rule stops the run only if
    ``require_quality`` is set, in which case the store is left unchanged.
    """
    entity_config = workspace.project.entity(entity)
    parameters = RunParameters.parse(target, timestamp, timeshift)
    selected_definitions = entity_config.choose_definitions(definitions)
    spine = entity_config.spine(workspace.read, target, timestamp, timeshift)
    return store_features(
        workspace,
        spine,
        selected_definitions,
        parameters,
        entity=entity,
        require_quality=require_quality,
    )


def store_features(
    workspace: Workspace,
    spine: Spine,
    definitions: Sequence[FeatureDefinition],
    parameters: RunParameters | None = None,
    *,
    entity: str | None = None,
    require_quality: bool = False,
    latest: LatestUpdateMode = LatestUpdateMode.NOW,
) -> RunReport:
    """Run the feature job for any spine. All jobs write features through here, so keys and rules are always checked."""
    store = workspace.store(entity)
    target = parameters.target if parameters else NO_TARGET
    with Scratch(workspace.spark) as scratch:
        if not spine.shared_snapshots:
            spine = replace(spine, rows=scratch.materialize(spine.rows))
        plan = plan_features(
            workspace, spine, definitions, parameters, entity=entity, scratch=scratch
        )
        # Materialize so that events are read once and the quality checks and all tables see identical values.
        features_df, spine_count = run_concurrently(
            workspace.spark, partial(scratch.materialize, plan.rows), spine.rows.count
        )
        computed = replace(plan, rows=features_df)
        computed.require_unique_keys(spine_count)

        def publish() -> None:
            _upsert_features(store, computed)
            if spine.shared_snapshots and latest is not LatestUpdateMode.NEVER:
                store.note_nightly_run(computed)
                if latest is LatestUpdateMode.NOW:
                    advance_latest(workspace, entity, computed)

        def run_quality_checks() -> RunReport:
            outcomes = computed.checks().collect()
            report = RunReport(
                outcomes,
                published=not require_quality or all(row.passed for row in outcomes),
            )
            _record_checks(workspace, store.entity, target, computed, report)
            return report

        if not require_quality:
            return run_concurrently(workspace.spark, run_quality_checks, publish)[0]
        report = run_quality_checks()
        if report.published:
            publish()
        return report


def plan_features(
    workspace: Workspace,
    spine: Spine,
    definitions: Sequence[FeatureDefinition],
    parameters: RunParameters | None = None,
    *,
    entity: str | None = None,
    scratch: Scratch | None = None,
) -> ComputedFeatures:
    """Build the query plan for ``definitions`` from a workspace's inputs and stored metadata."""

    def read_source(name: str) -> DataFrame:
        return (
            workspace.store(entity).metadata()
            if name == STORED_METADATA
            else workspace.read(name)
        )

    return compute_features(
        spine, read_source, definitions, parameters=parameters, scratch=scratch
    )


def advance_latest(
    workspace: Workspace,
    entity: str | None = None,
    computed: ComputedFeatures | None = None,
) -> None:
    """Advance an entity's latest table to the most recent nightly snapshot for which all its definitions have run."""
    entity_config = workspace.project.entity(entity)
    ids_df = (
        workspace.read(entity_config.master)
        .select(entity_config.id_column)
        .dropna()
        .distinct()
    )
    workspace.store(entity).advance_latest(
        ids_df, [definition.name for definition in entity_config.definitions], computed
    )


def dry_run(
    entity: Entity,
    read: Sources,
    *,
    timestamp: Instant | None = None,
    target: str = NO_TARGET,
    timeshift: int | str = 0,
    definitions: Iterable[str | FeatureDefinition] | None = None,
) -> DataFrame:
    """Fully compute the selected features and return the quality check results.

    This takes input sources but no warehouse, so it cannot write any output.
    """
    parameters = RunParameters.parse(target, timestamp, timeshift)
    spine = entity.spine(read, target, timestamp, timeshift)
    spark = spine.rows.sparkSession
    selected_definitions = entity.choose_definitions(definitions)
    sources = with_tables(read, **{STORED_METADATA: build_metadata_df(spark, [])})
    with Scratch(spark) as scratch:
        plan = compute_features(
            spine, sources, selected_definitions, parameters=parameters, scratch=scratch
        )
        # Caching evaluates every column, so errors also surface in definitions that no rule references.
        cached_df = plan.rows.persist()
        try:
            plan.require_unique_keys(spine.rows.count())
            return literal_frame(spark, plan.checks().collect(), RESULT_SCHEMA)
        finally:
            cached_df.unpersist()


def _upsert_features(store: FeatureStore, computed: ComputedFeatures) -> None:
    """Upsert null-filled features into their tables and update their metadata."""
    snapshots = computed.spine.shared_snapshots
    merge_tasks = [
        partial(store.table(name).merge, computed.filled(name), snapshots)
        for name in computed.tables
    ]
    run_concurrently(
        computed.rows.sparkSession,
        *merge_tasks,
        partial(store.describe, computed.own_features),
    )


def _record_checks(
    workspace: Workspace,
    entity: str,
    target: str,
    computed: ComputedFeatures,
    report: RunReport,
) -> None:
    """Log the check results and store them under a deterministic run id, so a rerun overwrites its own rows."""
    if not report.checks:
        return
    definition_names = sorted(definition.name for definition in computed.definitions)
    rows = []
    for check in report.checks:
        log_outcome(check)
        outcome = check.asDict()
        snapshot = outcome.pop(SNAPSHOT_COLUMN, None) or max(
            computed.spine.shared_snapshots, default=None
        )
        snapshot = snapshot and snapshot.astimezone(UTC)
        run_key = entity, target, snapshot
        rows.append(
            (
                *run_key,
                report.published,
                *outcome.values(),
                fingerprint(*run_key, definition_names),
            )
        )
    results_table = workspace.operations.table(QUALITY_RESULTS_TABLE)
    results_table.replace_partitions(
        literal_frame(workspace.spark, rows, _RESULTS_SCHEMA).coalesce(1), "run_id"
    )
