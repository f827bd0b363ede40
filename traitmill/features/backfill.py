"""Resumable backfill of historical snapshots into feature tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql.functions import col, count_distinct, unix_micros

from traitmill.features.definition import FeatureDefinition
from traitmill.features.run import (
    LatestUpdateMode,
    advance_latest,
    plan_features,
    store_features,
)
from traitmill.functions.instants import Instant, every_n_days, from_micros
from traitmill.functions.text import fingerprint
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import Table
from traitmill.workspace import Workspace

PROGRESS_TABLE = "backfill_progress"

_PROGRESS_SCHEMA = "entity string, definition string, snapshot_ts timestamp"

logger = logging.getLogger(__name__)


def backfill(
    workspace: Workspace,
    first: Instant,
    step_days: int,
    count: int,
    *,
    definitions: Iterable[str | FeatureDefinition] | None = None,
    entity: str | None = None,
    snapshots_per_pass: int = 13,
    max_passes: int | None = None,
) -> list[datetime]:
    """Backfill ``count`` snapshots, ``step_days`` apart, and return the ones computed by this call.

    Each pass reads the events once for a batch of snapshots and is marked complete only after it is written. A restart
    skips completed snapshots and recomputes the rest, which is idempotent because rows are upserted by key.
    ``max_passes`` stops the job early to fit a time slot. The latest table is refreshed once no snapshots remain.

    Progress is tracked by definition and columns, so adding a feature causes its definition to be recomputed. Quality
    results are reported per snapshot. SQL that uses ``:timestamp`` runs one snapshot at a time.
    """
    entity_config = workspace.project.entity(entity)
    progress = workspace.operations.table(PROGRESS_TABLE)
    selected = entity_config.choose_definitions(definitions)
    snapshots = every_n_days(first, step_days, count)
    plan = plan_features(
        workspace,
        workspace.spine_at(snapshots[0], entity=entity),
        selected,
        entity=entity,
    )
    versions = [
        f"{definition.name} {fingerprint(definition.table, plan.columns_of(definition))}"
        for definition in selected
    ]
    completed = _recorded(progress, entity_config.name, versions, snapshots)
    batch_size = (
        1
        if any(definition.needs_timestamp for definition in selected)
        else snapshots_per_pass
    )
    batches = list(
        batched(
            (snapshot for snapshot in snapshots if snapshot not in completed),
            batch_size,
        )
    )

    for batch in batches[:max_passes]:
        logger.info("backfilling %d snapshots from %s", len(batch), batch[0])
        store_features(
            workspace,
            workspace.spine_at(*batch, entity=entity),
            selected,
            entity=entity,
            latest=LatestUpdateMode.LATER,
        )
        progress_rows = [
            (entity_config.name, version, snapshot)
            for version in versions
            for snapshot in batch
        ]
        progress.append(
            literal_frame(workspace.spark, progress_rows, _PROGRESS_SCHEMA).coalesce(1)
        )

    if batches[:max_passes] == batches:
        advance_latest(workspace, entity)
    return [snapshot for batch in batches[:max_passes] for snapshot in batch]


def _recorded(
    progress: Table, entity: str, versions: Sequence[str], snapshots: Sequence[datetime]
) -> set[datetime]:
    """Return the subset of ``snapshots`` marked complete for all given definition versions."""
    if not progress.exists():
        return set()
    progress_rows = progress.read().filter(
        (col("entity") == entity)
        & col("definition").isin(versions)
        & col("snapshot_ts").isin(snapshots)
    )
    counts = progress_rows.groupBy("snapshot_ts").agg(
        count_distinct("definition").alias("done")
    )
    completed = counts.filter(col("done") == len(set(versions))).select(
        unix_micros("snapshot_ts")
    )
    return {from_micros(micros) for (micros,) in completed.collect()}
