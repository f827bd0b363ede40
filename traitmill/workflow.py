"""The setup job and the resumable daily workflow."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from traitmill.concurrency import run_concurrently
from traitmill.features.run import run_features
from traitmill.functions.instants import Instant, parse_instant
from traitmill.functions.text import fingerprint
from traitmill.operators.spine import NO_TARGET
from traitmill.project import Project, choose
from traitmill.segments.exports import ExportJob
from traitmill.session import PARQUET_TIMESTAMP_SETTINGS, override_settings
from traitmill.sources.folders import Folder
from traitmill.sources.inputs import Sources
from traitmill.sources.warehouse import Warehouse
from traitmill.workspace import Workspace

SETUP_TASK = "set-up"
FEATURES_TASK = "features"

# Holds the ID of the latest setup run. Setup drops the tables of earlier tasks, so a new ID invalidates their markers.
_LOAD_METADATA_FILE = "load.json"

logger = logging.getLogger(__name__)


def set_up(workspace: Workspace, inputs: Sources) -> list[str]:
    """Reinitialize the warehouse from ``inputs`` and return the names of the raw tables.

    Each project input overwrites the data and schema of the raw table with the same name, and each live table is
    created empty. Feature and segment tables, and their job metadata, were derived from the old data and are dropped.
    Externally supplied features become their entity's latest and metadata tables.
    """
    project = workspace.project
    tables = {name: inputs(name) for name in project.inputs}
    tables |= {
        name: tables[template_name].limit(0)
        for name, template_name in project.live_tables.items()
    }

    _notes(workspace).write_note(_LOAD_METADATA_FILE, uuid.uuid4().hex)
    for name in project.entities:
        workspace.store(name).clear()
    for table in (*workspace.segments.tables(), *workspace.operations.tables()):
        table.drop()
    writes = [
        partial(workspace.raw.table(name).replace, df) for name, df in tables.items()
    ]
    with override_settings(workspace.spark, PARQUET_TIMESTAMP_SETTINGS):
        run_concurrently(
            workspace.spark,
            *writes,
            partial(import_external_features, workspace, inputs),
        )
    return list(tables)


def import_external_features(workspace: Workspace, inputs: Sources) -> None:
    """Overwrite each entity's latest and metadata tables with unmodified external tables, where configured."""
    writes = []
    for entity in workspace.project.entities.values():
        store = workspace.store(entity.name)
        if entity.delivered_latest:
            writes.append(
                partial(store.publish_latest, inputs(entity.delivered_latest))
            )
        if entity.delivered_metadata:
            writes.append(
                partial(store.publish_metadata, inputs(entity.delivered_metadata))
            )
    run_concurrently(workspace.spark, *writes)


def run_project(
    project_dir: str | Path,
    warehouse: Warehouse,
    export_name: str,
    *,
    target: str = NO_TARGET,
    timestamp: Instant | None = None,
    timeshift: int | str = 0,
    inputs: Sources | None = None,
) -> DataFrame:
    """Load a project from its directory, compute its features, run one export and return the exported data."""
    workspace = Workspace(Project.load(project_dir), warehouse, inputs)
    # Fail fast on an unknown export or a missing exporter, before any feature is computed.
    ExportJob(workspace, export_name)
    run_features(workspace, target=target, timestamp=timestamp, timeshift=timeshift)
    return ExportJob(workspace, export_name).run()


def run_workflow(
    workspace: Workspace,
    timestamp: Instant,
    exports: Sequence[str],
    *,
    inputs: Sources | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run setup (only if ``inputs`` are given), the feature job and the exports; return the executed task names.

    Each task starts once the previous one succeeds. Success markers are written per task and timestamp, so a rerun
    after a failure, or after an early exit via ``stop_after``, resumes from the first incomplete task.
    An export fails if the latest table's snapshot differs from ``timestamp``, as it does when running an earlier date.
    """
    snapshot = parse_instant(timestamp)
    tasks: dict[str, Callable[[], object]] = (
        {SETUP_TASK: partial(set_up, workspace, inputs)} if inputs else {}
    )
    tasks[FEATURES_TASK] = partial(run_features, workspace, timestamp=snapshot)
    tasks |= {
        name: partial(_export, workspace, ExportJob(workspace, name, snapshot=snapshot))
        for name in exports
    }
    if stop_after is not None:
        choose(tasks, stop_after, "task")

    state_dir, executed_tasks = _notes(workspace), []

    def get_marker_filename(task_name: str) -> str:
        return f"{fingerprint(state_dir.read_note(_LOAD_METADATA_FILE), snapshot, task_name)}.json"

    for name, task in tasks.items():
        if executed_tasks or not state_dir.read_note(get_marker_filename(name)):
            logger.info("starting task %s", name)
            task()
            state_dir.write_note(
                get_marker_filename(name),
                {"timestamp": snapshot.isoformat(), "finished": name},
            )
            executed_tasks.append(name)
        if name == stop_after:
            break
    return executed_tasks


def _export(workspace: Workspace, job: ExportJob) -> None:
    latest_snapshot = workspace.store().newest_snapshot()
    requested_snapshot = job.identity.snapshot
    if latest_snapshot != requested_snapshot:
        raise ValueError(
            f"the latest table shows {latest_snapshot}, so its members cannot be exported as those of {requested_snapshot}"
        )
    job.run()


def _notes(workspace: Workspace) -> Folder:
    return workspace.warehouse.root / "workflow"
