"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from traitmill.bank import PROJECT_FOLDER
from traitmill.bank.mortgage_alert import ALERT_THRESHOLD, build_mortgage_alert_rule
from traitmill.features.backfill import backfill
from traitmill.features.retention import expire_history
from traitmill.features.roll_forward import roll_forward
from traitmill.features.run import dry_run, run_features
from traitmill.features.tables import PartitionPeriod
from traitmill.features.training import FeatureLookup, load_training_set
from traitmill.functions.instants import parse_instant
from traitmill.models.propensity import TargetModels, load_model
from traitmill.operators.spine import NO_TARGET, Spine
from traitmill.project import Project
from traitmill.segments.delivery import deliver_export
from traitmill.segments.exports import ExportJob
from traitmill.session import build_session
from traitmill.sources.inputs import parquet_inputs
from traitmill.sources.warehouse import MissingTableError, Warehouse
from traitmill.streaming.alerts import AlertStream
from traitmill.workflow import run_workflow, set_up
from traitmill.workspace import Workspace

SUCCESS, RULES_FAILED = 0, 1

Command = Callable[[Workspace, Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. The exit code is 1 if data quality rules block it and 2 if the request is invalid."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("traitmill").setLevel(logging.INFO)
    try:
        project = Project.load(options.project)
        warehouse = Warehouse(
            spark or build_session(options.master), options.warehouse, options.name
        )
        return options.command(
            Workspace(
                project, warehouse, period=PartitionPeriod[options.partition_by.upper()]
            ),
            options,
        )
    except (ValueError, MissingTableError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "traitmill",
        description="Entity features, audience exports and live alerts on Spark.",
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder or URI of all tables, exports and checkpoints",
    )
    parser.add_argument(
        "--name", help="prefix of a new warehouse's databases in the catalog"
    )
    parser.add_argument(
        "--project",
        default=PROJECT_FOLDER,
        help="project folder; the bank's by default",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--partition-by",
        choices=["day", "month"],
        default="day",
        help="for new feature tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("set-up", _set_up)
    subparser.add_argument(
        "--inputs", required=True, help="folder with one <table>.parquet per input"
    )

    subparser = add_command("features", _features)
    _add_spine_options(subparser)
    _add_definition_options(subparser)
    subparser.add_argument(
        "--require-quality",
        action="store_true",
        help="store nothing unless all rules pass",
    )

    subparser = add_command("dry-run", _dry_run)
    _add_spine_options(subparser)
    _add_definition_options(subparser)

    subparser = add_command("backfill", _backfill)
    subparser.add_argument("--first", required=True, help="the oldest snapshot")
    subparser.add_argument("--step-days", type=int, default=1)
    subparser.add_argument("--count", type=int, required=True)
    _add_definition_options(subparser)

    subparser = add_command("roll-forward", _roll_forward)
    subparser.add_argument(
        "definition", help="a feature definition made of windowed sums"
    )
    subparser.add_argument(
        "--timestamp", required=True, help="the snapshot, a UTC midnight"
    )
    subparser.add_argument(
        "--loaded-until",
        required=True,
        help="take in the rows whose loaded_at is not later",
    )
    subparser.add_argument("--entity", help="the project's first by default")

    subparser = add_command("expire", _expire)
    subparser.add_argument("table", help="a feature table")
    subparser.add_argument(
        "--cutoff", required=True, help="lookups from this time on keep their results"
    )
    subparser.add_argument("--entity", help="the project's first by default")

    subparser = add_command("training-set", _write_training_set)
    subparser.add_argument(
        "lookups", nargs="+", type=FeatureLookup.parse, metavar="TABLE[:FEATURE,...]"
    )
    subparser.add_argument(
        "--output", required=True, help="new folder for the Parquet files"
    )
    subparser.add_argument("--entity", help="the project's first by default")
    _add_spine_options(subparser)

    subparser = add_command("train", _train)
    subparser.add_argument("model", help="the name to save it under")
    subparser.add_argument("--target", required=True)
    subparser.add_argument(
        "--timestamp",
        required=True,
        help="the snapshot to learn from, a whole horizon ago",
    )
    subparser.add_argument("--horizon-days", type=int, default=90)
    _add_definition_options(subparser)

    subparser = add_command("export", _export)
    subparser.add_argument("address", metavar="'USE_CASE: EXPORT'")
    subparser.add_argument("--destination", help="instead of the configured one")
    subparser.add_argument(
        "--deliver-to",
        metavar="INBOX",
        help="also upload the result to a platform's folder or URI",
    )

    subparser = add_command("workflow", _run_workflow)
    subparser.add_argument(
        "exports",
        nargs="*",
        metavar="'USE_CASE: EXPORT'",
        help="all of them by default",
    )
    subparser.add_argument("--timestamp", required=True)
    subparser.add_argument(
        "--inputs", help="start with the set-up job, from this folder"
    )

    subparser = add_command("alerts", _run_alerts)
    subparser.add_argument(
        "--table",
        default="live_visits",
        help="the raw table that visits are appended to",
    )
    subparser.add_argument(
        "--model", help="name of a saved model; the placeholder by default"
    )
    subparser.add_argument("--min-score", type=float, default=ALERT_THRESHOLD)
    subparser.add_argument(
        "--from-newest",
        action="store_true",
        help="at the first start, ignore the rows already there",
    )
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up and stop",
    )
    return parser


def _add_spine_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target",
        default=NO_TARGET,
        help="a stored target, whose events give the times",
    )
    parser.add_argument(
        "--timestamp", help="the time for all entities, in UTC; needed without a target"
    )
    parser.add_argument(
        "--timeshift", default="0", help="days to go back from the timestamp"
    )


def _get_spine_options(options: Namespace) -> dict[str, str | None]:
    return {
        "target": options.target,
        "timestamp": options.timestamp,
        "timeshift": options.timeshift,
    }


def _add_definition_options(parser: ArgumentParser) -> None:
    parser.add_argument("--entity", help="the project's first by default")
    parser.add_argument(
        "--definitions",
        nargs="+",
        metavar="NAME",
        help="all of the entity's by default",
    )


def _set_up(workspace: Workspace, options: Namespace) -> int:
    """Publish the inputs as raw tables, and drop what was derived from earlier ones."""
    set_up(workspace, parquet_inputs(workspace.spark, options.inputs))
    return SUCCESS


def _features(workspace: Workspace, options: Namespace) -> int:
    """Compute, check and store features."""
    report = run_features(
        workspace,
        entity=options.entity,
        definitions=options.definitions,
        require_quality=options.require_quality,
        **_get_spine_options(options),
    )
    return SUCCESS if report.published else RULES_FAILED


def _dry_run(workspace: Workspace, options: Namespace) -> int:
    """Compute features and show their quality rules, without storing anything."""
    entity = workspace.project.entity(options.entity)
    checks = dry_run(
        entity,
        workspace.read,
        definitions=options.definitions,
        **_get_spine_options(options),
    )
    outcomes = [check.passed for check in checks.collect()]
    checks.show(len(outcomes), truncate=False)
    return SUCCESS if all(outcomes) else RULES_FAILED


def _backfill(workspace: Workspace, options: Namespace) -> int:
    """Store a series of past snapshots; run it again to resume."""
    snapshot_range = options.first, options.step_days, options.count
    backfill(
        workspace,
        *snapshot_range,
        entity=options.entity,
        definitions=options.definitions,
    )
    return SUCCESS


def _roll_forward(workspace: Workspace, options: Namespace) -> int:
    """Add a night's snapshot from the newly loaded rows alone."""
    cutoffs = options.timestamp, options.loaded_until
    roll_forward(workspace, options.definition, *cutoffs, entity=options.entity)
    return SUCCESS


def _expire(workspace: Workspace, options: Namespace) -> int:
    """Remove a feature table's old rows, except those that a stored target or the cutoff itself looks up."""
    entity = workspace.project.entity(options.entity)
    table = workspace.store(options.entity).table(options.table)
    if entity.targets:
        protected_spine = Spine.of_events(
            workspace.read(entity.targets), entity.id_column, "target_ts"
        )
    else:
        protected_spine = Spine(
            table.read().select(table.keys).limit(0), entity.id_column
        )
    expire_history(table, options.cutoff, protected_spine)
    return SUCCESS


def _write_training_set(workspace: Workspace, options: Namespace) -> int:
    """Write a target's events with the stored features that were current at their times."""
    training_set = load_training_set(
        workspace,
        lookups=options.lookups,
        entity=options.entity,
        **_get_spine_options(options),
    )
    training_set.write.parquet(options.output)
    return SUCCESS


def _train(workspace: Workspace, options: Namespace) -> int:
    """Learn and save the chance that an entity reaches a target for the first time within the horizon."""
    definitions = workspace.project.entity(options.entity).choose_definitions(
        options.definitions
    )
    models = TargetModels(workspace, options.target, definitions, options.entity)
    models.train_propensity(
        options.model,
        parse_instant(options.timestamp),
        options.horizon_days,
        first_time_only=True,
    )
    return SUCCESS


def _export(workspace: Workspace, options: Namespace) -> int:
    """Select an export's segments from the latest features and write them to its destination."""
    job = ExportJob(workspace, options.address, destination=options.destination)
    result = job.run()
    if options.deliver_to:
        deliver_export(result, job.identity, options.deliver_to)
    return SUCCESS


def _run_workflow(workspace: Workspace, options: Namespace) -> int:
    """Run the feature job and then the exports; run it again to resume."""
    inputs = parquet_inputs(workspace.spark, options.inputs) if options.inputs else None
    run_workflow(
        workspace,
        options.timestamp,
        options.exports or list(workspace.project.exports),
        inputs=inputs,
    )
    return SUCCESS


def _run_alerts(workspace: Workspace, options: Namespace) -> int:
    """Raise the bank's mortgage alerts from a table of live visits."""
    model = load_model(workspace, options.model) if options.model else None
    job = AlertStream(workspace, build_mortgage_alert_rule(model, options.min_score))
    visits = workspace.raw.table(options.table).read_stream()
    if options.from_newest:
        job.skip_to_end(visits)
    if options.every:
        job.run(visits, processingTime=options.every)
    else:
        job.catch_up(visits)
    return SUCCESS
