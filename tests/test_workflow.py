"""Test the setup job, the daily workflow and the CLI."""

import gzip
import json
import shutil
from dataclasses import replace

import pytest

from tests.odd_bank import CUSTOMER_IDS
from tests.support import NOW, days_ago, collect_sorted, write_tables
from traitmill.bank import SCHEMAS, load_bank_project
from traitmill.cli import main
from traitmill.examples import SAVINGS_CAMPAIGN
from traitmill.plans.__main__ import main as run_plan
from traitmill.plans.common import INVESTMENT_EXPORT, LOAN_EXPORT, MORTGAGE_TARGET
from traitmill.segments.history import ExportHistory
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import Warehouse
from traitmill.workflow import FEATURES_TASK, run_project, run_workflow, set_up
from traitmill.workspace import Workspace


@pytest.fixture
def traitmill(spark, tmp_path):
    """Return a function that runs the CLI against a temporary warehouse and returns its exit status."""
    return lambda *args: main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)], spark
    )


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a workspace on the warehouse used by the ``traitmill`` fixture, for inspecting command results."""
    return Workspace(load_bank_project(), Warehouse(spark, str(tmp_path / "warehouse")))


def test_set_up_replaces_raw_tables_and_drops_derived_tables(spark, odd_bank):
    stale_tables = [
        odd_bank.store().latest_table,
        ExportHistory(odd_bank).members_table,
    ]
    for table in (*stale_tables, odd_bank.raw.table("live_visits")):
        table.replace(spark.range(1))
    set_up(odd_bank, odd_bank.inputs)
    assert not any(table.exists() for table in stale_tables)
    assert odd_bank.raw.read("live_visits").columns == [
        "customer_id",
        "visit_timestamp",
        "url",
    ]
    assert odd_bank.raw.read("live_visits").isEmpty()


def test_workflow_resumes_from_failed_task_and_restarts_after_set_up(odd_bank):
    project = odd_bank.project
    exports = [INVESTMENT_EXPORT, LOAN_EXPORT]
    export = project.export(INVESTMENT_EXPORT)
    invalid_export = replace(
        export, segments=[replace(export.segments[0], query="SELECT 1 AS no_id")]
    )
    invalid_workspace = replace(
        odd_bank,
        project=replace(
            project, exports={**project.exports, INVESTMENT_EXPORT: invalid_export}
        ),
    )
    with pytest.raises(ValueError, match="selects no entity id"):
        run_workflow(invalid_workspace, NOW, exports)
    assert not ExportHistory(odd_bank).log_table.exists()
    assert run_workflow(odd_bank, NOW, exports) == exports
    assert run_workflow(odd_bank, NOW, exports) == []
    set_up(odd_bank, odd_bank.inputs)
    assert run_workflow(odd_bank, NOW, exports, stop_after=FEATURES_TASK) == [
        FEATURES_TASK
    ]


def test_workflow_rejects_export_for_date_before_latest_snapshot(odd_bank):
    run_workflow(odd_bank, NOW, [])
    with pytest.raises(ValueError, match="the latest table shows 2020-12-12"):
        run_workflow(odd_bank, days_ago(1), [LOAN_EXPORT])
    assert not ExportHistory(odd_bank).members_table.exists()


def test_cli_runs_project_with_custom_features_and_exporter(
    traitmill, odd_dir, tmp_path
):
    assert (
        traitmill(
            "--project",
            SAVINGS_CAMPAIGN,
            "workflow",
            "--timestamp",
            "2020-12-12",
            "--inputs",
            odd_dir,
        )
        == 0
    )
    files = (tmp_path / "warehouse/exports/campaign_tool/savings_leads").glob(
        "*.json.gz"
    )
    members = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert members and {(member["run_target"], len(member)) for member in members} == {
        ("no target", 7)
    }


@pytest.mark.parametrize(
    ("file", "right", "wrong", "message"),
    [
        ("project.toml", '"json_lines"', '"fax"', "unknown destination type 'fax'"),
        (
            "exporters/json_lines.py",
            "def export",
            "def send",
            "no function named export",
        ),
        (
            "features/customer/contact.sql",
            "category =",
            "kind =",
            "does not state 'category'",
        ),
        ("features/customer/contact.sql", "/*", "", "must begin with a comment"),
    ],
)
def test_invalid_project_files_raise_descriptive_errors(
    workspace, tmp_path, file, right, wrong, message
):
    project_dir = shutil.copytree(SAVINGS_CAMPAIGN, tmp_path / "project")
    (project_dir / file).write_text(
        (project_dir / file).read_text().replace(right, wrong)
    )
    with pytest.raises(ValueError, match=message):
        run_project(
            project_dir, workspace.warehouse, "savings: savings_leads", timestamp=NOW
        )


def test_cli_delivers_audience_from_raw_files(traitmill, workspace, odd_dir, tmp_path):
    assert (
        traitmill(
            "workflow", LOAN_EXPORT, "--timestamp", "2020-12-12", "--inputs", odd_dir
        )
        == 0
    )
    assert (
        traitmill(
            "features",
            "--entity",
            "account",
            "--timestamp",
            "2020-12-13",
            "--timeshift",
            1,
        )
        == 0
    )
    delivery_dir = tmp_path / "inbox"
    assert (
        traitmill(
            "export",
            INVESTMENT_EXPORT,
            "--destination",
            "mailing_platform",
            "--deliver-to",
            delivery_dir,
        )
        == 0
    )
    export_log_df = (
        ExportHistory(workspace)
        .log_table.read()
        .filter("member_rows > 0")
        .select("destination", "snapshot_ts")
    )
    assert collect_sorted(export_log_df) == [
        ("email_csv", NOW),
        ("email_csv", NOW),
        ("mailing_platform", NOW),
    ]
    assert len(list(delivery_dir.glob("*/manifests/*.json"))) == 1


def test_cli_runs_backfill_training_and_alerts_end_to_end(
    spark, traitmill, workspace, odd_dir, tmp_path, capsys
):
    assert traitmill("set-up", "--inputs", odd_dir) == 0
    assert (
        traitmill("dry-run", "--timestamp", "2020-12-12", "--definitions", "email") == 1
    )
    assert "invalid_count" in capsys.readouterr().out
    assert (
        traitmill(
            "features",
            "--timestamp",
            "2020-12-12",
            "--definitions",
            "email",
            "--require-quality",
        )
        == 1
    )
    assert workspace.store().table_names() == []

    assert (
        traitmill(
            "backfill", "--first", "2020-12-11", "--count", 2, "--definitions", "email"
        )
        == 0
    )
    output_path = tmp_path / "training"
    assert (
        traitmill(
            "training-set",
            "simple_features",
            "--target",
            MORTGAGE_TARGET,
            "--output",
            output_path,
        )
        == 0
    )
    assert spark.read.parquet(str(output_path)).columns == [
        "customer_id",
        "target_ts",
        "customer_email",
        "target_name",
    ]

    nightly_args = ["--timestamp", "2020-12-12", "--loaded-until", "2020-12-12 02:00"]
    assert traitmill("roll-forward", "transaction_sums", *nightly_args) == 0
    training_args = [
        "--target",
        MORTGAGE_TARGET,
        "--timestamp",
        "2020-09-12",
        "--definitions",
        "email",
        "transaction_sums",
    ]
    assert traitmill("train", "mortgage", *training_args) == 0
    for visit_ts in (days_ago(1), NOW):
        visit_df = literal_frame(
            spark, [(CUSTOMER_IDS[0], visit_ts, "/hypoteky")], SCHEMAS["web_visits"]
        )
        workspace.raw.table("live_visits").append(visit_df)
        assert (
            traitmill(
                "alerts", "--model", "mortgage", "--from-newest", "--min-score", 0
            )
            == 0
        )
    alerts_df = workspace.warehouse.namespace("stream_alerts").read("alerts")
    assert collect_sorted(alerts_df.select("customer_id", "visit_timestamp")) == [
        (CUSTOMER_IDS[0], NOW)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["export", "no: such"], "unknown export"),
        (["features", "--timestamp", "2020-12-12"], "does not exist"),
    ],
)
def test_invalid_command_prints_error_and_exits_with_status_2(
    traitmill, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="2"):
        traitmill(*arguments)
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("product_feature_fanout", 0),
        ("loan_interest_export", 2),
        ("mortgage_alert_stream", 0),
    ],
)
def test_plans_run_by_name_on_empty_tables(spark, tmp_path, name, rows):
    output_path = str(tmp_path / "result")
    run_plan([name, write_tables(tmp_path, {}), "--output", output_path], spark)
    assert spark.read.parquet(output_path).count() == rows
