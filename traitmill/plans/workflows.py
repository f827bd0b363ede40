"""Plans for the setup job and the end-to-end daily workflow."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from traitmill.bank import get_bank_sources, load_bank_project
from traitmill.operators.reshape import union_by_name
from traitmill.plans.common import INVESTMENT_EXPORT, LOAN_EXPORT, RUN_TIME
from traitmill.segments.history import ExportHistory
from traitmill.sources.audit import describe_table
from traitmill.sources.inputs import parquet_inputs
from traitmill.sources.warehouse import Warehouse
from traitmill.workflow import run_workflow, set_up
from traitmill.workspace import Workspace


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inputs into raw tables with their source schemas, then read back and summarize each table."""
    workspace = Workspace(load_bank_project(), Warehouse.temporary(spark))
    table_names = set_up(workspace, parquet_inputs(spark, data_dir))
    return union_by_name(
        describe_table(name, workspace.raw.read(name)) for name in table_names
    )


def run_full_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, features and both exports, stopping and resuming between exports, and return the export log."""
    workspace = Workspace(load_bank_project(), Warehouse.temporary(spark))
    exports = [INVESTMENT_EXPORT, LOAN_EXPORT]
    workflow = partial(
        run_workflow,
        workspace,
        RUN_TIME,
        exports,
        inputs=get_bank_sources(spark, data_dir),
    )
    workflow(stop_after=INVESTMENT_EXPORT)
    workflow()
    export_log = ExportHistory(workspace).log_table.read()
    return export_log.selectExpr(
        "export_name",
        "segment",
        "member_rows",
        "distinct_ids['customer_id'] AS customers",
        "rows_with['customer_email'] AS rows_with_email",
    )
