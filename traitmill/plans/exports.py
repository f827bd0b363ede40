"""Plans that select segments from the latest features, export them and record the export history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from traitmill.bank.definitions import CUSTOMER_DEFINITIONS, PRODUCT_FEATURES
from traitmill.functions.instants import DAY, every_n_days
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.plans.common import (
    INTEREST_COUNTS,
    INTEREST_SEGMENTS,
    INVESTMENT_EXPORT,
    LOAN_EXPORT,
    RUN_TIME,
    compute_customer_features,
    new_workspace,
    publish_latest,
)
from traitmill.segments.delivery import deliver_export
from traitmill.segments.exports import ExportJob, export_catalogue, export_changes
from traitmill.segments.history import RUN_ID, ExportHistory, ExportRun
from traitmill.segments.membership import (
    select_members_by_conditions,
    select_members_by_rules,
    get_segment_names,
)
from traitmill.sources.csv_files import read_csv
from traitmill.sources.scratch import new_scratch_folder

MIXED_EXPORT = "upsell_uc: upsell_uc_loan_or_investment_interest"


def investment_interest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export high-income accounts whose owners visited investment pages to CSV, and read the result back."""
    return _export(spark, data_dir, INVESTMENT_EXPORT)


def loan_interest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loan and mortgage interest segments to CSV, and read the result back."""
    return _export(spark, data_dir, LOAN_EXPORT)


def mixed_entity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a customer segment and an account segment to one CSV, each with the attributes it has join keys for."""
    return _export(spark, data_dir, MIXED_EXPORT)


def mailing_platform_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the investment audience in the mailing platform's format."""
    return _export(spark, data_dir, INVESTMENT_EXPORT, destination="mailing_platform")


def ad_platform_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loan and mortgage audience in the advertising platform's format."""
    return _export(spark, data_dir, LOAN_EXPORT, destination="ad_platform")


def platform_audience_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the mailing platform's audience to a new, empty inbox and return the delivered rows."""
    workspace = publish_latest(new_workspace(spark, data_dir))
    job = ExportJob(
        workspace, INVESTMENT_EXPORT, destination="mailing_platform", snapshot=RUN_TIME
    )
    audience = job.run()
    manifest = deliver_export(
        audience, job.identity, new_scratch_folder(spark, "inbox").path
    )
    return read_csv(spark, manifest.folder, audience.schema)


def export_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily exports, simulating a failure and retry of the second after its members are stored.

    Returns the segment members table, with the logged member count for each row's run and segment.
    """
    workspace = new_workspace(spark, data_dir)
    history = ExportHistory(workspace)
    _, failed_day, _ = days = every_n_days(RUN_TIME - 2 * DAY, step_days=1, count=3)
    for day in days:
        job = ExportJob(publish_latest(workspace, day), LOAN_EXPORT, snapshot=day)
        if day == failed_day:
            history.store_members([job.identity], job.members())
        job.run()
    logged_counts = history.log_table.read().select(
        RUN_ID, "segment", col("member_rows").alias("logged_rows")
    )
    members = history.members_table.read().join(
        logged_counts, [RUN_ID, "segment"], "left"
    )
    return members.select(
        "export_name", SNAPSHOT_COLUMN, "segment", "customer_id", "logged_rows"
    )


def rule_segments_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all segment rules in a single pass over the features, and store the members."""
    workspace = new_workspace(spark, data_dir)
    rules = workspace.read("segment_rules")
    members = select_members_by_rules(
        compute_customer_features(workspace.read),
        "customer_id",
        PRODUCT_FEATURES,
        rules,
    )
    run = ExportRun(
        "catalogue", "rule_segments", RUN_TIME, dict.fromkeys(get_segment_names(rules))
    )
    history = ExportHistory(workspace)
    history.store_members([run], members)
    return history.members(run).select("segment", "customer_id")


def all_exports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exports for all use cases in the export table, using the rule-based segments."""
    workspace = publish_latest(
        new_workspace(spark, data_dir), definitions=CUSTOMER_DEFINITIONS
    )
    members = select_members_by_rules(
        workspace.latest(),
        "customer_id",
        PRODUCT_FEATURES,
        workspace.read("segment_rules"),
    )
    return export_catalogue(
        workspace, members, workspace.read("export_segments"), "catalogue_csv", RUN_TIME
    )


def segment_changes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store last week's and this week's interest segments, and export only the added and removed members."""
    workspace = publish_latest(new_workspace(spark, data_dir))

    def store_segments(snapshot: datetime, features: DataFrame) -> ExportRun:
        run = ExportRun(
            "upsell_uc", "interest_segments", snapshot, dict.fromkeys(INTEREST_SEGMENTS)
        )
        ExportHistory(workspace).store_members(
            [run],
            select_members_by_conditions(features, "customer_id", INTEREST_SEGMENTS),
        )
        return run

    last_week = RUN_TIME - 7 * DAY
    previous_run = store_segments(
        last_week,
        compute_customer_features(workspace.read, [INTEREST_COUNTS], [last_week]),
    )
    return export_changes(
        workspace,
        previous_run,
        store_segments(RUN_TIME, workspace.latest()),
        "email_csv",
    )


def _export(
    spark: SparkSession, data_dir: str, address: str, destination: str | None = None
) -> DataFrame:
    workspace = publish_latest(new_workspace(spark, data_dir))
    return ExportJob(
        workspace, address, destination=destination, snapshot=RUN_TIME
    ).run()
