"""Plans that replay the recorded live feed through the streaming jobs.

Each feed batch is processed in one trigger. Between triggers, the job is stopped and resumed from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from traitmill.bank import get_bank_sources
from traitmill.bank.browsing import product_groups
from traitmill.bank.definitions import MORTGAGES, PRODUCT_DEFINITIONS, VISIT_COUNTS
from traitmill.bank.mortgage_alert import build_mortgage_alert_rule
from traitmill.concurrency import run_concurrently
from traitmill.functions.instants import parse_instant
from traitmill.models.propensity import TargetModels, load_model
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.plans.common import (
    INTEREST_COUNTS,
    INTEREST_FEATURES,
    INTEREST_SEGMENTS,
    MORTGAGE_TARGET,
    RUN_TIME,
    get_customer_ids,
    new_workspace,
    publish_latest,
)
from traitmill.streaming.alerts import (
    AlertStream,
    AnyVisitAlerts,
    DailyVisitorScores,
    backtest,
)
from traitmill.streaming.closed_days import FinalizedDailyVisits
from traitmill.streaming.counts import DailyProductCounts
from traitmill.streaming.earliest import EarliestVisits
from traitmill.streaming.feed import CUSTOMER_DAY_KEYS, FeedReplay
from traitmill.streaming.first_arrivals import FirstArrivals, LateRowAudit
from traitmill.streaming.job import StreamJob
from traitmill.streaming.landing import VisitIngestion
from traitmill.streaming.live_features import (
    LiveFeatures,
    PointInTimeEnrichment,
    SegmentEntries,
)
from traitmill.workspace import Workspace

REFRESH_AFTER_BATCH = 6
MORTGAGE_VISITS = INTEREST_FEATURES[MORTGAGES]


def mortgage_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a likely mortgage customer's first visit of the day is to a mortgage page."""
    alerts = _run_replay(
        AlertStream(
            publish_latest(new_workspace(spark, data_dir)), build_mortgage_alert_rule()
        )
    )
    return alerts.select(
        *CUSTOMER_DAY_KEYS,
        "visit_timestamp",
        "url",
        "customer_email",
        MORTGAGE_VISITS,
        "score",
    )


def mortgage_alert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run mortgage alerts with a feature refresh during a restart. Each alert includes the snapshot it used."""
    workspace = new_workspace(spark, data_dir)
    feed = _create_visit_replay(workspace)
    for snapshot, last_batch in (
        (RUN_TIME, REFRESH_AFTER_BATCH),
        (parse_instant("2020-12-16"), None),
    ):
        job = AlertStream(
            publish_latest(workspace, snapshot, [INTEREST_COUNTS]),
            build_mortgage_alert_rule(),
        )
        feed.play(job, last_batch)
    return job.result().select(
        *CUSTOMER_DAY_KEYS, "arrival_id", SNAPSHOT_COLUMN, MORTGAGE_VISITS, "score"
    )


def mortgage_alert_any_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on any mortgage-page visit by a likely mortgage customer, at most once per customer per day.

    A visit is dropped as late if it is at least 24 hours older than the latest mortgage-page visit in prior batches.
    """
    alerts = _run_replay(
        AnyVisitAlerts(
            publish_latest(new_workspace(spark, data_dir)), build_mortgage_alert_rule()
        )
    )
    return alerts.select(*CUSTOMER_DAY_KEYS, "customer_email", MORTGAGE_VISITS, "score")


def mortgage_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rule on all stored visits, comparing first-visit and any-visit alert counts by month."""
    read = get_bank_sources(spark, data_dir)
    return backtest(
        read("web_visits"), get_customer_ids(read), build_mortgage_alert_rule()
    )


def visit_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once and return the stored and rejected visits with each row's outcome."""
    return _run_replay(VisitIngestion(new_workspace(spark, data_dir)))


def stream_first_visit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's earliest visit per day, updating it when an earlier visit arrives late."""
    return _run_replay(EarliestVisits(new_workspace(spark, data_dir)))


def stream_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, late, duplicate (same customer and day) and retained rows in each feed batch."""
    return _run_replay(LateRowAudit(new_workspace(spark, data_dir)))


def stream_start_from_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by customer and day, skipping the three batches already in the source table at startup."""
    workspace = new_workspace(spark, data_dir)
    feed = _create_visit_replay(workspace)
    job = FirstArrivals(workspace)
    feed.append_until(3)
    job.skip_to_end(feed.stream())
    feed.play(job)
    return job.result().select(
        *CUSTOMER_DAY_KEYS, "arrival_id", "visit_timestamp", "url", "batch_no"
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visit count and first arrival for daily windows finalized by the watermark.

    A window is finalized once a batch contains a valid visit at least 24 hours past the window end.
    Rows for that window in subsequent batches are dropped as late.
    """
    return _run_replay(FinalizedDailyVisits(new_workspace(spark, data_dir)))


def stream_daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visit counts and exact distinct visitor counts for each bank product."""
    workspace = new_workspace(spark, data_dir)
    return _run_replay(
        DailyProductCounts(workspace, product_groups(workspace.read("bank_products")))
    )


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an upcoming snapshot's visit counts from history before the feed starts, then upsert from the feed."""
    workspace = new_workspace(spark, data_dir)
    job = LiveFeatures(workspace, VISIT_COUNTS, "2020-12-18")
    job.start_from(
        workspace.read("web_visits").filter(col("visit_timestamp") < RUN_TIME)
    )
    return _run_replay(job)


def stream_segment_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit that first qualified each customer for an interest segment they were not already in."""
    workspace = publish_latest(new_workspace(spark, data_dir))
    return _run_replay(
        SegmentEntries(
            workspace, INTEREST_SEGMENTS, since=RUN_TIME, attributes=["customer_email"]
        )
    )


def stream_point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live visit with the customer's balance and risk band as known at event time."""
    workspace = new_workspace(spark, data_dir)
    return _run_replay(
        PointInTimeEnrichment(
            workspace, "profile_features", [SNAPSHOT_COLUMN, "balance_czk", "risk_band"]
        )
    )


def stream_learned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a mortgage model on an earlier snapshot, then score each day's visitors with it."""
    workspace = new_workspace(spark, data_dir)
    model_name = "mortgage_within_90_days"
    models = TargetModels(workspace, MORTGAGE_TARGET, PRODUCT_DEFINITIONS)
    run_concurrently(
        spark,
        partial(
            models.train_propensity,
            model_name,
            parse_instant("2020-09-12"),
            horizon_days=90,
            first_time_only=False,
        ),
        partial(publish_latest, workspace, definitions=PRODUCT_DEFINITIONS),
    )
    return _run_replay(DailyVisitorScores(workspace, load_model(workspace, model_name)))


def _create_visit_replay(workspace: Workspace) -> FeedReplay:
    return FeedReplay(
        workspace.read("web_visits_stream"), workspace.raw.table("visit_feed")
    )


def _run_replay(job: StreamJob) -> DataFrame:
    _create_visit_replay(job.workspace).play(job)
    return job.result()
