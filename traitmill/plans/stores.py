"""Plans for the feature store lifecycle: shared runs, cross-entity lookups, imports and retention."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StructField, TimestampType

from traitmill.bank import get_bank_sources
from traitmill.bank.behaviour import BEHAVIOUR_DEFINITIONS
from traitmill.bank.definitions import (
    ACCOUNT_CARD_SUMS,
    ACCOUNT_IDS,
    EMAIL,
    SPEND_FEATURES,
    TRANSACTION_SUMS,
    VISIT_COUNTS,
)
from traitmill.concurrency import run_concurrently
from traitmill.examples import SAVINGS_CAMPAIGN
from traitmill.features.retention import expire_history
from traitmill.features.run import LatestUpdateMode, run_features, store_features
from traitmill.features.tables import PartitionPeriod
from traitmill.features.training import FeatureLookup, load_training_set
from traitmill.functions.instants import every_month
from traitmill.functions.text import quote_identifier
from traitmill.operators.reshape import union_by_name
from traitmill.operators.skew import join_skewed
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.plans.common import (
    LOAN_EXPORT,
    MORTGAGE_TARGET,
    RUN_TIME,
    new_workspace,
    build_all_targets_spine,
)
from traitmill.segments.exports import ExportJob, with_attributes
from traitmill.segments.history import ExportHistory
from traitmill.sources.scratch import materialize
from traitmill.sources.warehouse import Warehouse
from traitmill.workflow import import_external_features, run_project

FUND_TARGET = "first_fund_purchase"
# Minimum browsing sessions before a meeting for a customer to count as well prepared.
PREPARED_SESSIONS = 3


def shared_store_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute a nightly run, a target run and the next nightly run in two parts, exporting after each.

    Returns each export's members. The first three are identical because only a complete nightly run updates
    the latest table.
    """
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    runs = [
        {"timestamp": RUN_TIME},
        {"target": MORTGAGE_TARGET},
        {"timestamp": "2020-12-13", "definitions": [TRANSACTION_SUMS]},
        {"timestamp": "2020-12-13", "definitions": [EMAIL, VISIT_COUNTS]},
    ]
    attributes = {"customer": ["customer_email", SPEND_FEATURES[0]]}
    exports = []
    for run_no, options in enumerate(runs, 1):
        run_features(workspace, **options)
        job = ExportJob(workspace, LOAN_EXPORT)
        job.run()
        stored_members = ExportHistory(workspace).members(job.identity)
        members = stored_members.select(
            lit(run_no).alias("run_no"), SNAPSHOT_COLUMN, "segment", "customer_id"
        )
        exports.append(materialize(with_attributes(workspace, members, attributes)))
    return union_by_name(exports)


def behaviour_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the behaviour features as of each advisor meeting, and flag customers who meet the session threshold."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    run_features(workspace, target="advisor_meeting", definitions=BEHAVIOUR_DEFINITIONS)
    store = workspace.store()
    join_keys = ["customer_id", SNAPSHOT_COLUMN]
    tables = [store.table(name).read() for name in store.table_names()]
    features = reduce(lambda left, right: left.join(right, join_keys), tables)
    spend_cols = [
        "max_amount",
        "median_amount",
        "categories",
        "online_share",
        "top_category",
    ]
    in_segment = (col("sessions") >= PREPARED_SESSIONS).alias("in_segment")
    return features.select(
        *join_keys,
        *spend_cols,
        "sessions",
        "days_since_payment",
        "accounts",
        in_segment,
    )


def project_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example project from its files, shifted back seven days, and return its custom exporter's output."""
    warehouse = Warehouse.temporary(spark)
    inputs = get_bank_sources(spark, data_dir)
    export = "savings: savings_leads"
    return run_project(
        SAVINGS_CAMPAIGN,
        warehouse,
        export,
        timestamp=RUN_TIME,
        timeshift=7,
        inputs=inputs,
    )


def account_store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import external account features and metadata, then add card spending features.

    Returns the stored metadata with each feature's non-null account count and, for numeric features, its sum.
    """
    workspace = new_workspace(spark, data_dir)
    import_external_features(workspace, workspace.read)
    run_features(workspace, timestamp=RUN_TIME, entity="account")
    store = workspace.store("account")

    def build_stats_struct(field: StructField) -> Column:
        value = col(quote_identifier(field.name))
        total = (
            coalesce(F.sum(value.cast("double")), lit(0))
            if isinstance(field.dataType, NumericType)
            else None
        )
        return struct(
            lit(field.name).alias("feature_name"),
            count(value).alias("accounts_with_value"),
            lit(total).cast("double").alias("value_total"),
        )

    latest = store.latest().drop(*ACCOUNT_IDS)
    stats_cols = [
        build_stats_struct(field)
        for field in latest.schema
        if not isinstance(field.dataType, TimestampType)
    ]
    feature_stats = latest.select(array(*stats_cols).alias("features")).select(
        inline("features")
    )
    metadata = (
        store.metadata()
        .drop("table_name")
        .withColumn("feature_tags", array_join("feature_tags", ","))
    )
    return metadata.join(feature_stats, "feature_name", "left")


def account_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set of account card spending and owner profiles as of each owner's first fund purchase."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    read = workspace.read
    monthly_spine = workspace.spine_at(*every_month(RUN_TIME, 13), entity="account")
    run_concurrently(
        spark,
        partial(
            store_features,
            workspace,
            monthly_spine,
            [ACCOUNT_CARD_SUMS],
            entity="account",
            latest=LatestUpdateMode.LATER,
        ),
        partial(
            workspace.store("customer").table("profile").upsert,
            read("profile_features"),
            version="written_at",
        ),
    )
    purchases = (
        workspace.project.entity("customer")
        .spine(read, FUND_TARGET)
        .rows.toDF("customer_id", "target_ts")
    )
    labels = join_skewed(
        read("account_features").select(*ACCOUNT_IDS), purchases, "customer_id", "inner"
    )
    lookups = [
        FeatureLookup(
            ACCOUNT_CARD_SUMS.table,
            ["card_sum_amount_in_last_30d"],
            "account",
            found_at="account_snapshot_ts",
        ),
        FeatureLookup(
            "profile",
            ["balance_czk", "risk_band"],
            "customer",
            key="customer_id",
            found_at="owner_snapshot_ts",
        ),
    ]
    return load_training_set(
        workspace, FUND_TARGET, lookups, labels=materialize(labels)
    )


def feature_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full profile history, then expire snapshots not needed by stored targets or recent lookups."""
    workspace = new_workspace(spark, data_dir, PartitionPeriod.MONTH)
    table = workspace.store().table("profile")
    table.upsert(workspace.read("profile_features"), version="written_at")
    return expire_history(
        table, "2021-09-01", protected=build_all_targets_spine(workspace.read)
    )
