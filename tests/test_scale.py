"""Test the physical plan properties that jobs need in order to scale to very large, skewed tables."""

import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import NOW, days_ago, collect_sorted
from traitmill.bank.definitions import TRANSACTION_SUMS, VISIT_COUNTS
from traitmill.features.backfill import backfill
from traitmill.features.compute import compute_filled_features
from traitmill.features.training import FeatureLookup, load_training_set
from traitmill.operators.skew import join_salted, join_skewed, with_group_min
from traitmill.operators.spine import Spine
from traitmill.operators.timeline import (
    TIME_COLUMN,
    MIN_RANGE_ROWS_SETTING,
    aggregate_events_asof,
)
from traitmill.operators.trailing import Measure, trailing_sums
from traitmill.plans import audiences, feature_frames, quality, streams
from traitmill.plans.common import (
    MORTGAGE_TARGET,
    compute_customer_features,
    build_all_targets_spine,
)
from traitmill.session import override_settings
from traitmill.sources.scratch import Scratch
from traitmill.sources.small_tables import literal_frame

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_RANGE_ROWS_SETTING: 1,
}
NUM_TASKS = 12


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Yield rows one minute apart, a third with one hot key and a third with null keys, with AQE disabled."""
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": NUM_TASKS,
    }
    with override_settings(spark, LARGE_SCALE_CONF | no_aqe_conf):
        key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 30 END AS key"
        yield spark.range(30_000, numPartitions=NUM_TASKS).selectExpr(
            "id", key_expr, f"id * 60000000 AS {TIME_COLUMN}"
        )


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("key", "time"),
    [
        ("key", TIME_COLUMN),
        ("key", "id % 60000000"),
        ("key", "0L"),
        ("if(id % 3 = 0, -1, id % 2500)", TIME_COLUMN),
    ],
    ids=[
        "hot and null keys",
        "a burst within a minute",
        "one instant",
        "thousands of equal keys",
    ],
)
def test_asof_aggregation_distributes_hot_key_across_tasks(skewed, key, time):
    df = skewed.selectExpr("id", f"{key} AS key", f"{time} AS {TIME_COLUMN}")
    assert (
        largest_task_share(aggregate_events_asof(df.drop("id"), df, "key", F.sum))
        < 2 / NUM_TASKS
    )


def test_point_in_time_lookups_push_down_time_filters(
    spark, odd_bank, capsys, monkeypatch
):
    backfill(odd_bank, NOW, 400, 2, definitions=["email"])
    captured_dfs = []
    materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda self, df: captured_dfs.append(df) or materialize(self, df),
    )
    compute_filled_features(
        build_all_targets_spine(odd_bank.read), odd_bank.read, [VISIT_COUNTS]
    )
    load_training_set(odd_bank, MORTGAGE_TARGET, [FeatureLookup("simple_features")])
    sums_plan, lookup_plan = (physical_plan(df, capsys) for df in captured_dfs)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(visit_timestamp.*GreaterThan\(visit_timestamp",
        sums_plan,
    )
    assert sums_plan.count("url:string") == 1 and "LeftSemi" in sums_plan
    assert (
        re.search(r"PartitionFilters: .*snapshot_day#\d+ <=", lookup_plan)
        and "LeftSemi" in lookup_plan
    )


def test_group_min_distributes_hot_key_across_tasks(skewed):
    assert (
        largest_task_share(
            with_group_min(skewed.dropna(), ["key"], "id", "least").filter("least >= 0")
        )
        < 2 / NUM_TASKS
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    lookup_df = spark.range(-1, 1_000).selectExpr("id AS key", "-id AS label")
    joined_df = join_salted(skewed.dropna(), lookup_df, ["key"], ["id"])
    assert joined_df.filter("label = -key").count() == 20_000
    assert largest_task_share(joined_df) < 2 / NUM_TASKS


def test_skew_join_distributes_null_keys_across_tasks(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS label")
    joined_df = join_skewed(skewed.filter("key IS DISTINCT FROM -1"), lookup_df, "key")
    assert largest_task_share(joined_df) < 2 / NUM_TASKS


def test_aqe_splits_hot_key_in_skew_join_with_aggregated_lookup(spark, skewed):
    lookup_df = (
        spark.range(3_000)
        .groupBy(expr("id % 1001 - 1 AS key"))
        .agg(F.max("id").alias("label"))
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with override_settings(spark, low_skew_threshold_conf):
        assert largest_task_share(skewed.dropna().join(lookup_df, "key")) >= 1 / 2
        assert (
            largest_task_share(join_skewed(skewed.dropna(), lookup_df, "key", "inner"))
            < 2 / NUM_TASKS
        )


def test_nightly_features_prune_scans_and_shuffle_each_input_once(
    spark, odd_bank, capsys
):
    with override_settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(compute_customer_features(odd_bank.read), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    assert (
        "ReadSchema: struct<customer_id:bigint,process_date:timestamp,amount_czk:double>"
        in plan
    )
    for time_column in ("visit_timestamp", "process_date"):
        assert re.search(
            rf"PushedFilters: .*LessThanOrEqual\({time_column}.*GreaterThan\({time_column}",
            plan,
        )


def test_multi_snapshot_sums_avoid_sorting_and_grouping_by_snapshot(
    spark, odd_bank, capsys
):
    spine = Spine.at(
        odd_bank.read("bank_customers"),
        "customer_id",
        *(days_ago(30 * n) for n in range(18)),
    )
    with override_settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(TRANSACTION_SUMS.frame(spine, odd_bank.read), capsys)
    assert not re.search(r"^Keys .*snapshot_ts|^\(\d+\) Sort", plan, re.MULTILINE)


def test_multi_snapshot_sums_widen_types_and_match_single_snapshot_sums(spark):
    rows = [
        (1, days_ago(age), Decimal("99.95"), 2**31 - 1, 0.5) for age in (0.5, 1.5, 2.5)
    ]
    events_df = literal_frame(
        spark,
        rows,
        "id bigint, time timestamp, exact decimal(4, 2), whole int, part float",
    )
    measures = [Measure(name, col(name)) for name in ("exact", "whole", "part")]
    single_snapshot_df, multi_snapshot_df = (
        trailing_sums(
            Spine.at(events_df, "id", *snapshots), events_df, "time", measures, ["3d"]
        )
        for snapshots in ([NOW], [days_ago(1), NOW])
    )
    assert multi_snapshot_df.dtypes[2:] == [
        ("exact", "decimal(24,2)"),
        ("whole", "bigint"),
        ("part", "double"),
    ]
    assert collect_sorted(multi_snapshot_df)[1:] == collect_sorted(single_snapshot_df)


@pytest.mark.parametrize(
    "plan",
    [
        feature_frames.transaction_sum_frame,
        feature_frames.point_in_time_lookup,
        feature_frames.recency_features,
        feature_frames.visit_session_features,
        quality.quality_checks_by_snapshot,
        audiences.segment_size_history,
        audiences.segment_threshold_sweep,
        streams.mortgage_alert_backtest,
    ],
)
def test_plans_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, capsys, plan
):
    with override_settings(spark, LARGE_SCALE_CONF):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python",
            physical_plan(plan(spark, odd_dir), capsys),
        )
