"""Test spines, trailing sums and as-of joins against brute-force results under different range partitionings."""

import random

import pytest
from pyspark.sql.functions import col

from tests.support import NOW, TICK, days_ago, sort_rows, collect_sorted
from traitmill.operators.asof import AsOfTable, asof_join
from traitmill.operators.spine import Spine, build_spine
from traitmill.operators.timeline import MIN_RANGE_ROWS_SETTING
from traitmill.operators.trailing import Measure, events_in_window, trailing_sums
from traitmill.session import override_settings
from traitmill.sources.small_tables import literal_frame

RANGE_PARTITION_CONFIGS = {
    "one range": {},
    "many ranges": {MIN_RANGE_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 17},
    "three ranges, no broadcast": {
        MIN_RANGE_ROWS_SETTING: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}
EVENT_SCHEMA = "id bigint, time timestamp, value bigint"
WINDOW_DAYS = (1, 3)


def random_events(seed, count):
    """Generate events near window boundaries, with nulls, duplicates and a third of the rows under one hot key."""
    choice = random.Random(seed).choice
    timestamps = [
        None,
        *(
            days_ago(half_days / 2) + ticks * TICK
            for half_days in range(-2, 18)
            for ticks in (-1, 0, 0, 1)
        ),
    ]
    return [
        (
            choice([None, *range(20), *[0] * 10]),
            choice(timestamps),
            choice([None, 0, 1, 5, -5]),
        )
        for _ in range(count)
    ]


def reference_window_sums(events, entity, snapshot):
    """Return the expected window sums for one spine row, or ``None`` if its entity has no events as of the snapshot."""
    history = [
        (snapshot - ts, value)
        for entity_id, ts, value in events
        if entity_id == entity and ts and ts <= snapshot
    ]
    windows = [
        [
            value
            for age, value in history
            if value is not None and age and age.days < days
        ]
        for days in WINDOW_DAYS
    ]
    return [sum(values) if values else None for values in windows] if history else None


def assert_sums_equal_brute_force(spark, spine, keep_gaps):
    events = random_events(seed=1, count=400)
    measures = [Measure("sum_{time_window}", col("value"))]
    events_df = literal_frame(spark, events, EVENT_SCHEMA)
    sums_df = trailing_sums(
        spine, events_df, "time", measures, WINDOW_DAYS, keep_gaps=keep_gaps
    )
    expected = {
        key: reference_window_sums(events, *key) for key in collect_sorted(spine.rows)
    }
    if keep_gaps:
        assert collect_sorted(spine.restrict(sums_df)) == [
            (*key, *totals) for key, totals in expected.items() if totals
        ]
    else:
        zero_filled = [
            (*key, *(total or 0 for total in totals or (0, 0)))
            for key, totals in expected.items()
        ]
        assert (
            collect_sorted(spine.rows.join(sums_df, spine.keys, "left").fillna(0))
            == zero_filled
        )


@pytest.fixture(params=RANGE_PARTITION_CONFIGS)
def cuts(request, spark):
    with override_settings(spark, RANGE_PARTITION_CONFIGS[request.param]):
        yield


@pytest.mark.parametrize("keep_gaps", [True, False])
@pytest.mark.parametrize(
    "snapshots",
    [[NOW], [NOW, days_ago(2), days_ago(8)], [NOW, days_ago(0.5) + TICK]],
    ids=["one snapshot", "midnights", "irregular snapshots"],
)
def test_trailing_sums_at_shared_snapshots(spark, snapshots, keep_gaps):
    assert_sums_equal_brute_force(
        spark, Spine.at(spark.range(-2, 18), "id", *snapshots), keep_gaps
    )


@pytest.mark.usefixtures("cuts")
@pytest.mark.parametrize("keep_gaps", [True, False])
def test_trailing_sums_at_per_entity_snapshots(spark, keep_gaps):
    labels_df = literal_frame(spark, random_events(seed=2, count=150), EVENT_SCHEMA)
    assert_sums_equal_brute_force(
        spark, Spine.of_events(labels_df, "id", "time"), keep_gaps
    )


@pytest.mark.usefixtures("cuts")
def test_asof_join_equals_brute_force(spark):
    events = random_events(seed=3, count=300)
    rows = [row[:2] for row in random_events(seed=4, count=200)]
    history_df = literal_frame(spark, events, "id bigint, seen timestamp, value bigint")
    joined_df = asof_join(
        literal_frame(spark, rows, "id bigint, time timestamp"),
        "id",
        "time",
        AsOfTable(history_df, "seen", ["seen", "value"]),
        AsOfTable(
            history_df.withColumnRenamed("seen", "before"),
            "before",
            ["before"],
            strict=True,
        ),
    )

    def get_latest(entity, as_of, min_age):
        if entity is None or as_of is None:
            return None, None
        candidates = [
            (ts, value)
            for entity_id, ts, value in events
            if entity_id == entity and ts and ts + min_age <= as_of
        ]
        return sort_rows(candidates)[-1] if candidates else (None, None)

    assert collect_sorted(joined_df) == sort_rows(
        (*row, *get_latest(*row, 0 * TICK), get_latest(*row, TICK)[0]) for row in rows
    )


@pytest.mark.parametrize("shared", [True, False])
def test_events_in_window_equals_brute_force(spark, shared):
    events = random_events(seed=5, count=300)
    labels_df = literal_frame(spark, random_events(6, 80), EVENT_SCHEMA)
    spine = (
        Spine.at(labels_df, "id", NOW, days_ago(2))
        if shared
        else Spine.of_events(labels_df, "id", "time")
    )
    in_window_df = spine.restrict(
        events_in_window(
            spine, literal_frame(spark, events, EVENT_SCHEMA), "time", "3d"
        )
    )
    assert collect_sorted(
        in_window_df.select(*spine.keys, "time", "value")
    ) == sort_rows(
        (entity, snapshot, ts, value)
        for entity, snapshot in collect_sorted(spine.rows)
        for entity_id, ts, value in events
        if entity_id == entity and ts and ts < snapshot and (snapshot - ts).days < 3
    )


def test_asof_join_does_not_fill_nulls_from_older_rows(spark):
    history_df = literal_frame(
        spark, [(1, days_ago(2), 7), (1, days_ago(1), None)], EVENT_SCHEMA
    )
    left_df = literal_frame(spark, [(1, NOW)], "id bigint, asked timestamp")
    assert collect_sorted(
        asof_join(left_df, "id", "asked", AsOfTable(history_df, "time", ["value"]))
    ) == [(1, NOW, None)]


def test_asof_join_rejects_ambiguous_columns(spark):
    df = literal_frame(spark, [], EVENT_SCHEMA)
    with pytest.raises(ValueError, match="twice: value"):
        asof_join(df, "id", "time", AsOfTable(df, "time", ["value"]))


def test_timeshift_applies_only_to_spine_without_target(spark):
    entities_df = literal_frame(spark, [(1,), (1,), (None,)], "id bigint")
    target_rows = [
        (9, "sale", NOW),
        (9, "sale", NOW),
        (9, "Sale", days_ago(1)),
        (None, "sale", NOW),
        (1, "sale", None),
    ]
    targets_df = literal_frame(
        spark, target_rows, "id bigint, target_name string, target_ts timestamp"
    )
    assert collect_sorted(
        build_spine(entities_df, targets_df, "id", timestamp=NOW, timeshift="7").rows
    ) == [(1, days_ago(7))]
    assert collect_sorted(
        build_spine(
            entities_df, targets_df, "id", target="sale", timestamp=NOW, timeshift=7
        ).rows
    ) == [(9, NOW)]
