"""Test that streaming jobs produce the same rows regardless of micro-batch boundaries and failures."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit

from tests.support import (
    NOW,
    TICK,
    assert_same_table,
    collect_sorted,
    count_shuffled_rows,
    run_duckdb,
)
from traitmill.bank import SCHEMAS
from traitmill.bank.browsing import product_groups
from traitmill.bank.definitions import EMAIL, VISIT_COUNTS
from traitmill.bank.mortgage_alert import build_mortgage_alert_rule
from traitmill.concurrency import run_concurrently
from traitmill.models.placeholder import PlaceholderScore
from traitmill.plans import streams_sql
from traitmill.plans.common import INTEREST_SEGMENTS, new_workspace, publish_latest
from traitmill.session import override_settings
from traitmill.sources.small_tables import literal_frame
from traitmill.streaming.alerts import AlertStream, AnyVisitAlerts, DailyVisitorScores
from traitmill.streaming.closed_days import FinalizedDailyVisits
from traitmill.streaming.counts import DailyProductCounts
from traitmill.streaming.earliest import EarliestVisits
from traitmill.streaming.feed import CUSTOMER_DAY_KEYS, FeedReplay
from traitmill.streaming.first_arrivals import FirstArrivals, LateRowAudit
from traitmill.streaming.landing import VisitIngestion
from traitmill.streaming.live_features import (
    LiveFeatures,
    PointInTimeEnrichment,
    SegmentEntries,
)

EXPECTED_SQL = {
    AlertStream: streams_sql.MORTGAGE_ALERT_STREAM,
    LateRowAudit: streams_sql.STREAM_LATE_ROW_REPORT,
    EarliestVisits: streams_sql.STREAM_FIRST_VISIT_PER_DAY,
    DailyProductCounts: streams_sql.STREAM_DAILY_PRODUCT_COUNTS,
    LiveFeatures: streams_sql.STREAM_FEATURE_UPSERT,
    SegmentEntries: streams_sql.STREAM_SEGMENT_ENTRIES,
    PointInTimeEnrichment: streams_sql.STREAM_POINT_IN_TIME_ENRICHMENT,
    DailyVisitorScores: streams_sql.KNOWN_VISITOR_DAYS,
}
# Four micro-batches: the first ends in the middle of one of the feed's batches, and the third is empty.
MICRO_BATCH_ID_SQL = "CASE WHEN batch_no * 1000 + arrival_id < 3450 THEN 0 WHEN batch_no < 7 THEN 1 ELSE 3 END"


def hour(offset):
    return NOW + timedelta(hours=offset)


def make_replay_feed(workspace, *batches):
    """Build a replay feed of mortgage page visits from batches of (customer_id, visit_timestamp) tuples."""
    visits = [
        (*visit, "/hypoteky", batch_no)
        for batch_no, batch in enumerate(batches, 1)
        for visit in batch
    ]
    rows = [(arrival_id, *visit) for arrival_id, visit in enumerate(visits)]
    return FeedReplay(
        literal_frame(workspace.spark, rows, SCHEMAS["web_visits_stream"]),
        workspace.raw.table("feed"),
    )


def collect_output_visits(job):
    return collect_sorted(job.result().select("customer_id", "visit_timestamp"))


@pytest.fixture(scope="module")
def jobs_after_repeats(spark, odd_dir):
    """Run each job on the dirty feed, replaying the first and last micro-batches to simulate crash recovery."""
    bank = publish_latest(new_workspace(spark, odd_dir))
    live_features = LiveFeatures(bank, VISIT_COUNTS, "2020-12-18")
    live_features.start_from(
        bank.read("web_visits").filter(col("visit_timestamp") < NOW)
    )
    jobs = [
        AlertStream(bank, build_mortgage_alert_rule()),
        LateRowAudit(bank),
        EarliestVisits(bank),
        DailyProductCounts(bank, product_groups(bank.read("bank_products"))),
        live_features,
        SegmentEntries(bank, INTEREST_SEGMENTS, NOW, ["customer_email"]),
        PointInTimeEnrichment(
            bank, "profile_features", ["snapshot_ts", "balance_czk", "risk_band"]
        ),
        DailyVisitorScores(bank, PlaceholderScore()),
    ]

    def process_batches(job):
        for batch_id in (0, 0, 1, 2, 3, 3):
            job.process(
                bank.read("web_visits_stream").filter(
                    f"{MICRO_BATCH_ID_SQL} = {batch_id}"
                ),
                batch_id,
            )

    run_concurrently(spark, *[partial(process_batches, job) for job in jobs])
    return {type(job): job for job in jobs}


@pytest.mark.parametrize("kind", EXPECTED_SQL)
def test_micro_batch_boundaries_and_replays_do_not_change_result(
    jobs_after_repeats, odd_dir, kind
):
    expected = run_duckdb(odd_dir, EXPECTED_SQL[kind])
    assert expected.num_rows > 0
    assert_same_table(
        jobs_after_repeats[kind].result().select(expected.column_names).toArrow(),
        expected,
    )


def test_watermark_boundary_is_exact_and_closed_day_state_is_evicted(odd_bank):
    job = FirstArrivals(odd_bank)
    first_batch = [(1, hour(36)), (1, hour(30)), (2, hour(1))]
    second_batch = [
        (3, hour(12)),
        (4, hour(12) + TICK),
        (2, hour(13)),
        (None, hour(200)),
    ]
    make_replay_feed(odd_bank, first_batch, second_batch, [(1, hour(199))]).play(job)
    assert collect_output_visits(job) == [
        (1, hour(36)),
        (1, hour(199)),
        (2, hour(1)),
        (4, hour(12) + TICK),
    ]
    assert collect_sorted(job.filter.seen.read().select(CUSTOMER_DAY_KEYS)) == [
        (1, hour(192))
    ]


def test_job_that_crashes_after_write_resumes_without_loss_or_duplicates(odd_bank):
    class CrashAfterWriteJob(FirstArrivals):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise OSError("cluster lost")

    feed = make_replay_feed(odd_bank, [(1, hour(1))], [(1, hour(2)), (2, hour(2))])
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        feed.play(CrashAfterWriteJob(odd_bank), 1)
    feed.play(resumed_job := FirstArrivals(odd_bank), 2)
    assert collect_output_visits(resumed_job) == [(1, hour(1)), (2, hour(2))]


def test_skip_to_end_applies_only_on_first_start(odd_bank):
    job = FirstArrivals(odd_bank)
    feed = make_replay_feed(odd_bank, [(1, hour(90))], [(1, hour(2))])
    for batch_no in (1, 2):
        feed.append_until(batch_no)
        job.skip_to_end(feed.stream())
    job.catch_up(feed.stream())
    assert collect_output_visits(job) == [(1, hour(2))]


def test_alert_stream_supports_custom_model_plain_visit_table_and_feature_refresh(
    spark, odd_bank
):
    visits_table = odd_bank.raw.table("live_visits")
    visits_table.replace(odd_bank.read("web_visits").limit(0))
    model = SQLTransformer(
        statement="SELECT *, if(customer_id = 3, 0D, 1D) AS score FROM __THIS__"
    )
    job = AlertStream(odd_bank, build_mortgage_alert_rule(model))
    first_batch = [
        (1, hour(2), "/"),
        (1, hour(1), "/hypoteky"),
        (2, hour(1), "/"),
        (3, hour(1), "/hypoteky"),
    ]
    second_batch = [
        (1, hour(9), "/hypoteky"),
        (2, hour(9), "/hypoteky"),
        (2, hour(25), "/hypoteky"),
    ]

    (query,) = job.start(visits_table.read_stream())
    try:
        for snapshot, rows in ((NOW, first_batch), (hour(24), second_batch)):
            publish_latest(odd_bank, snapshot, [EMAIL])
            visits_table.append(
                literal_frame(spark, rows, SCHEMAS["web_visits"]).coalesce(1)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = job.result().select("customer_id", "visit_timestamp", "snapshot_ts")
    assert collect_sorted(alerts_df) == [(1, hour(1), NOW), (2, hour(25), hour(24))]


def test_watermarked_alerts_drop_late_rows_and_evict_state(odd_bank):
    job = AnyVisitAlerts(
        publish_latest(odd_bank, definitions=[EMAIL]),
        build_mortgage_alert_rule(min_score=0),
    )
    feed = make_replay_feed(
        odd_bank,
        [(1, hour(30)), (1, hour(36))],
        [(1, hour(47)), (2, hour(11)), (3, hour(200))],
    )
    feed.play(job, 1)
    feed.append_until(2)
    (query,) = job.start(feed.stream(), availableNow=True)
    query.awaitTermination()
    assert collect_sorted(job.result().select(CUSTOMER_DAY_KEYS)) == [
        (1, hour(24)),
        (3, hour(192)),
    ]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_watermark_comes_from_previous_batches_and_late_visits_are_counted(odd_bank):
    job = AnyVisitAlerts(
        publish_latest(odd_bank, definitions=[EMAIL]),
        build_mortgage_alert_rule(min_score=0),
    )
    second_batch = [(2, hour(12)), (2, hour(11)), (3, hour(12.5)), (1, hour(100))]
    make_replay_feed(odd_bank, [(1, hour(36))], second_batch, [(2, hour(76))]).play(job)
    assert collect_sorted(job.result().select(CUSTOMER_DAY_KEYS)) == [
        (1, hour(24)),
        (1, hour(96)),
        (3, hour(0)),
    ]
    assert collect_sorted(job.dropped.read().select("watermark", "dropped_rows"))[
        1:
    ] == [(hour(12), 2), (hour(76), 1)]


def test_daily_window_accepts_rows_until_finalized(odd_bank):
    job = FinalizedDailyVisits(odd_bank)
    batches = (
        [(1, hour(5)), (2, hour(47))],
        [(1, hour(4)), (2, hour(48))],
        [(1, hour(3)), (3, hour(3)), (2, hour(72))],
    )
    make_replay_feed(odd_bank, *batches).play(job)
    assert collect_sorted(job.result().drop("first_url")) == [
        (1, hour(0), 2, 0),
        (2, hour(24), 1, 1),
    ]
    assert collect_sorted(job.dropped.read().select("watermark", "dropped_rows"))[
        1:
    ] == [(hour(23), 0), (hour(24), 2)]


def test_small_batch_with_large_state_shuffles_few_rows(spark, bank_of):
    customers_df = spark.range(20_000).selectExpr(
        "id AS arrival_id", "id AS customer_id", "'/hypoteky' AS url"
    )
    visits_df = customers_df.withColumns(
        {"visit_timestamp": lit(hour(1)), "batch_no": lit(1)}
    )
    profiles_df = customers_df.withColumns(
        dict.fromkeys(["snapshot_ts", "written_at"], lit(NOW))
    )
    bank = bank_of().with_inputs(
        bank_customers=customers_df, profile_features=profiles_df
    )
    bank.store().publish_latest(customers_df.select("customer_id"))
    live_features = LiveFeatures(bank, VISIT_COUNTS, hour(24))
    live_features.start_from(visits_df)
    jobs = [
        AlertStream(bank, build_mortgage_alert_rule()),
        EarliestVisits(bank),
        DailyProductCounts(bank, {"hypoteky": None}),
        live_features,
        PointInTimeEnrichment(bank, "profile_features", ["snapshot_ts"]),
    ]
    run_concurrently(spark, *[partial(job.process, visits_df, 0) for job in jobs[:3]])
    small_batch_df = literal_frame(
        spark,
        [(-n, n, hour(0), "/hypoteky", 2) for n in (5, 30_000)],
        SCHEMAS["web_visits_stream"],
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        for job in jobs:
            assert (
                0
                < count_shuffled_rows(spark, partial(job.process, small_batch_df, 1))
                < 100
            ), job


def test_watermarked_alerts_reject_delay_under_one_day(odd_bank):
    with pytest.raises(ValueError, match="less than a day"):
        AnyVisitAlerts(
            odd_bank, build_mortgage_alert_rule(), max_delay=timedelta(hours=23)
        )


def test_ingestion_never_rewrites_existing_files(odd_bank):
    job = VisitIngestion(odd_bank)
    feed = make_replay_feed(
        odd_bank, [(1, hour(1)), (None, None)], [(2, None), (2, hour(2))]
    )
    feed.play(job, 1)
    existing_files = set(job.visits.read().inputFiles())
    feed.play(job, 2)
    assert existing_files < set(job.visits.read().inputFiles())
    outcomes = collect_sorted(job.result().select("arrival_id", "outcome"))
    assert outcomes == list(enumerate(["stored", "no_customer", "no_time", "stored"]))
