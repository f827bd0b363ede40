"""Test how jobs interact with the Spark session and cluster."""

import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NOW
from traitmill.concurrency import run_concurrently
from traitmill.session import PARQUET_TIMESTAMP_SETTINGS, override_settings
from traitmill.sources.scratch import SHARED_FOLDER_SETTING, get_shared_folder
from traitmill.streaming.landing import VisitIngestion
from traitmill.workflow import set_up


def cluster(settings):
    """Return a stub of a Spark session running on a YARN cluster."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_never_falls_back_to_local_folder():
    assert (
        get_shared_folder(cluster({SHARED_FOLDER_SETTING: "hdfs:///shared"})).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster({}))


def test_run_concurrently_waits_for_running_tasks_before_raising(spark):
    finished = []

    def fail():
        raise OSError("disk full")

    def write_slowly():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, write_slowly)
    assert finished


def test_set_up_writes_timestamp_statistics_and_restores_session_config(spark, bank_of):
    (setting,), bank = PARQUET_TIMESTAMP_SETTINGS, bank_of(web_visits=[(1, NOW, "/")])
    with override_settings(spark, {setting: "INT96"}):
        set_up(bank, bank.inputs)
        assert spark.conf.get(setting) == "INT96"
    (file,) = bank.raw.read("web_visits").inputFiles()
    assert pq.read_metadata(file).row_group(0).column(1).statistics.max == NOW


def test_streaming_job_stops_all_queries_when_one_fails(spark, odd_bank):
    class IngestionWithFailingQuery(VisitIngestion):
        def start(self, visits, **trigger):
            failing_df = visits.selectExpr("int(raise_error('cannot land')) AS value")
            return [
                *super().start(visits, **trigger),
                self.append_to(self.tables.table("failing"), failing_df, trigger),
            ]

    feed = odd_bank.raw.table("feed")
    feed.replace(odd_bank.read("web_visits_stream"))
    with pytest.raises(StreamingQueryException, match="cannot land"):
        IngestionWithFailingQuery(odd_bank).run(
            feed.read_stream(), processingTime="1 second"
        )
    assert spark.streams.active == []
