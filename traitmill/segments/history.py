"""Membership history and log of all export runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, count_if

from traitmill.functions.text import fingerprint, quote_identifier
from traitmill.sources.small_tables import literal_frame
from traitmill.workspace import Workspace

RUN_ID = "run_id"
RUN_COLUMNS = (RUN_ID, "use_case", "export_name", "destination", "snapshot_ts")

_SEGMENTS_SCHEMA = (
    "run_id string, use_case string, export_name string, destination string, snapshot_ts timestamp, "
    "segment string, name string"
)
_LOG_SCHEMA = f"{_SEGMENTS_SCHEMA}, member_rows bigint, distinct_ids map<string, bigint>, rows_with map<string, bigint>"


@dataclass(frozen=True)
class ExportRun:
    """One run of an export for one feature snapshot. ``segments`` maps each segment to its display name."""

    use_case: str
    export_name: str
    snapshot: datetime | None
    segments: Mapping[str, str | None]
    destination: str | None = None

    @property
    def run_id(self) -> str:
        """A deterministic id shared by all attempts of this run, which makes retries idempotent."""
        return fingerprint(
            self.use_case, self.export_name, self.destination, self.snapshot
        )

    @property
    def label(self) -> tuple:
        """This run's values for ``RUN_COLUMNS``."""
        return (
            self.run_id,
            self.use_case,
            self.export_name,
            self.destination,
            self.snapshot,
        )


class SegmentStats(NamedTuple):
    """A segment's row count, distinct count per id column, and count of non-null, non-empty values per attribute."""

    member_rows: int
    distinct_ids: dict[str, int]
    rows_with: dict[str, int]


def build_run_segments(spark: SparkSession, runs: Sequence[ExportRun]) -> DataFrame:
    """Build one row per run and segment, with the ``RUN_COLUMNS``, ``segment`` and its display ``name``.

    Spark knows this DataFrame's size and broadcasts it when it is small, which avoids shuffling members by segment.
    """
    rows = [
        (*run.label, segment, name)
        for run in runs
        for segment, name in run.segments.items()
    ]
    return literal_frame(spark, rows, _SEGMENTS_SCHEMA)


class ExportHistory:
    """The ``segments`` and ``export_log`` tables, partitioned by run.

    A run writes only its own partitions, and a retry overwrites them. The log is written last, so a run without log
    rows did not finish.
    """

    def __init__(self, workspace: Workspace):
        self.members_table = workspace.segments.table("segments")
        self.log_table = workspace.segments.table("export_log")
        self._id_columns = [
            entity.id_column for entity in workspace.project.entities.values()
        ]
        self._spark = workspace.spark

    def members(self, *runs: ExportRun) -> DataFrame:
        """Return the stored members of the given runs."""
        return self.members_table.read().filter(
            col(RUN_ID).isin([run.run_id for run in runs])
        )

    def store_members(self, runs: Sequence[ExportRun], members_df: DataFrame) -> None:
        """Store each member's ``segment`` and ids under every run that includes the segment.

        A previous attempt's members are kept until the new ones are fully written, or the retry is known to be empty.
        """
        retried_runs = {
            run.run_id
            for run in runs
            if self.members_table.partitions(**{RUN_ID: run.run_id})
        }
        columns = ["segment", *self._ids_of(members_df)]
        joined_df = members_df.select(columns).join(
            build_run_segments(self._spark, runs), "segment"
        )
        nonempty_runs = (
            {run_id for (run_id,) in joined_df.select(RUN_ID).distinct().collect()}
            if retried_runs
            else set()
        )
        self.members_table.replace_partitions(
            joined_df.select(*RUN_COLUMNS, *columns), RUN_ID
        )
        for run_id in retried_runs - nonempty_runs:
            self.members_table.empty_partition(RUN_ID, run_id)

    def measure(
        self, audience_df: DataFrame, attributes: Sequence[str] = ()
    ) -> Mapping[str, SegmentStats]:
        """Compute per-segment statistics for the log. Segments missing from ``audience_df`` default to zero counts."""
        id_columns = self._ids_of(audience_df)
        counts_df = audience_df.groupBy("segment").agg(
            count("*"),
            array(*[count_distinct(name) for name in id_columns]),
            array(
                *[
                    count_if(col(quote_identifier(name)).cast("string") != "")
                    for name in attributes
                ]
            ),
        )
        stats = defaultdict(
            lambda: SegmentStats(
                0, dict.fromkeys(id_columns, 0), dict.fromkeys(attributes, 0)
            )
        )
        for segment, row_count, distinct_counts, nonempty_counts in counts_df.collect():
            per_id = dict(zip(id_columns, distinct_counts, strict=True))
            per_attribute = dict(zip(attributes, nonempty_counts, strict=True))
            stats[segment] = SegmentStats(row_count, per_id, per_attribute)
        return stats

    def log(self, runs: Sequence[ExportRun], stats: Mapping[str, SegmentStats]) -> None:
        """Write one log row per run and segment, including empty segments, with the statistics from ``measure``."""
        rows = [
            (*run.label, key, name, *stats[key])
            for run in runs
            for key, name in run.segments.items()
        ]
        self.log_table.replace_partitions(
            literal_frame(self._spark, rows, _LOG_SCHEMA).coalesce(1), RUN_ID
        )

    def _ids_of(self, members_df: DataFrame) -> list[str]:
        return [name for name in self._id_columns if name in members_df.columns]
