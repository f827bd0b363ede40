"""Streaming jobs for incremental feature updates, segment entry detection and point-in-time visit enrichment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull

from traitmill.features.definition import FeatureDefinition
from traitmill.features.run import LatestUpdateMode, store_features
from traitmill.features.windowed import WindowedSums
from traitmill.functions.instants import Instant, parse_instant
from traitmill.functions.text import quote_identifier, sql_string_literal
from traitmill.operators.asof import AsOfTable, asof_join
from traitmill.operators.reshape import explode_mentions, first_per_key
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.operators.trailing import trailing_sums
from traitmill.sources.scratch import Scratch
from traitmill.streaming.feed import ARRIVAL_ORDER
from traitmill.streaming.job import (
    MICRO_BATCH,
    MicroBatchJob,
    append_batch,
    exclude_previously_appended,
)
from traitmill.workspace import Workspace

_TOTALS_MARKER_FILE = "totals_of_batch.json"


class LiveFeatures(MicroBatchJob):
    """Incrementally updates the feature table of a ``WindowedSums`` definition for a future snapshot.

    Each micro-batch stages its customers' new totals, then applies them to the feature table. A retry reuses the
    staged totals to avoid double counting. Only the batch's customers are aggregated or shuffled;
    the snapshot's files are rewritten because Parquet does not support in-place updates.
    """

    def __init__(
        self,
        workspace: Workspace,
        definition: FeatureDefinition,
        snapshot: Instant,
        name: str = "live_features",
    ):
        super().__init__(workspace, name)
        self.totals = self.tables.table("totals")
        self.features = workspace.store().table(definition.table)
        self._definition = definition
        self._sums = WindowedSums.of(definition)
        self._snapshot = parse_instant(snapshot)
        self._spine = workspace.spine_at(snapshot)

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap all customers' features from events that predate the feed. Call once, before the first start."""
        history_workspace = self.workspace.with_inputs(
            **{self._sums.source: history_df}
        )
        store_features(
            history_workspace,
            self._spine,
            [self._definition],
            latest=LatestUpdateMode.NEVER,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.checkpoint.read_note(_TOTALS_MARKER_FILE) != batch_id:
            self.totals.replace(self._new_totals(batch_df))
            self.checkpoint.write_note(_TOTALS_MARKER_FILE, batch_id)
        self.features.update(self.totals.read(), self._snapshot)

    def result(self) -> DataFrame:
        return self.features.read_at(self._snapshot)

    def _new_totals(self, batch_df: DataFrame) -> DataFrame:
        sums, keys = self._sums, self._spine.keys
        increments_df = trailing_sums(
            self._spine,
            batch_df,
            sums.time,
            sums.measures(),
            sums.windows,
            keep_gaps=False,
        )
        columns = [
            quote_identifier(name) for name in increments_df.columns if name not in keys
        ]
        joined_df = (
            self.result().alias("stored").join(increments_df.alias("added"), keys)
        )
        return joined_df.selectExpr(
            *keys,
            *[
                f"stored.{name} + coalesce(added.{name}, 0) AS {name}"
                for name in columns
            ],
        )


class SegmentEntries(MicroBatchJob):
    """Emits, exactly once, the first visit at or after ``since`` that qualifies a customer for an interest segment.

    ``members`` maps each segment, named after the URL keyword that triggers it, to a SQL predicate on the latest table
    that identifies its current members. Each entry includes the given customer ``attributes``.
    """

    def __init__(
        self,
        workspace: Workspace,
        members: Mapping[str, str],
        since: Instant,
        attributes: Sequence[str] = (),
        name: str = "segment_entries",
    ):
        super().__init__(workspace, name)
        self.entries = self.tables.table("entries")
        self._members = members
        self._since = parse_instant(since)
        self._attributes = attributes

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["segment", "customer_id"]
        recent_df = batch_df.filter(
            isnotnull("customer_id") & (col("visit_timestamp") >= self._since)
        )
        matches_df = explode_mentions(
            recent_df, "url", list(self._members), "segment"
        ).drop("url")
        candidates_df = exclude_previously_appended(
            self.entries, first_per_key(matches_df, keys, ARRIVAL_ORDER), keys, batch_id
        )
        when_clauses = " ".join(
            f"WHEN {sql_string_literal(segment)} THEN {condition}"
            for segment, condition in self._members.items()
        )
        enriched_df = candidates_df.join(self.workspace.latest(), "customer_id")
        entries_df = enriched_df.filter(
            f"(CASE segment {when_clauses} END) IS NOT TRUE"
        )
        append_batch(
            self.entries,
            entries_df.select(
                *keys, "arrival_id", "visit_timestamp", *self._attributes
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.entries.read().drop(MICRO_BATCH)


class PointInTimeEnrichment(MicroBatchJob):
    """Appends every visit, enriched with the customer's feature ``columns`` as of the visit timestamp.

    The ``history_table`` input has ``snapshot_ts`` and ``written_at``. A row is available once both have passed. The
    as-of join picks the latest available snapshot and version, so a restatement never leaks into an earlier visit.
    The history is scanned once per micro-batch and filtered to the batch's customers.
    """

    def __init__(
        self,
        workspace: Workspace,
        history_table: str,
        columns: Sequence[str],
        name: str = "enrichment",
    ):
        super().__init__(workspace, name)
        self.enriched = self.tables.table("enriched")
        self._history = history_table
        self._columns = columns

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = batch_df.select("arrival_id", "customer_id", "visit_timestamp")
        version_columns = [SNAPSHOT_COLUMN, "written_at"]
        feature_history = AsOfTable(
            self.workspace.read(self._history),
            greatest(*version_columns),
            self._columns,
            rank_by=version_columns,
        )
        with Scratch(batch_df.sparkSession) as scratch:
            enriched_df = asof_join(
                visits,
                "customer_id",
                "visit_timestamp",
                feature_history,
                scratch=scratch,
            )
            append_batch(self.enriched, enriched_df, batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read().drop(MICRO_BATCH)
