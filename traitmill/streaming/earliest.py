"""Each customer's earliest visit per UTC day, by event time rather than arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from traitmill.functions.instants import DAY, day_start, shift
from traitmill.operators.reshape import first_per_key, union_by_name
from traitmill.streaming.feed import (
    VISIT_DAY,
    get_visit_days,
    is_valid_visit,
    visit_day,
)
from traitmill.streaming.job import (
    MICRO_BATCH,
    MicroBatchJob,
    append_batch,
    find_previously_appended,
)
from traitmill.workspace import Workspace

_DEDUP_KEYS = ["customer_id", VISIT_DAY]
_ORDER_COLUMNS = ["visit_timestamp", "arrival_id"]


class EarliestVisits(MicroBatchJob):
    """Tracks each customer's earliest visit per day, however late it arrives.

    The ``earliest`` table is the only state. A micro-batch appends a visit only if its key is new or it precedes
    the stored visit, so a late row adds at most one row; ``result`` excludes superseded rows.
    """

    def __init__(self, workspace: Workspace, name: str = "earliest_visits"):
        super().__init__(workspace, name)
        self.earliest = self.tables.table("earliest")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_visits = batch.filter(is_valid_visit())
        visits = valid_visits.select(
            "customer_id", "arrival_id", "visit_timestamp", "url", visit_day()
        )
        updates = first_per_key(visits, _DEDUP_KEYS, _ORDER_COLUMNS)
        if self.earliest.exists():
            existing_visits = find_previously_appended(
                self.earliest,
                updates,
                _DEDUP_KEYS,
                batch_id,
                col(VISIT_DAY).isin(get_visit_days(valid_visits)),
            )
            updates = first_per_key(
                union_by_name([updates, existing_visits]), _DEDUP_KEYS, _ORDER_COLUMNS
            ).filter(isnull(MICRO_BATCH))
        append_batch(self.earliest, updates, batch_id, partition_by=[VISIT_DAY])

    def result(self) -> DataFrame:
        window_start = day_start("visit_timestamp")
        window_bounds = [
            window_start.alias("window_start"),
            shift(window_start, DAY).alias("window_end"),
        ]
        earliest_visits = first_per_key(
            self.earliest.read(), _DEDUP_KEYS, _ORDER_COLUMNS
        )
        return earliest_visits.select(
            "customer_id", *window_bounds, "arrival_id", "visit_timestamp", "url"
        )
