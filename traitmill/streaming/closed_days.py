"""Finalized daily aggregates per customer, using Spark's built-in watermark and state store."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, window
from pyspark.sql.streaming import StreamingQuery

from traitmill.streaming.feed import ARRIVAL_ORDER, MAX_DELAY, with_watermark
from traitmill.streaming.job import WatermarkedJob
from traitmill.workspace import Workspace


class FinalizedDailyVisits(WatermarkedJob):
    """Appends the visit count and first arrival for each customer and UTC day once the daily window closes.

    A window closes when the latest valid visit is ``max_delay`` past its end. Spark then emits it, evicts its state and
    drops late rows for it in subsequent triggers; late rows for the same customer and day count as one dropped row.
    The cost of a trigger depends only on the new rows, which suits short trigger intervals.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str = "closed_days",
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(workspace, name, max_delay)
        self.days = self.tables.table("days")

    def start(self, visits: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        watermarked_visits = with_watermark(visits, self.max_delay)
        daily_aggregates = watermarked_visits.groupBy(
            "customer_id", window("visit_timestamp", "24 hours")
        ).agg(
            count("*").alias("visits"),
            F.min(struct(*ARRIVAL_ORDER, "url")).alias("first"),
        )
        output_df = daily_aggregates.selectExpr(
            "customer_id",
            "window.start AS window_start",
            "visits",
            "first.arrival_id AS first_arrival_id",
            "first.url AS first_url",
        )
        return [self.append_to(self.days, output_df, trigger)]

    def result(self) -> DataFrame:
        return self.days.read()
