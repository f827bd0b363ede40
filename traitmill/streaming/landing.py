"""Streaming ingestion of the live feed into append-only tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from traitmill.streaming.feed import is_valid_visit
from traitmill.streaming.job import StreamJob
from traitmill.workspace import Workspace


class VisitIngestion(StreamJob):
    """Appends valid visits to ``visits``, and rows missing a customer ID or timestamp to ``rejects`` with a reason."""

    def __init__(self, workspace: Workspace, name: str = "landing"):
        super().__init__(workspace, name)
        self.visits = self.tables.table("visits")
        self.rejects = self.tables.table("rejects")

    def start(self, visits: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        reject_reason = when(isnull("customer_id"), "no_customer").when(
            isnull("visit_timestamp"), "no_time"
        )
        rejected_df = visits.withColumn("outcome", reject_reason).filter(
            ~is_valid_visit()
        )
        return [
            self.append_to(self.visits, visits.filter(is_valid_visit()), trigger),
            self.append_to(self.rejects, rejected_df, trigger),
        ]

    def result(self) -> DataFrame:
        return (
            self.visits.read()
            .withColumn("outcome", lit("stored"))
            .unionByName(self.rejects.read())
        )
