"""Live daily traffic per product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, to_date

from traitmill.operators.reshape import explode_mentions
from traitmill.sources.small_tables import literal_frame
from traitmill.streaming.feed import VISIT_DAY, get_visit_days, visit_day
from traitmill.streaming.job import (
    MicroBatchJob,
    append_batch,
    read_batch,
    find_previously_appended,
)
from traitmill.workspace import Workspace


class DailyProductCounts(MicroBatchJob):
    """Maintains visit counts and exact distinct visitor counts per UTC day and product.

    Late data is always accepted, so a state store would grow without bound. Visitors are stored in a table
    partitioned by day instead. Each micro-batch flags new visitors and appends only its deltas to ``counts``.
    """

    def __init__(
        self,
        workspace: Workspace,
        product_groups: Mapping[str, str | None],
        name: str = "product_counts",
    ):
        super().__init__(workspace, name)
        self.visitors = self.tables.table("visitors")
        self.counts = self.tables.table("counts")
        self._product_groups = product_groups

    def process(self, batch: DataFrame, batch_id: int) -> None:
        timestamped_visits = batch.filter(isnotnull("visit_timestamp"))
        product_visits = explode_mentions(
            timestamped_visits, "url", list(self._product_groups), "product"
        )
        visit_counts = product_visits.groupBy(
            visit_day(), "product", "customer_id"
        ).agg(count("*").alias("visits"))
        join_keys = [VISIT_DAY, "product", "customer_id"]
        existing_visitors = visit_counts.limit(0)
        if self.visitors.exists():
            lookup_filter = col(VISIT_DAY).isin(
                get_visit_days(timestamped_visits)
            ) & col("is_new")
            existing_visitors = find_previously_appended(
                self.visitors, visit_counts, join_keys, batch_id, lookup_filter
            )
        flagged_visitors = visit_counts.join(
            existing_visitors.select(*join_keys, lit(False).alias("is_new")),
            join_keys,
            "left",
        )
        append_batch(
            self.visitors,
            flagged_visitors.fillna({"is_new": True}),
            batch_id,
            partition_by=[VISIT_DAY],
        )

        count_deltas = (
            read_batch(self.visitors, batch_id)
            .groupBy(VISIT_DAY, "product")
            .agg(
                F.sum("visits").alias("visits"),
                expr("sum(if(customer_id IS NULL, visits, 0)) AS anonymous_visits"),
                expr("count_if(is_new AND customer_id IS NOT NULL) AS visitors"),
            )
        )
        append_batch(self.counts, count_deltas, batch_id)

    def result(self) -> DataFrame:
        spark = self.workspace.spark
        groups = literal_frame(
            spark, self._product_groups.items(), "product string, product_group string"
        )
        counts = (
            self.counts.read()
            .join(groups, "product")
            .withColumn("visit_date", to_date(VISIT_DAY))
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("visits", "anonymous_visits", "visitors")
        ]
        return counts.groupBy("visit_date", *groups.columns).agg(*sum_exprs)
