"""Score live visitors with a model, alert on likely interest, and backtest alert rules on historical data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from traitmill.functions.instants import DAY, day_start, utc_date
from traitmill.operators.skew import NUM_SALTS
from traitmill.streaming.feed import (
    CUSTOMER_DAY_KEYS,
    MAX_DELAY,
    VISIT_DAY,
    get_visit_days,
    is_valid_visit,
    visit_day,
    with_watermark,
)
from traitmill.streaming.first_arrivals import FirstArrivalFilter
from traitmill.streaming.job import (
    MICRO_BATCH,
    MicroBatchJob,
    WatermarkedJob,
    append_batch,
    exclude_previously_appended,
)
from traitmill.workspace import Workspace


@dataclass(frozen=True)
class AlertRule:
    """Alert when a visit's URL contains ``page_word`` (case-sensitive) and the customer scores at least ``min_score``.

    ``model`` is any transformer that adds a ``score`` column to a DataFrame of customer features.
    """

    model: Transformer
    page_word: str
    min_score: float

    @property
    def on_page(self) -> Column:
        """Whether a visit's URL matches the rule."""
        return col("url").contains(self.page_word)

    def likely(self, customers: DataFrame) -> DataFrame:
        """Add ``score`` to the customer features and return the rows that meet ``min_score``."""
        return self.model.transform(customers).filter(col("score") >= self.min_score)


class AlertStream(MicroBatchJob):
    """Joins each customer's first visit of the day with their latest features, scores it and appends the alerts.

    A customer who opens a non-matching page first raises no alert that day; ``backtest`` measures these missed alerts.
    The latest feature table is reloaded for every micro-batch, so refreshed features take effect immediately.
    """

    def __init__(
        self,
        workspace: Workspace,
        rule: AlertRule,
        name: str = "alerts",
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(workspace, name)
        self.filter = FirstArrivalFilter(self, max_delay)
        self.alerts = self.tables.table("alerts")
        self._rule = rule

    def process(self, batch: DataFrame, batch_id: int) -> None:
        matching_visits = self.filter.apply(batch, batch_id).kept.filter(
            self._rule.on_page
        )
        append_batch(
            self.alerts,
            self._rule.likely(
                matching_visits.join(self.workspace.latest(), "customer_id")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(MICRO_BATCH)


class AnyVisitAlerts(WatermarkedJob):
    """Alerts once per customer and UTC day on any visit that matches the rule, even if it is not their first.

    Any matching visit can raise the alert, so Spark's built-in watermark, state store and stream-static join
    are sufficient. The latest feature table is loaded at startup: stop the job to refresh it.
    A visit is dropped and counted as late if it is at least ``max_delay`` older than the latest matching visit in
    any earlier trigger, at millisecond precision.
    """

    def __init__(
        self,
        workspace: Workspace,
        rule: AlertRule,
        name: str = "any_visit_alerts",
        max_delay: timedelta = MAX_DELAY,
    ):
        if max_delay < DAY:
            raise ValueError(
                "with a delay of less than a day, a customer would be forgotten before their day is over"
            )
        super().__init__(workspace, name, max_delay)
        self.alerts = self.tables.table("alerts")
        self._rule = rule

    def start(self, visits: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        matching_visits = with_watermark(
            visits.filter(self._rule.on_page), self.max_delay
        )
        salt = pmod(xxhash64(*visits.columns), lit(NUM_SALTS)).alias("salt")
        window_start = day_start("visit_timestamp").alias("window_start")
        salted_visits = matching_visits.select(
            "customer_id", window_start, "visit_timestamp", salt
        )
        # Streaming deduplication has no map-side combine, so run a salted pass first to reduce skew from hot keys.
        partially_deduplicated = salted_visits.dropDuplicatesWithinWatermark(
            [*CUSTOMER_DAY_KEYS, "salt"]
        )
        customer_days = partially_deduplicated.dropDuplicatesWithinWatermark(
            CUSTOMER_DAY_KEYS
        ).select(CUSTOMER_DAY_KEYS)
        alerts = self._rule.likely(
            customer_days.join(self.workspace.latest(), "customer_id")
        )
        return [self.append_to(self.alerts, alerts, trigger)]

    def result(self) -> DataFrame:
        return self.alerts.read()


class DailyVisitorScores(MicroBatchJob):
    """Scores every known customer once for each UTC day on which they visit, however late the visit arrives."""

    def __init__(
        self, workspace: Workspace, model: Transformer, name: str = "visitor_scores"
    ):
        super().__init__(workspace, name)
        self.scores = self.tables.table("scores")
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        visits = batch.filter(is_valid_visit())
        customer_days = visits.select("customer_id", visit_day()).distinct()
        unscored = exclude_previously_appended(
            self.scores,
            customer_days,
            customer_days.columns,
            batch_id,
            col(VISIT_DAY).isin(get_visit_days(visits)),
        )
        scored = self._model.transform(
            unscored.join(self.workspace.latest(), "customer_id")
        )
        append_batch(
            self.scores,
            scored.select(*customer_days.columns, "score"),
            batch_id,
            partition_by=[VISIT_DAY],
        )

    def result(self) -> DataFrame:
        return self.scores.read().select(
            "customer_id", to_date(VISIT_DAY).alias("visit_date"), "score"
        )


def backtest(visits: DataFrame, customers: DataFrame, rule: AlertRule) -> DataFrame:
    """Return monthly counts of customer-days and of the alerts that first-visit and any-visit alerting would raise.

    ``customers`` has one row per known customer, with the features that the model needs. Ties on visit timestamp
    are broken by ascending URL.
    """
    valid_visits = visits.filter(is_valid_visit())
    customer_days = valid_visits.groupBy(
        "customer_id", utc_date("visit_timestamp").alias("day")
    ).agg(
        F.min(struct("visit_timestamp", isnull("url"), "url"))
        .getField("url")
        .alias("url"),
        bool_or(rule.on_page).alias("any_on_page"),
    )
    customer_days = customer_days.withColumn("first_on_page", rule.on_page).withColumn(
        "month_start", trunc("day", "month")
    )
    scored = rule.model.transform(customers).select(
        "customer_id", (col("score") >= rule.min_score).alias("likely")
    )
    scored_customer_days = customer_days.join(scored, "customer_id")
    return scored_customer_days.groupBy("month_start").agg(
        count("*").alias("customer_days"),
        count_if(col("likely") & col("first_on_page")).alias("alerts_first_visit"),
        count_if(col("likely") & col("any_on_page")).alias("alerts_any_visit"),
    )
