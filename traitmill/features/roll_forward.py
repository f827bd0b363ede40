"""Incrementally update windowed sums from each night's new rows, without rescanning the event history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from traitmill.features.definition import FeatureDefinition
from traitmill.features.run import RunReport, store_features
from traitmill.features.tables import PartitionPeriod
from traitmill.features.windowed import WindowedSums
from traitmill.functions.instants import (
    DAY,
    Instant,
    day_start,
    to_micros,
    parse_instant,
    shift,
)
from traitmill.functions.windows import TrailingWindow
from traitmill.operators.reshape import union_by_name
from traitmill.sources.warehouse import Table
from traitmill.workspace import Workspace

_LOAD_COLUMN = "loaded_until"
_LOAD_FORMAT = "%Y%m%dT%H%M%S.%f"
_MONTH_COLUMN = "event_month"
# Sorts after every month, so the lookback filter never prunes this partition.
_ALL_TIME_PARTITION = "always"


def roll_forward(
    workspace: Workspace,
    definition: str | FeatureDefinition,
    snapshot: Instant,
    loaded_until: Instant,
    *,
    load_time: str = "loaded_at",
    entity: str | None = None,
) -> RunReport:
    """Add one midnight snapshot of a ``WindowedSums`` definition from rows loaded up to the ``loaded_until`` watermark.

    Only rows loaded since the previous run are read. They are aggregated per entity and day and written to a ledger
    table under the run's watermark; the snapshot is then computed from the ledger. Late-arriving rows therefore count
    toward later snapshots by event time without changing earlier ones, and rerunning any night is idempotent.

    Runs must be executed in watermark and snapshot order. The ledger is partitioned by event month, so only months
    within the longest window are scanned. The snapshot is validated and stored as in any other run, and is published
    to the latest table once the other definitions have also run for it.
    """
    entity_config = workspace.project.entity(entity)
    (definition,) = entity_config.choose_definitions([definition])
    sums, snapshot, loaded_until = (
        WindowedSums.of(definition),
        parse_instant(snapshot),
        parse_instant(loaded_until),
    )
    window_lengths = [TrailingWindow.of(window).length for window in sums.windows]
    if any(to_micros(value) % to_micros(DAY) for value in (snapshot, *window_lengths)):
        raise ValueError(
            "rolling forward needs snapshots at midnight UTC and windows of whole days"
        )

    ledger = workspace.operations.table(
        f"{entity_config.name}_{definition.name}_ledger"
    )
    watermark = loaded_until.strftime(_LOAD_FORMAT)
    new_events_df = workspace.read(sums.source).filter(
        _is_new(ledger, col(load_time), loaded_until)
    )
    window_start = snapshot - max(window_lengths)
    id_column = entity_config.id_column
    measures = {f"subtotal_{i}": measure for i, measure in enumerate(sums.measures())}
    subtotals_df = (
        new_events_df.filter(col(sums.time) > window_start)
        .groupBy(id_column, _daily_bucket(sums.time))
        .agg(*[F.sum(measure.value).alias(name) for name, measure in measures.items()])
        .withColumn(_MONTH_COLUMN, PartitionPeriod.MONTH.of_column(sums.time))
    )
    first_events_df = _new_first_events(
        ledger, new_events_df.select(id_column, sums.time), watermark
    )
    ledger.replace_partitions(
        union_by_name([subtotals_df, first_events_df]).withColumn(
            _LOAD_COLUMN, lit(watermark)
        ),
        _MONTH_COLUMN,
        _LOAD_COLUMN,
    )

    ledger_measures = [
        replace(measure, value=col(name)) for name, measure in measures.items()
    ]
    ledger_definition = replace(
        definition, compute=replace(sums, measures=lambda: ledger_measures)
    )
    ledger_df = ledger.read().filter(
        (col(_LOAD_COLUMN) <= watermark)
        & (col(_MONTH_COLUMN) >= PartitionPeriod.MONTH.of_instant(window_start))
    )
    spine = workspace.spine_at(snapshot, entity=entity)
    return store_features(
        workspace.with_inputs(**{sums.source: ledger_df}),
        spine,
        [ledger_definition],
        entity=entity,
    )


def _new_first_events(
    ledger: Table, new_events_df: DataFrame, watermark: str
) -> DataFrame:
    """Return each entity's first event time, unless a previous load recorded the same or an earlier time.

    Quality rules apply to all entities with an event, however old. These marker rows identify them and have no values.
    """
    id_column, time_column = new_events_df.columns
    first_events_df = (
        new_events_df.dropna()
        .groupBy(id_column)
        .agg(F.min(time_column).alias(time_column))
    )
    if ledger.exists():
        existing_df = ledger.read().filter(
            (col(_MONTH_COLUMN) == _ALL_TIME_PARTITION)
            & (col(_LOAD_COLUMN) < watermark)
        )
        join_condition = (col(id_column) == col("_id")) & (
            col("_time") <= col(time_column)
        )
        first_events_df = first_events_df.join(
            existing_df.select(id_column, time_column).toDF("_id", "_time"),
            join_condition,
            "anti",
        )
    return first_events_df.withColumn(_MONTH_COLUMN, lit(_ALL_TIME_PARTITION))


def _is_new(ledger: Table, loaded_at: Column, loaded_until: datetime) -> Column:
    """Build a predicate for rows loaded after the previous watermark and no later than ``loaded_until``."""
    watermarks = sorted(
        parse_instant(partition[_LOAD_COLUMN]) for partition in ledger.partitions()
    )
    if watermarks and loaded_until < watermarks[-1] and loaded_until not in watermarks:
        raise ValueError(
            f"rows loaded up to {watermarks[-1]} were already taken in; run nights in order"
        )
    within_watermark = loaded_at <= loaded_until
    previous_watermarks = [
        watermark for watermark in watermarks if watermark < loaded_until
    ]
    return (
        within_watermark & (loaded_at > previous_watermarks[-1])
        if previous_watermarks
        else within_watermark
    )


def _daily_bucket(time_column: str) -> Column:
    """Bucket timestamps to noon of their day. Exact midnight stays separate because window bounds are exclusive."""
    midnight = day_start(time_column)
    return (
        when(col(time_column) == midnight, midnight)
        .otherwise(shift(midnight, DAY / 2))
        .alias(time_column)
    )
