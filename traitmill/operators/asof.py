"""As-of join: match each row to the history record in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from traitmill.functions.instants import EPOCH, time_span
from traitmill.functions.text import quote_identifier
from traitmill.operators.reshape import union_by_name
from traitmill.operators.timeline import TIME_COLUMN, aggregate_events_asof
from traitmill.sources.scratch import Scratch


@dataclass(frozen=True)
class AsOfTable:
    """A history table on the right side of an as-of join.

    A row can match at or after its ``time``, or only after it if ``strict``. The join selects the eligible row with
    the greatest ``rank_by`` values (by default the latest), breaking ties by the greatest ``columns`` values.
    """

    rows: DataFrame
    time: Column | str
    columns: Sequence[str]
    rank_by: Sequence[str] = ()
    strict: bool = False


def asof_join(
    df: DataFrame,
    join_key: str,
    time_col: str,
    *histories: AsOfTable,
    until: datetime | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add each history's ``columns`` to ``df``, as of each row's ``time_col``.

    Every input row is returned exactly once, with nulls in the new columns if it has no match. A history's values all
    come from a single row, so nulls are not forward-filled from older rows. All histories share one shuffle.
    They are scanned only up to the latest timestamp in ``df``; pass it as ``until`` to avoid computing it. Pass
    ``scratch`` to hold the intermediate table if it should be cleaned up afterwards.
    """
    output_cols = [
        *df.columns,
        *(name for history in histories for name in history.columns),
    ]
    if duplicate_cols := sorted(
        {name for name in output_cols if output_cols.count(name) > 1}
    ):
        raise ValueError(
            f"the as-of join would give these columns twice: {', '.join(duplicate_cols)}"
        )
    histories_by_alias = {
        f"_match_{index}": history for index, history in enumerate(histories)
    }
    until = until or (time_span(df, time_col) or [EPOCH])[-1]
    events = union_by_name(
        _history_to_events(history, join_key, alias, until)
        for alias, history in histories_by_alias.items()
    )
    joined_df = aggregate_events_asof(
        df.withColumn(TIME_COLUMN, unix_micros(time_col)),
        events,
        join_key,
        F.max,
        scratch=scratch,
    )
    history_exprs = [
        f"{alias}.{quote_identifier(name)} AS {quote_identifier(name)}"
        for alias, history in histories_by_alias.items()
        for name in history.columns
    ]
    return joined_df.selectExpr(*map(quote_identifier, df.columns), *history_exprs)


def _history_to_events(
    history: AsOfTable, join_key: str, alias: str, until: datetime
) -> DataFrame:
    """Pack each row into a struct that sorts by rank, so that a running maximum selects the top-ranked row."""
    rank = struct(*(history.rank_by or [history.time])).alias("_rank")
    effective_from = unix_micros(history.time) + int(history.strict)
    payload = struct(rank, *map(quote_identifier, history.columns))
    time_col = col(history.time) if isinstance(history.time, str) else history.time
    return history.rows.filter(time_col <= until).select(
        join_key, effective_from.alias(TIME_COLUMN), payload.alias(alias)
    )
