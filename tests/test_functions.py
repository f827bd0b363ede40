"""Tests for the timestamp, trailing window, money and string helpers."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.support import NOW, TICK, days_ago, sort_rows, collect_sorted
from traitmill.functions.instants import (
    EPOCH,
    day_start,
    every_month,
    every_n_days,
    to_micros,
    parse_instant,
    parse_timeshift,
    utc_date,
)
from traitmill.functions.money import sum_money
from traitmill.functions.text import (
    matches_fully,
    lower_contains,
    quote_identifier,
    sql_string_literal,
)
from traitmill.functions.windows import TrailingWindow, register_window_functions
from traitmill.sources.small_tables import literal_frame

# The 60 days before NOW span the end of daylight saving time in the session time zone.
INSIDE_60_DAYS = {
    NOW + TICK: False,
    NOW: False,
    NOW - TICK: True,
    days_ago(60) + TICK: True,
    days_ago(60): False,
    None: None,
}


@pytest.mark.parametrize(
    "value",
    [
        "2020-12-12",
        "2020-12-12 01:00+01:00",
        date(2020, 12, 12),
        datetime(2020, 12, 12),
    ],
)
def test_timestamps_are_parsed_as_utc(value):
    assert parse_instant(value) == datetime(2020, 12, 12, tzinfo=UTC)


@pytest.mark.parametrize(
    "value",
    ["", " ", None, "12.12.2020", "2020-13-01", "2020-12-12; DROP TABLE x", 20201212],
)
def test_malformed_timestamps_are_rejected(value):
    with pytest.raises(ValueError, match="expected a timestamp"):
        parse_instant(value)


@pytest.mark.parametrize("value", ["", None, "1.5", 1.5, "7 days", True, "1_0"])
def test_non_integer_timeshifts_are_rejected(value):
    with pytest.raises(ValueError, match="whole days"):
        parse_timeshift(value)


@given(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)))
def test_timestamps_round_trip_through_iso_format_and_microseconds(instant):
    assert parse_instant(instant.isoformat()) == instant
    assert EPOCH + to_micros(instant) * TICK == instant


def test_snapshot_schedules():
    assert every_n_days(days_ago(14), 7, 3) == [days_ago(14), days_ago(7), NOW]
    assert every_month("2020-11-12", 3) == [days_ago(30), NOW, days_ago(-31)]
    with pytest.raises(ValueError, match="positive"):
        every_n_days(NOW, 0, 3)


@pytest.mark.parametrize(
    ("text", "hours", "label"),
    [
        (30, 720, "30d"),
        ("30 days", 720, "30d"),
        ("12h", 12, "12h"),
        ("1 week", 168, "1w"),
    ],
)
def test_supported_window_formats_are_parsed(text, hours, label):
    window = TrailingWindow.of(text)
    assert (window.length, window.label) == (timedelta(hours=hours), label)


@pytest.mark.parametrize("text", ["", "0d", "-3d", "1 month", "d"])
def test_malformed_windows_are_rejected(text):
    with pytest.raises(ValueError, match="expected a window"):
        TrailingWindow.of(text)


def test_window_bounds_are_exclusive_in_python_and_sql(spark):
    register_window_functions(spark)
    df = literal_frame(
        spark, [(ts, NOW) for ts in INSIDE_60_DAYS], "time timestamp, now timestamp"
    )
    window = TrailingWindow.of("60d")
    result_df = df.select(
        "time",
        window.holds("time", NOW).alias("in_python"),
        expr("is_time_window(now, time, '60 days') AS in_sql"),
        window.mask(lit(0), "time", col("now")).alias("masked"),
    )
    expected = [
        (ts, in_window, in_window, 0 if in_window else None)
        for ts, in_window in INSIDE_60_DAYS.items()
    ]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_sql_masks_preserve_falsy_values_of_every_type(spark):
    register_window_functions(spark)
    df = literal_frame(
        spark, [(NOW, NOW), (NOW - TICK, NOW)], "time timestamp, now timestamp"
    )
    values = {"string": "''", "long": "0L", "double": "0D", "boolean": "false"}
    masks = [
        f"time_windowed_{dtype}({value}, now, time, '1 hour') AS of_{dtype}"
        for dtype, value in values.items()
    ]
    assert collect_sorted(df.selectExpr(*masks)) == [
        (None, None, None, None),
        ("", 0, 0.0, False),
    ]


def test_day_truncation_uses_utc_including_before_epoch(spark):
    df = literal_frame(spark, zip([EPOCH - TICK, NOW - TICK, NOW]), "time timestamp")
    midnights = [EPOCH - timedelta(days=1), days_ago(1), NOW]
    days_df = df.select(
        day_start("time").alias("midnight"), utc_date("time").alias("day")
    )
    assert collect_sorted(days_df) == [
        (midnight, midnight.date()) for midnight in midnights
    ]


def test_sum_money_avoids_rounding_errors(spark):
    amounts = [
        ("refunded", 0.1),
        ("refunded", 0.2),
        ("refunded", -0.3),
        ("finer", 0.125),
        ("unknown", None),
    ]
    totals_df = (
        literal_frame(spark, amounts, "kind string, amount double")
        .groupBy("kind")
        .agg(sum_money(col("amount")))
    )
    assert collect_sorted(totals_df) == [
        ("finer", 0.125),
        ("refunded", 0.0),
        ("unknown", None),
    ]


def test_substring_match_is_literal_and_regex_match_is_anchored(spark):
    df = literal_frame(spark, zip([None, "A.B", "axb", "a.b\n"]), "text string")
    predicates = lower_contains("text", "a.b").alias("word"), matches_fully(
        col("text"), "a.b"
    ).alias("pattern")
    expected = [
        (None, None, None),
        ("A.B", True, False),
        ("a.b\n", True, False),
        ("axb", False, True),
    ]
    assert collect_sorted(df.select("text", *predicates)) == expected


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\", "`a.b`", "line\nbreak", "${spark.master}", "{x} :y"],
)
def test_sql_string_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(sql_string_literal(text)).first()[0] == text


def test_quote_identifier_handles_dots_and_backticks(spark):
    assert spark.range(1).selectExpr(f"id AS {quote_identifier('a.`b`+')}").columns == [
        "a.`b`+"
    ]
