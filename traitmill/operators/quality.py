"""Data quality rules, evaluated in a single pass over a DataFrame."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from traitmill.functions.text import matches_fully, quote_identifier

RESULT_SCHEMA = "feature_name string, metric string, metric_value double, rows_checked bigint, passed boolean"


def _percent(condition: Column) -> Column:
    return try_divide(count_if(condition) * 100, count("*"))


_METRICS: dict[str, Callable[[Column, str | None], Column]] = {
    "missing_count": lambda value, _: count_if(value.isNull()),
    "missing_percent": lambda value, _: _percent(value.isNull()),
    "invalid_count": lambda value, pattern: count_if(~matches_fully(value, pattern)),
    "invalid_percent": lambda value, pattern: _percent(~matches_fully(value, pattern)),
    "avg": lambda value, _: avg(value),
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
    "sum": lambda value, _: F.sum(value),
}
_NEGATED_OPERATORS = {"<": ">=", "<=": ">", ">": "<=", ">=": "<", "=": "!=", "!=": "="}
_RULE_PATTERN = re.compile(
    r"(?P<fail>fail when )?(?P<metric>\w+)\((?P<feature>.+)\) ?(?P<is>[<>!=]+) ?(?P<limit>-?[0-9.]+)%?"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A data quality rule that passes when ``metric(feature) <comparison> threshold`` holds.

    The ``invalid_*`` metrics count values that do not fully match ``valid_pattern``. Nulls are missing, not invalid.
    """

    metric: str
    feature: str
    comparison: str
    threshold: float
    valid_pattern: str | None = None

    def __post_init__(self) -> None:
        if self.metric not in _METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {', '.join(_METRICS)}"
            )
        if self.comparison not in _NEGATED_OPERATORS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; choose from {' '.join(_NEGATED_OPERATORS)}"
            )
        if self.metric.startswith("invalid") and self.valid_pattern is None:
            raise ValueError(f"{self.metric} of {self.feature} needs a valid_pattern")

    @classmethod
    def parse(cls, text: str, valid_pattern: str | None = None) -> Rule:
        """Read what must hold, ``"missing_percent(x) < 5%"``, or what must not, ``"fail when avg(x) < 5000"``."""
        match = _RULE_PATTERN.fullmatch(text.strip())
        if not match:
            raise ValueError(
                f"expected a rule such as 'missing_percent(x) < 5%', got {text!r}"
            )
        comparison = (
            _NEGATED_OPERATORS.get(match["is"], match["is"])
            if match["fail"]
            else match["is"]
        )
        return cls(
            match["metric"],
            match["feature"],
            comparison,
            float(match["limit"]),
            valid_pattern,
        )

    def measure(self) -> Column:
        """Return the aggregate expression for this rule's metric."""
        return _METRICS[self.metric](
            col(quote_identifier(self.feature)), self.valid_pattern
        ).cast("double")

    def passes(self, metric_col: str) -> Column:
        """Return a boolean expression that checks ``metric_col`` against the threshold."""
        return expr(f"{metric_col} {self.comparison} {self.threshold}D")


def check(
    df: DataFrame, rules: Sequence[Rule], groups: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``rules`` and return one ``RESULT_SCHEMA`` row per rule.

    A metric that is undefined for lack of values is null, as is its ``passed``. If ``groups``, a DataFrame of key
    columns, is given, the rules are evaluated per group, including groups with no data.
    """
    group_cols = groups.columns if groups is not None else []
    rules_by_alias = {f"_metric_{index}": rule for index, rule in enumerate(rules)}
    metrics = [rule.measure().alias(alias) for alias, rule in rules_by_alias.items()]
    metrics_df = df.groupBy(*group_cols).agg(count("*").alias("_rows"), *metrics)
    if groups is not None:
        count_cols = [
            "_rows",
            *(
                alias
                for alias, rule in rules_by_alias.items()
                if rule.metric.endswith("_count")
            ),
        ]
        metrics_df = groups.join(metrics_df, group_cols, "left").fillna(0, count_cols)
    results = [
        struct(
            lit(rule.feature).alias("feature_name"),
            lit(rule.metric).alias("metric"),
            col(alias).alias("metric_value"),
            col("_rows").alias("rows_checked"),
            rule.passes(alias).alias("passed"),
        )
        for alias, rule in rules_by_alias.items()
    ]
    return metrics_df.select(*group_cols, inline(array(*results)))


def log_outcome(result: Row) -> None:
    """Log one result row from ``check``, as a warning if the rule did not pass."""
    level, outcome = (
        (logging.INFO, "passed") if result.passed else (logging.WARNING, "did not pass")
    )
    logger.log(
        level,
        "%s(%s) is %s and %s",
        result.metric,
        result.feature_name,
        result.metric_value,
        outcome,
    )


def summarise_validity(df: DataFrame, rule: Rule) -> DataFrame:
    """Summarise a validity rule in one row: ``row_count``, ``missing_count``, ``invalid_count`` and ``passed``."""
    value = col(quote_identifier(rule.feature))
    counts = [
        _METRICS[name](value, rule.valid_pattern).alias(name)
        for name in ("missing_count", "invalid_count")
    ]
    metrics_df = df.select(
        count("*").alias("row_count"), *counts, rule.measure().alias("_metric")
    )
    return metrics_df.withColumn("passed", rule.passes("_metric")).drop("_metric")


def get_failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows whose value is null or fails the rule's pattern, with ``reason`` 'missing' or 'invalid'."""
    value = col(quote_identifier(rule.feature))
    reason = when(value.isNull(), "missing").otherwise("invalid")
    return df.filter(
        value.isNull() | ~matches_fully(value, rule.valid_pattern)
    ).withColumn("reason", reason)
