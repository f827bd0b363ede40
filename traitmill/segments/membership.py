"""Segment membership, defined by SQL or by a table of range rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, forall, get, lit

from traitmill.features.store import latest_table_name
from traitmill.functions.text import quote_identifier, sql_string_literal
from traitmill.operators.reshape import union_by_name
from traitmill.project import Segment, choose
from traitmill.sources.inputs import run_sql
from traitmill.sources.small_tables import literal_array
from traitmill.workspace import Workspace


def select_members_by_sql(
    workspace: Workspace, segments: Sequence[Segment]
) -> DataFrame:
    """Union all segment queries into ``segment`` and id columns. Ids that a query does not select are null."""
    entities = workspace.project.entities.values()
    entity_by_table = {
        latest_table_name(entity.name): entity.name for entity in entities
    }

    def read_latest(table: str) -> DataFrame:
        return workspace.latest(choose(entity_by_table, table, "latest table"))

    def select_members(segment: Segment) -> DataFrame:
        result_df = run_sql(workspace.spark, segment.query, read_latest)
        id_columns = [
            col(e.id_column).cast(e.id_type)
            for e in entities
            if e.id_column in result_df.columns
        ]
        if not id_columns:
            raise ValueError(f"segment {segment.key!r} selects no entity id")
        return result_df.select(lit(segment.key).alias("segment"), *id_columns)

    union_df = union_by_name(select_members(segment) for segment in segments)
    return union_df.select(
        "segment",
        *[
            entity.id_column
            for entity in entities
            if entity.id_column in union_df.columns
        ],
    )


def select_members_by_conditions(
    features_df: DataFrame, id_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Return ``segment`` and id for every SQL condition that a row matches, evaluating all segments in one scan."""
    labels_sql = ", ".join(
        f"if({condition}, {sql_string_literal(segment)}, NULL)"
        for segment, condition in conditions.items()
    )
    segment_expr = f"explode(CAST(array({labels_sql}) AS array<string>)) AS segment"
    return features_df.selectExpr(segment_expr, id_column).filter("segment IS NOT NULL")


def get_segment_names(rules_df: DataFrame) -> list[str]:
    """Return the distinct segment names in a rule table, sorted by code point."""
    return sorted(
        row.segment for row in rules_df.select("segment").distinct().collect()
    )


def select_members_by_rules(
    features_df: DataFrame,
    id_column: str,
    feature_names: Sequence[str],
    rules_df: DataFrame,
) -> DataFrame:
    """Return ``segment`` and id for every entity that matches all of a segment's rules.

    A row of ``rules_df`` matches if ``min_value <= feature < max_value``. A null bound means unbounded, and a
    ``feature_name`` that is not in ``feature_names`` never matches. The rules are embedded in the query plan as one
    literal, so any number of them can be evaluated in a single scan without a shuffle.
    """
    feature_indexes = {name: index for index, name in enumerate(feature_names)}
    rules_by_segment = defaultdict(list)
    for rule in rules_df.select(
        "segment", "feature_name", "min_value", "max_value"
    ).collect():
        bounds = {"low": rule.min_value, "high": rule.max_value}
        rules_by_segment[rule.segment].append(
            {"place": feature_indexes.get(rule.feature_name), **bounds}
        )
    rules_literal = literal_array(
        (
            {"segment": segment, "rules": segment_rules}
            for segment, segment_rules in rules_by_segment.items()
        ),
        "struct<segment: string, rules: array<struct<place: int, low: double, high: double>>>",
    )

    def matches_rule(rule: Column) -> Column:
        value = get("_values", rule.place)
        meets_min = rule.low.isNull() | (value >= rule.low)
        below_max = rule.high.isNull() | (value < rule.high)
        return rule.place.isNotNull() & meets_min & below_max

    values = array(
        *[col(quote_identifier(name)).cast("double") for name in feature_names]
    ).alias("_values")
    matched = F.filter(rules_literal, lambda entry: forall(entry.rules, matches_rule))
    return features_df.select(id_column, values).select(
        explode(matched["segment"]).alias("segment"), id_column
    )
