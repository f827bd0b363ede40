"""Evaluation of multiple feature definitions over a shared spine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from traitmill.concurrency import run_concurrently
from traitmill.features.definition import (
    Feature,
    FeatureContext,
    FeatureDefinition,
    RunParameters,
)
from traitmill.functions.text import quote_identifier
from traitmill.operators.quality import RESULT_SCHEMA, check
from traitmill.operators.reshape import union_by_name
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine
from traitmill.sources.inputs import Sources
from traitmill.sources.scratch import Scratch
from traitmill.sources.small_tables import literal_frame


@dataclass(frozen=True)
class ComputedFeatures:
    """Computed features in wide format, with one row per spine row.

    ``rows`` retains nulls and flags which definitions produced each row, because quality rules validate a
    definition's output before nulls are filled.
    """

    spine: Spine
    definitions: Sequence[FeatureDefinition]
    features: Sequence[Feature]
    rows: DataFrame

    @property
    def tables(self) -> list[str]:
        """Names of the destination feature tables."""
        return list(dict.fromkeys(definition.table for definition in self.definitions))

    @property
    def own_features(self) -> list[Feature]:
        """Features described by these definitions, excluding externally delivered ones."""
        delivered = {
            definition.name for definition in self.definitions if definition.delivered
        }
        return [
            feature for feature in self.features if feature.definition not in delivered
        ]

    def columns_of(self, definition: FeatureDefinition) -> tuple[str, ...]:
        """Return the names of the features produced by a definition."""
        return tuple(
            feature.feature_name
            for feature in self.features
            if feature.definition == definition.name
        )

    def require_unique_keys(self, spine_row_count: int) -> None:
        """Raise on duplicate (ID, snapshot) keys, the only way the row count can exceed the spine's."""
        if self.rows.count() > spine_row_count:
            duplicate_keys = (
                self.rows.groupBy(self.spine.keys).count().filter("count > 1")
            )
            (example_id,) = duplicate_keys.select(F.min(self.spine.id_column)).first()
            names = ", ".join(definition.name for definition in self.definitions)
            raise ValueError(
                f"one of these definitions gives several rows for id {example_id!r}: {names}"
            )

    def filled(self, table: str | None = None) -> DataFrame:
        """Return the keys and features of one table (all by default), with nulls filled as the templates specify."""
        selected = [
            feature for feature in self.features if table in (None, feature.table_name)
        ]
        df = self.rows.selectExpr(
            *self.spine.keys,
            *[quote_identifier(feature.feature_name) for feature in selected],
        )
        return df.fillna(
            {
                quote_identifier(f.feature_name): f.fillna_with
                for f in selected
                if f.fillna_with is not None
            }
        )

    def coverage(self) -> DataFrame:
        """Count ``rows_with_value`` per ``feature_name``, excluding nulls and the fill value."""

        def has_value(feature: Feature) -> Column:
            value = col(quote_identifier(feature.feature_name))
            fill_value = feature.fillna_with
            if fill_value is None:
                return value.isNotNull()
            return (
                F.round(value, 2) if dtypes[feature.feature_name] == "double" else value
            ) != fill_value

        dtypes = dict(self.rows.dtypes)
        counts = [
            count_if(has_value(feature)).alias(feature.feature_name)
            for feature in self.features
        ]
        return self.rows.select(counts).unpivot(
            [], None, "feature_name", "rows_with_value"
        )

    def checks(self) -> DataFrame:
        """Evaluate each definition's quality rules, per ``snapshot_ts`` if there are multiple shared snapshots."""
        snapshots, groups = self.spine.shared_snapshots, None
        if len(snapshots) > 1:
            groups = literal_frame(
                self.rows.sparkSession, zip(snapshots), f"{SNAPSHOT_COLUMN} timestamp"
            )
        results = [
            check(self.rows.filter(_presence_column(index)), definition.rules, groups)
            for index, definition in enumerate(self.definitions)
            if definition.rules
        ]
        return (
            union_by_name(results)
            if results
            else literal_frame(self.rows.sparkSession, [], RESULT_SCHEMA)
        )


def compute_features(
    spine: Spine,
    read_source: Sources,
    definitions: Sequence[FeatureDefinition],
    *,
    checked: bool = True,
    parameters: RunParameters | None = None,
    scratch: Scratch | None = None,
) -> ComputedFeatures:
    """Build the query plan for the given definitions over a spine, without writing to a warehouse.

    ``checked=False`` skips quality rules, so definitions need only the events within their windows.
    If ``parameters`` is omitted and the spine has a single shared snapshot, that snapshot is the run timestamp.
    """
    if not checked:
        definitions = [definition.without_rules() for definition in definitions]
    if parameters is None:
        parameters = RunParameters(
            timestamp=(
                spine.shared_snapshots[0] if len(spine.shared_snapshots) == 1 else None
            )
        )
    evaluations = [
        partial(
            definition.evaluate,
            FeatureContext(
                spine, read_source, definition.gaps_matter, parameters, scratch
            ),
        )
        for definition in definitions
    ]
    results = run_concurrently(spine.rows.sparkSession, *evaluations)
    feature_dfs, features = [], []
    for index, (definition, df) in enumerate(zip(definitions, results, strict=True)):
        features += [
            definition.describe(column)
            for column in df.columns
            if column not in spine.keys
        ]
        feature_dfs.append(
            df.withColumn(_presence_column(index), lit(True))
            if definition.rules
            else df
        )
    if duplicates := [
        name
        for name, count in Counter(f.feature_name for f in features).items()
        if count > 1
    ]:
        raise ValueError(f"features defined more than once: {', '.join(duplicates)}")
    return ComputedFeatures(spine, definitions, features, spine.attach(feature_dfs))


def compute_filled_features(
    spine: Spine, read_source: Sources, definitions: Sequence[FeatureDefinition]
) -> DataFrame:
    """Return one feature row per spine row with nulls filled, without running quality checks or storing results."""
    return compute_features(spine, read_source, definitions, checked=False).filled()


def _presence_column(index: int) -> str:
    return f"_has_row_{index}"
