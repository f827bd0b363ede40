"""Propensity and lookalike models trained on stored targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import NumericType

from traitmill.features.compute import compute_filled_features
from traitmill.features.definition import FeatureDefinition
from traitmill.functions.instants import DAY
from traitmill.functions.text import quote_identifier
from traitmill.models.logistic import LogisticScore, fit_logistic
from traitmill.operators.ranking import with_rows_before
from traitmill.project import choose
from traitmill.sources.scratch import Scratch
from traitmill.workspace import Workspace


def load_model(workspace: Workspace, name: str) -> LogisticScore:
    """Load a model saved by ``TargetModels.train_propensity``."""
    folder = workspace.models_folder
    return LogisticScore.load(
        choose({entry: folder / entry for entry in folder.names()}, name, "model").path
    )


@dataclass(frozen=True)
class TargetModels:
    """Models that predict a stored ``target`` from the numeric features in ``definitions``.

    Features and prior targets only use data from strictly before the snapshot, which prevents data leakage.
    """

    workspace: Workspace
    target: str
    definitions: Sequence[FeatureDefinition]
    entity: str | None = None

    def train_propensity(
        self, name: str, snapshot: datetime, horizon_days: int, *, first_time_only: bool
    ) -> LogisticScore:
        """Train a model to predict the target within ``horizon_days`` from ``snapshot``, and save it as ``name``.

        If ``first_time_only`` is set, entities that reached the target before the snapshot are excluded.
        """
        features = self._features(snapshot)
        in_horizon = (col("target_ts") >= snapshot) & (
            col("target_ts") < snapshot + horizon_days * DAY
        )
        examples = self._flag(
            self._not_yet(features, snapshot) if first_time_only else features,
            in_horizon,
        )
        with Scratch(self.workspace.spark) as scratch:
            model = fit_logistic(
                scratch.materialize(examples),
                features.drop(self._id).columns,
                "reached",
            )
        model.write().overwrite().save((self.workspace.models_folder / name).path)
        return model

    def score_prospects(self, model: LogisticScore, snapshot: datetime) -> DataFrame:
        """Return the id and ``score`` of every entity that has not reached the target before ``snapshot``."""
        return model.transform(
            self._not_yet(self._features(snapshot), snapshot)
        ).select(self._id, "score")

    def lookalikes(self, snapshot: datetime, percent: int) -> DataFrame:
        """Score entities that have not reached the target by their similarity (``likeness``) to those that have.

        ``in_audience`` flags the top ``percent``, rounded up. Ties are broken by ascending id.
        """
        features = self._features(snapshot)
        with Scratch(self.workspace.spark) as scratch:
            examples = scratch.materialize(
                self._flag(features, col("target_ts") < snapshot)
            )
            model = fit_logistic(examples, features.drop(self._id).columns, "reached")
            prospects = model.transform(examples.filter("NOT reached")).select(
                self._id, col("score").alias("likeness")
            )
            ranked_df = with_rows_before(prospects, [desc("likeness"), self._id])
        return ranked_df.selectExpr(
            self._id,
            "likeness",
            f"rows_before * 100 < group_rows * {percent} AS in_audience",
        )

    @property
    def _id(self) -> str:
        return self.workspace.project.entity(self.entity).id_column

    def _features(self, snapshot: datetime) -> DataFrame:
        spine = self.workspace.spine_at(snapshot, entity=self.entity)
        features = compute_filled_features(spine, self.workspace.read, self.definitions)
        numeric_cols = [
            field.name
            for field in features.drop(self._id).schema
            if isinstance(field.dataType, NumericType)
        ]
        return features.select(self._id, *map(quote_identifier, numeric_cols))

    def _reached(self, condition: Column) -> DataFrame:
        targets = self.workspace.read(
            self.workspace.project.entity(self.entity).targets
        )
        return (
            targets.filter((col("target_name") == self.target) & condition)
            .select(self._id)
            .distinct()
        )

    def _not_yet(self, df: DataFrame, snapshot: datetime) -> DataFrame:
        return df.join(
            self._reached(col("target_ts") < snapshot), self._id, "left_anti"
        )

    def _flag(self, df: DataFrame, condition: Column) -> DataFrame:
        positives_df = self._reached(condition).withColumn("reached", lit(True))
        return df.join(positives_df, self._id, "left").fillna({"reached": False})
