"""The commonest way to compute features: sums and counts of one event table over trailing windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from traitmill.features.definition import FeatureContext, FeatureDefinition
from traitmill.functions.windows import WindowLike
from traitmill.operators.trailing import Measure, trailing_sums


@dataclass(frozen=True)
class WindowedSums:
    """A ``compute`` for feature definitions: every measure of ``source`` over every window.

    ``measures`` is a function because column expressions cannot be built before a session runs. Definitions of this
    kind can also be advanced from newly loaded rows alone; see ``roll_forward``.
    """

    source: str
    time: str
    measures: Callable[[], Sequence[Measure]]
    windows: Sequence[WindowLike]

    @classmethod
    def of(cls, definition: FeatureDefinition) -> WindowedSums:
        """The sums behind a definition, for jobs that rely on adding up partial results."""
        if not isinstance(definition.compute, cls):
            raise ValueError(
                f"feature definition {definition.name!r} is not made of windowed sums"
            )
        return definition.compute

    def __call__(self, context: FeatureContext) -> DataFrame:
        sums = (
            context.spine,
            context.read(self.source),
            self.time,
            self.measures(),
            self.windows,
        )
        return trailing_sums(
            *sums, keep_gaps=context.keep_gaps, scratch=context.scratch
        )
