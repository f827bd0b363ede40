"""Feature definitions: computation logic, metadata and data quality rules."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from traitmill.functions.instants import Instant, parse_instant, parse_timeshift
from traitmill.functions.windows import register_window_functions
from traitmill.operators.quality import Rule
from traitmill.operators.spine import NO_TARGET, Spine
from traitmill.sources.inputs import Sources, run_sql, with_tables
from traitmill.sources.scratch import Scratch

FillValue = bool | int | float | str

STORED_METADATA = "feature_metadata"

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class FeatureTemplate:
    """Metadata template for one feature or a group of similarly named features.

    Each ``{placeholder}`` in ``name`` captures part of a column name, which is substituted into the description.
    """

    name: str
    description: str
    tags: Sequence[str] | None = None
    fillna_with: FillValue | None = None

    def describe(self, column: str) -> str | None:
        """Return the description of ``column``, or ``None`` if it does not match this template."""
        parts = _PLACEHOLDER.split(self.name)
        match = re.fullmatch("(.*)".join(map(re.escape, parts[::2])), column, re.DOTALL)
        if not match:
            return None
        values = dict(zip(parts[1::2], match.groups(), strict=True))
        return _PLACEHOLDER.sub(
            lambda placeholder: values.get(placeholder[1], placeholder[0]),
            self.description,
        )


@dataclass(frozen=True)
class Feature:
    """Metadata for a single feature column."""

    feature_name: str
    table_name: str
    category: str
    description: str
    feature_tags: Sequence[str] | None
    fillna_with: FillValue | None
    definition: str


@dataclass(frozen=True)
class RunParameters:
    """Run parameters, available in feature SQL as ``:target``, ``:timestamp`` and ``:timeshift``.

    ``timestamp`` is not shifted. It is null for target runs without a timestamp and for multi-snapshot runs.
    """

    target: str = NO_TARGET
    timestamp: datetime | None = None
    timeshift: int = 0

    @classmethod
    def parse(
        cls, target: str, timestamp: Instant | None, timeshift: int | str
    ) -> RunParameters:
        """Parse the raw parameters passed by a scheduler."""
        return cls(
            target,
            None if timestamp is None else parse_instant(timestamp),
            parse_timeshift(timeshift).days,
        )


@dataclass(frozen=True)
class FeatureContext:
    """Inputs available to a feature definition.

    ``keep_gaps`` is false when all nulls will be filled with 0 before the DataFrame is used. Definitions pass it to
    ``trailing_sums`` to read less data, along with ``scratch`` for intermediate tables scoped to the run.
    """

    spine: Spine
    read: Sources
    keep_gaps: bool = True
    parameters: RunParameters = RunParameters()
    scratch: Scratch | None = None

    def sql(self, query: str) -> DataFrame:
        """Run SQL with ``{spine}``, any ``{source_table}``, the parameters and the window functions in scope."""
        spark = self.spine.rows.sparkSession
        if "time_window" in query.lower():
            register_window_functions(spark)
        return run_sql(
            spark,
            query,
            with_tables(self.read, spine=self.spine.rows),
            asdict(self.parameters),
        )


@dataclass(frozen=True)
class FeatureDefinition:
    """Features that are computed together and stored in ``table``, which other definitions may share.

    ``compute`` is a SQL query or a function that takes a ``FeatureContext``. It returns the entity id, ``snapshot_ts``
    and the feature columns, with at most one row per id and snapshot. Time-invariant features omit ``snapshot_ts``.
    Rows that are not in the spine are ignored.

    Features ``delivered`` by another team have their own metadata, which runs do not modify. Runs that store
    features expose the stored metadata as the ``feature_metadata`` source.
    """

    name: str
    table: str
    category: str
    templates: Sequence[FeatureTemplate]
    compute: str | Callable[[FeatureContext], DataFrame]
    rules: Sequence[Rule] = ()
    delivered: bool = False

    @property
    def gaps_matter(self) -> bool:
        """Whether nulls must be distinguished from 0, because there are quality rules or a fill value is not 0."""
        return bool(self.rules) or any(
            template.fillna_with != 0 for template in self.templates
        )

    @property
    def needs_timestamp(self) -> bool:
        """Whether ``compute`` is SQL that uses ``:timestamp`` and so cannot compute multiple snapshots at once."""
        return isinstance(self.compute, str) and bool(
            re.search(r"(?<!:):timestamp\b", self.compute)
        )

    def without_rules(self) -> FeatureDefinition:
        """Return a copy of this definition without quality rules."""
        return replace(self, rules=())

    def evaluate(self, context: FeatureContext) -> DataFrame:
        """Run ``compute`` and validate that the result has the id column and all columns used by rules."""
        df = (
            context.sql(self.compute)
            if isinstance(self.compute, str)
            else self.compute(context)
        )
        required_columns = [
            context.spine.id_column,
            *(rule.feature for rule in self.rules),
        ]
        if missing_columns := [
            name for name in required_columns if name not in df.columns
        ]:
            raise ValueError(
                f"feature definition {self.name!r} does not give {', '.join(missing_columns)}"
            )
        return df

    def frame(self, spine: Spine, read: Sources) -> DataFrame:
        """Compute only this definition for the spine rows it has data for, without filling nulls."""
        return spine.restrict(self.evaluate(FeatureContext(spine, read)))

    def describe(self, column: str) -> Feature:
        """Return the metadata for a computed column, using the first matching template."""
        for template in self.templates:
            if (description := template.describe(column)) is not None:
                tags = template.tags
                fill_value = template.fillna_with
                return Feature(
                    column,
                    self.table,
                    self.category,
                    description,
                    tags,
                    fill_value,
                    self.name,
                )
        raise ValueError(
            f"no template of feature definition {self.name!r} describes its column {column!r}"
        )
