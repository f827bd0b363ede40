"""Project configuration: entities, destinations, and the exports and segments of each use case.

A project directory has the following layout::

    project.toml                              inputs, entities and destinations
    features/<entity>/<name>.sql or .py       feature definitions; see ``traitmill.features.files``
    exporters/<type>.py                       an ``export`` function for destinations of that type
    use_cases/<use case>/exports.toml         mapping of segments to destinations
    use_cases/<use case>/segments/<name>.sql  one query per segment
"""

from __future__ import annotations

import pkgutil
import runpy
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, TypeVar

from traitmill.features.definition import FeatureDefinition
from traitmill.features.files import load_definitions
from traitmill.functions.instants import Instant
from traitmill.operators.spine import NO_TARGET, Spine, build_spine
from traitmill.sources.inputs import Sources

Item = TypeVar("Item")


def choose(items: Mapping[str, Item], name: str, kind: str) -> Item:
    """Look up an item by name, or raise a ``ValueError`` that lists the valid names."""
    if name not in items:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from: {', '.join(sorted(items))}"
        )
    return items[name]


@dataclass(frozen=True)
class Entity:
    """An entity type that features are computed for, such as a customer.

    ``master`` names the input that lists all ids, and ``targets`` the input with stored target events.
    ``delivered_latest`` and ``delivered_metadata`` are inputs from another team, which the setup job uses as the
    entity's latest and metadata tables.
    """

    name: str
    id_column: str
    master: str
    id_type: str = "bigint"
    targets: str | None = None
    delivered_latest: str | None = None
    delivered_metadata: str | None = None
    definitions: Sequence[FeatureDefinition] = ()

    def choose_definitions(
        self, selection: Iterable[str | FeatureDefinition] | None
    ) -> list[FeatureDefinition]:
        """Resolve feature definitions given by name or as objects. ``None`` selects all of the entity's definitions."""
        by_name = {definition.name: definition for definition in self.definitions}
        definitions = [
            (
                choose(by_name, item, "feature definition")
                if isinstance(item, str)
                else item
            )
            for item in (by_name if selection is None else selection)
        ]
        if not definitions:
            raise ValueError(f"no feature definition to run for entity {self.name!r}")
        return definitions

    def spine(
        self,
        read: Sources,
        target: str,
        timestamp: Instant | None = None,
        timeshift: int | str = 0,
    ) -> Spine:
        """Build a run's spine: all ids at one timestamp for ``"no target"``, otherwise the target's stored events."""
        ids_df = read(self.master)
        targets_df = (
            read(self.targets) if self.targets and target != NO_TARGET else None
        )
        return build_spine(
            ids_df,
            targets_df,
            self.id_column,
            target=target,
            timestamp=timestamp,
            timeshift=timeshift,
        )


@dataclass(frozen=True)
class Destination:
    """An export destination. ``type`` selects the exporter and ``path`` is relative to the warehouse's exports folder.

    ``attributes`` lists the latest features to export for each entity. ``mapping`` maps destination fields to their
    source attributes. ``options`` are exporter-specific.
    """

    name: str
    type: str
    path: str
    attributes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    mapping: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.mapping.values()) - set(self.columns)):
            raise ValueError(
                f"destination {self.name!r} maps attributes that it does not take: {', '.join(unknown)}"
            )

    @property
    def columns(self) -> list[str]:
        """The attributes of all entities, in their configured order."""
        return [column for columns in self.attributes.values() for column in columns]

    def fields_filled_from(self, attribute: str) -> list[str]:
        """Return the destination fields mapped to an attribute, defaulting to the attribute's own name."""
        return [
            name for name, source in self.mapping.items() if source == attribute
        ] or [attribute]


@dataclass(frozen=True)
class Segment:
    """A set of entities: ``query`` selects their distinct ids from the ``{features_<entity>_latest}`` tables."""

    key: str
    display_name: str | None
    query: str


@dataclass(frozen=True)
class Export:
    """Segments that one use case sends to one destination."""

    use_case: str
    name: str
    destination: str
    segments: Sequence[Segment]

    @property
    def address(self) -> str:
        """The qualified name that jobs use to refer to this export."""
        return f"{self.use_case}: {self.name}"


@dataclass(frozen=True)
class Project:
    """The full project configuration. ``live_tables`` maps each streaming table to the input whose schema it shares."""

    inputs: Sequence[str]
    live_tables: Mapping[str, str]
    entities: Mapping[str, Entity]
    destinations: Mapping[str, Destination]
    exports: Mapping[str, Export]
    exporters: Mapping[str, Callable] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: str | Path) -> Project:
        """Load a project directory and validate its entity and destination references."""
        folder = Path(folder)
        settings = _read_toml(folder / "project.toml")
        entities = {
            name: _load_entity(folder, name, **config)
            for name, config in settings["entities"].items()
        }
        destinations = {
            name: Destination(name, **config)
            for name, config in settings.get("destinations", {}).items()
        }
        exports = [
            _export(path.parent, name, **config)
            for path in sorted(folder.glob("use_cases/*/exports.toml"))
            for name, config in _read_toml(path).items()
        ]
        for destination in destinations.values():
            for entity in destination.attributes:
                choose(entities, entity, "entity")
        for export in exports:
            choose(destinations, export.destination, "destination")
        exports_by_address = {export.address: export for export in exports}
        exporters = {
            path.stem: _exporter(path)
            for path in sorted(folder.glob("exporters/[!_]*.py"))
        }
        tables = settings.get("inputs", ()), settings.get("live_tables", {})
        return cls(*tables, entities, destinations, exports_by_address, exporters)

    def entity(self, name: str | None = None) -> Entity:
        """Return the entity with the given name, defaulting to the first one configured."""
        return choose(self.entities, name or next(iter(self.entities)), "entity")

    def export(self, address: str) -> Export:
        """Return the export identified by ``"use_case: export"``."""
        return choose(
            self.exports,
            ": ".join(part.strip() for part in address.split(":")),
            "export",
        )


def _read_toml(path: Path) -> dict[str, Any]:
    return tomllib.loads(path.read_text(encoding="utf-8"))


def _load_entity(
    folder: Path, name: str, definitions: str | None = None, **config: Any
) -> Entity:
    imported = pkgutil.resolve_name(definitions) if definitions else ()
    all_definitions = [*imported, *load_definitions(folder / "features" / name)]
    names = [definition.name for definition in all_definitions]
    if duplicates := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(
            f"entity {name!r} has several feature definitions named {', '.join(duplicates)}"
        )
    return Entity(name, definitions=all_definitions, **config)


def _exporter(path: Path) -> Callable:
    if not callable(export_fn := runpy.run_path(str(path)).get("export")):
        raise ValueError(f"{path} has no function named export")
    return export_fn


def _export(
    use_case_dir: Path,
    name: str,
    destination: str,
    segments: Mapping[str, Mapping[str, str]],
) -> Export:
    loaded_segments = [
        Segment(
            key,
            config.get("name"),
            (use_case_dir / "segments" / f"{key}.sql").read_text(encoding="utf-8"),
        )
        for key, config in segments.items()
    ]
    return Export(use_case_dir.name, name, destination, loaded_segments)
