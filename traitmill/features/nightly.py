"""Track when a nightly snapshot is complete and ready for segments and exports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from traitmill.features.compute import ComputedFeatures
from traitmill.functions.instants import to_micros
from traitmill.sources.folders import Folder


class DefinitionSnapshot(NamedTuple):
    """The features one definition has stored for all entities at one snapshot time (in epoch microseconds)."""

    definition: str
    table: str
    snapshot: int
    features: tuple[str, ...]

    @classmethod
    def all_of(cls, computed: ComputedFeatures) -> list[DefinitionSnapshot]:
        """Return one entry per definition and snapshot of a run, or no entries if snapshot times are per entity."""
        return [
            cls(
                definition.name,
                definition.table,
                to_micros(snapshot),
                computed.columns_of(definition),
            )
            for snapshot in computed.spine.shared_snapshots
            for definition in computed.definitions
        ]


@dataclass(frozen=True)
class NightlyRunState:
    """Entries published to the latest table (``held``) or pending until their snapshot is complete (``waiting``).

    A snapshot is complete once every configured definition in the latest table has run for it. Definitions not
    configured in the project do not block completion: they keep their previous values until their table advances.
    """

    held: Sequence[DefinitionSnapshot] = ()
    waiting: Sequence[DefinitionSnapshot] = ()

    @classmethod
    def read(cls, state_dir: Folder) -> NightlyRunState:
        """Read the latest state from ``state_dir``."""
        raw_state = next(state_dir.numbered_notes(), ())
        return cls(
            *(
                [
                    DefinitionSnapshot(*fields, tuple(features))
                    for *fields, features in entries
                ]
                for entries in raw_state
            )
        )

    def write(self, state_dir: Folder) -> None:
        """Write this state to ``state_dir`` as a new version."""
        state_dir.add_numbered_note([self.held, self.waiting])

    @property
    def snapshot(self) -> int | None:
        """The snapshot currently published in the latest table."""
        return max((entry.snapshot for entry in self.held), default=None)

    def with_run(self, entries: Sequence[DefinitionSnapshot]) -> NightlyRunState:
        """Return the state with a run's entries added as pending, ignoring any older than the published snapshot."""
        incoming = [
            entry
            for entry in entries
            if self.snapshot is None or entry.snapshot >= self.snapshot
        ]
        return NightlyRunState(
            self.held,
            [*(entry for entry in self.waiting if entry not in incoming), *incoming],
        )

    def advanced(
        self, configured_definitions: Collection[str]
    ) -> NightlyRunState | None:
        """Return the state advanced to the latest complete pending snapshot, or ``None`` if there is none."""
        required_definitions = {entry.definition for entry in self.held} & set(
            configured_definitions
        )
        for snapshot in sorted(
            {entry.snapshot for entry in self.waiting}, reverse=True
        ):
            completed = {
                entry.definition: entry
                for entry in (*self.held, *self.waiting)
                if entry.snapshot == snapshot
            }
            if required_definitions <= set(completed):
                tables = {entry.table for entry in completed.values()}
                retained = [
                    entry
                    for entry in self.held
                    if entry.table not in tables and entry.definition not in completed
                ]
                pending = [entry for entry in self.waiting if entry.snapshot > snapshot]
                return NightlyRunState([*completed.values(), *retained], pending)
        return None
