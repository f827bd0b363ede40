"""Load feature definitions from project files. Each definition is named after its file.

A ``.py`` file defines ``TABLE``, ``CATEGORY``, ``TEMPLATES``, a ``compute`` function and optionally ``RULES``. A
``.sql`` file contains the query, preceded by a header comment with the same settings in TOML::

    /*
    table = "spending"
    category = "transactions"
    rules = ["min(largest_payment) > 0", { check = "invalid_count(shop) = 0", valid_pattern = "[a-z]+" }]

    [features.largest_payment]
    description = "Largest card payment"
    fillna_with = 0
    */
    SELECT ...
"""

from __future__ import annotations

import re
import runpy
import tomllib
from collections.abc import Mapping
from pathlib import Path

from traitmill.features.definition import FeatureDefinition, FeatureTemplate
from traitmill.operators.quality import Rule

_SQL_FILE = re.compile(r"\s*/\*(?P<header>.*?)\*/(?P<query>.*)", re.DOTALL)


def load_definitions(directory: Path) -> list[FeatureDefinition]:
    """Load the definitions in a directory, if it exists, sorted by name. Skip files starting with an underscore."""
    loaders = {".sql": _load_sql_definition, ".py": _load_python_definition}
    definitions = []
    for path in sorted(
        path for path in directory.glob("[!_]*") if path.suffix in loaders
    ):
        try:
            definitions.append(loaders[path.suffix](path))
        except KeyError as exc:
            raise ValueError(f"feature definition {path} does not state {exc}") from exc
    return definitions


def _load_sql_definition(path: Path) -> FeatureDefinition:
    match = _SQL_FILE.fullmatch(path.read_text(encoding="utf-8"))
    if not match:
        raise ValueError(
            f"feature definition {path} must begin with a comment that describes its features"
        )
    header = tomllib.loads(match["header"])
    templates = [
        FeatureTemplate(name, **options) for name, options in header["features"].items()
    ]
    rules = [_rule(spec) for spec in header.get("rules", ())]
    return FeatureDefinition(
        path.stem, header["table"], header["category"], templates, match["query"], rules
    )


def _load_python_definition(path: Path) -> FeatureDefinition:
    module = runpy.run_path(str(path))
    args = (
        module["TABLE"],
        module["CATEGORY"],
        module["TEMPLATES"],
        module["compute"],
        module.get("RULES", ()),
    )
    return FeatureDefinition(path.stem, *args)


def _rule(spec: str | Mapping[str, str]) -> Rule:
    return (
        Rule.parse(spec)
        if isinstance(spec, str)
        else Rule.parse(spec["check"], spec.get("valid_pattern"))
    )
