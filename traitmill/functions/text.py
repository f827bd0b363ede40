"""String predicates, SQL quoting and stable fingerprints."""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import lower


def lower_contains(text: Column | str, substring: str) -> Column:
    """Check whether the lowercased text contains a literal ``substring``. Accent-sensitive; null for null text."""
    return lower(text).contains(substring)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``^...$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier. Names derived from data may contain dots, dashes or plus signs."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote text as an SQL string literal. Braces are escaped to prevent Spark's ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def fingerprint(*parts: object) -> str:
    """Return a short, deterministic hash of the values that is always safe to use in paths and identifiers."""
    return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()[:20]
