"""Quarantine rows that fail a validity rule so they can be corrected."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from traitmill.concurrency import run_concurrently
from traitmill.operators.quality import Rule, check, get_failing_rows, log_outcome
from traitmill.workspace import Workspace


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined ``rows`` and the rule's ``outcome`` for the entire input DataFrame."""

    rows: DataFrame
    outcome: Row


def quarantine_invalid_rows(
    workspace: Workspace, name: str, df: DataFrame, rule: Rule
) -> QuarantineResult:
    """Evaluate a validity rule, log its outcome and overwrite ``quarantined_<name>`` with the failing rows."""
    table = workspace.operations.table(f"quarantined_{name}")
    write_invalid_rows = partial(table.replace, get_failing_rows(df, rule))
    _, outcome = run_concurrently(
        workspace.spark, write_invalid_rows, check(df, [rule]).first
    )
    log_outcome(outcome)
    return QuarantineResult(table.read(), outcome)
