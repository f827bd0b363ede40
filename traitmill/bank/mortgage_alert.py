"""Alert rule that notifies the bank's advisors of mortgage interest."""

from __future__ import annotations

from pyspark.ml import Transformer

from traitmill.bank.definitions import MORTGAGES
from traitmill.models.placeholder import PlaceholderScore
from traitmill.streaming.alerts import AlertRule

# Minimum score for a mortgage page visit to trigger an alert.
ALERT_THRESHOLD = 0.8


def build_mortgage_alert_rule(
    model: Transformer | None = None, min_score: float = ALERT_THRESHOLD
) -> AlertRule:
    """Build the mortgage alert rule, falling back to the placeholder if no trained model is given."""
    return AlertRule(model or PlaceholderScore(), MORTGAGES, min_score)
