"""Example projects to use as templates."""

from pathlib import Path

SAVINGS_CAMPAIGN = Path(__file__).parent / "savings_campaign"
"""A file-based project with SQL and Python features, two segments and a custom exporter."""
