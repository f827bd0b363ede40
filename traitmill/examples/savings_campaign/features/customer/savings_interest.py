"""Recent savings page visit counts per customer."""

from pyspark.sql import DataFrame

from traitmill.features.definition import FeatureContext, FeatureTemplate
from traitmill.functions.text import lower_contains
from traitmill.operators.trailing import Measure, trailing_sums

TABLE = "campaign_features"
CATEGORY = "web_visits"
TEMPLATES = [
    FeatureTemplate(
        "savings_visits", "Visits to savings pages in last 30d", fillna_with=0
    )
]


def compute(context: FeatureContext) -> DataFrame:
    """Count visits in the last 30 days whose URL contains the savings keyword."""
    visits = context.read("web_visits")
    savings_count = Measure.count("savings_visits", lower_contains("url", "sporeni"))
    return trailing_sums(
        context.spine,
        visits,
        "visit_timestamp",
        [savings_count],
        ["30d"],
        keep_gaps=context.keep_gaps,
    )
