"""Test data quality rules and row quarantine. All email addresses are synthetic."""

import pytest

from tests.support import collect_sorted
from traitmill.bank.definitions import VALID_EMAIL
from traitmill.features.quarantine import quarantine_invalid_rows
from traitmill.operators.quality import Rule, check, summarise_validity
from traitmill.sources.small_tables import literal_frame

SCHEMA = "customer_email string, amount double, shop string"
ROWS = [
    ("a@b.test", 10.0, "x"),
    ("bad", None, "x"),
    ("a@b.test\n", 30.0, "x"),
    (None, 2.0, "x"),
]


def collect_check_results(checks_df):
    return [(row.metric_value, row.passed) for row in checks_df.collect()]


def test_rules_are_parsed_from_text():
    assert Rule.parse("missing_percent(x) < 5%") == Rule("missing_percent", "x", "<", 5)
    assert Rule.parse("fail when avg(x) < 5000") == Rule("avg", "x", ">=", 5000)


@pytest.mark.parametrize(
    "text", ["", "avg(x)", "mode(x) < 1", "avg(x) <> 1", "invalid_count(x) = 0"]
)
def test_malformed_rules_are_rejected(text):
    with pytest.raises(ValueError):
        Rule.parse(text)


def test_all_metrics_are_reported_when_some_rules_fail(spark):
    expected = {
        "invalid_count(customer_email) = 0": (2, False),
        "invalid_percent(customer_email) <= 50%": (50, True),
        "missing_count(customer_email) != 1": (1, False),
        "missing_percent(amount) < 25%": (25, False),
        "fail when avg(amount) < 14": (14, True),
        "min(amount) > -1": (2, True),
        "max(amount) < 30": (30, False),
        "sum(amount) = 42": (42, True),
    }
    rules = [Rule.parse(text, VALID_EMAIL.valid_pattern) for text in expected]
    assert collect_check_results(
        check(literal_frame(spark, ROWS, SCHEMA), rules)
    ) == list(expected.values())


def test_percent_and_avg_checks_return_null_for_empty_input(spark):
    rules = [
        VALID_EMAIL,
        Rule.parse("missing_percent(amount) < 5%"),
        Rule.parse("avg(amount) > 0"),
    ]
    expected = [(0, True), (None, None), (None, None)]
    assert (
        collect_check_results(check(literal_frame(spark, [], SCHEMA), rules))
        == expected
    )
    unmatched_group_df = literal_frame(spark, [("y",)], "shop string")
    assert (
        collect_check_results(
            check(literal_frame(spark, ROWS, SCHEMA), rules, groups=unmatched_group_df)
        )
        == expected
    )


def test_null_counts_as_missing_not_invalid(spark, odd_bank):
    emails_df = literal_frame(spark, ROWS, SCHEMA).select("customer_email")
    assert collect_sorted(summarise_validity(emails_df, VALID_EMAIL)) == [
        (4, 1, 2, False)
    ]
    quarantined = quarantine_invalid_rows(odd_bank, "emails", emails_df, VALID_EMAIL)
    assert collect_sorted(quarantined.rows) == [
        (None, "missing"),
        ("a@b.test\n", "invalid"),
        ("bad", "invalid"),
    ]
    assert (quarantined.outcome.metric_value, quarantined.outcome.passed) == (2, False)
