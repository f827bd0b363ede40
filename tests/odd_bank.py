"""A small bank dataset covering the dirty data and edge cases that the jobs must handle.

All customers, email addresses and URLs are synthetic. One customer is a hot key with about a third of all events.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import NOW, TICK, days_ago
from traitmill.bank.definitions import INCOME, spend_feature, visit_feature
from traitmill.functions.instants import EPOCH

HOT_CUSTOMER_ID = 5_000_000_000
CUSTOMER_IDS = [HOT_CUSTOMER_ID, -7, 0, *range(1, 38)]
UNKNOWN_CUSTOMER_IDS = [900, 901]

EMAILS = [
    None,
    "",
    " ",
    "shared@example.test",
    " Shared@Example.test ",
    "line@example.test\n",
    'quote"d, comma@example.test',
    "back\\slash\r\n@example.test",
    "žluťoučký@example.test",
]
URLS = [
    None,
    "",
    "/",
    "/hypoteky",
    "/hypoteky?from=pujcky",
    "/HYPOTEKY/",
    "/hypotéky",
    "/Pujcky",
    '/investice\n"😀"',
    "/investice/" + "x" * 3_000,
    "/stavebni-sporeni",
    "/e.konto+",
    "/eXkonto",
    "/kid's-account",
]
TARGETS = [
    None,
    "first_mortgage_payment",
    "First_Mortgage_Payment ",
    "first_fund_purchase",
    "no target",
]
AMOUNTS = [None, 0.0, 0.1, 0.2, -0.3, 5_000.0, -5_000.0, 19_999.99, 123_456_789.01]
CATEGORIES = [None, "", " ", "fuel", "Fuel ", "café", "unknown"]

PRODUCTS = [
    ("hypoteky", "housing"),
    ("Hypoteky", "housing"),
    ("investice", "wealth"),
    ("pujcky", "credit"),
    ("sporeni", "wealth"),
    ("stavebni-sporeni", "housing"),
    ("e.konto+", None),
    ("kid's-account", "daily"),
    ("never_visited", "daily"),
]
RULES = [
    ("everyone", spend_feature("30d"), None, None),
    ("home", visit_feature("hypoteky", "30d"), 1.0, None),
    ("home", visit_feature("hypoteky", "30d"), 1.0, None),
    ("home", spend_feature("90d"), None, 5_000.0),
    ("it's a refund", spend_feature("60d"), None, 0.0),
    ("contradiction", visit_feature("pujcky", "14d"), 3.0, 2.0),
    ("unknown feature", "shoe_size", None, None),
    ("unknown feature", spend_feature("30d"), None, None),
]
EXPORTS = [
    ("housing", "leads", "home", 'Home, "hot"'),
    ("housing", "leads", "contradiction", None),
    ("cards/eu", "leads", "it's a refund", "Vrácené"),
    ("cards/eu", "leads", "home", None),
    ("cards/eu", "later", "no rules yet", "To be defined"),
]
ACCOUNT_METADATA = [
    (INCOME, "turnover", "Money received", ["money"], "0.5"),
    ("currency", None, None, [], ""),
    ("overdraft_days_in_last_90d", "risk", "Days below zero", None, "never"),
    ("customer_id", None, None, None, "1"),
    ("retired", None, None, None, "0"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    emails = [
        *EMAILS,
        *(f"user{i}@example.test" for i in range(len(CUSTOMER_IDS) - len(EMAILS))),
    ]
    visits = [
        (_random_customer_id(rng), _time(rng), choice(URLS)) for _ in range(1_200)
    ]
    targets = [
        (_random_customer_id(rng), choice(TARGETS), _time(rng)) for _ in range(150)
    ]
    return {
        "bank_customers": _with_duplicates(
            rng, list(zip(CUSTOMER_IDS, emails, strict=True))
        ),
        "web_visits": _with_duplicates(rng, visits),
        "web_visits_stream": [
            _random_visit_event(rng, i) for i in rng.sample(range(900), 900)
        ],
        "card_transactions": _with_duplicates(
            rng, [_random_payment(rng, i) for i in range(700)]
        ),
        "customer_targets": _with_duplicates(rng, targets),
        "account_features": [_random_account(rng, i) for i in range(60)],
        "profile_features": _with_duplicates(
            rng, list({row[:3]: row for row in _random_profiles(rng)}.values())
        ),
        "account_metadata": ACCOUNT_METADATA,
        "bank_products": PRODUCTS,
        "segment_rules": RULES,
        "export_segments": EXPORTS,
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_customer_id(rng: random.Random) -> int | None:
    """Return a known, unknown or null customer id, excluding the last five customers so they stay inactive."""
    return (
        HOT_CUSTOMER_ID
        if rng.random() < 1 / 3
        else rng.choice([None, *UNKNOWN_CUSTOMER_IDS, *CUSTOMER_IDS[:-5]])
    )


def _time(rng: random.Random) -> datetime | None:
    """Return a random timestamp, usually within a microsecond of midnight and often at a window boundary."""
    if rng.random() < 0.05:
        return rng.choice([None, EPOCH, EPOCH - TICK])
    age_days = rng.choice(
        [rng.choice([0, 7, 14, 30, 60, 90]), rng.randint(0, 40), rng.randint(-380, 190)]
    )
    return (
        days_ago(age_days)
        + rng.choice([-1, 0, 0, 1]) * TICK
        + timedelta(minutes=rng.choice([0, 0, 0, 30, 600]))
    )


def _random_visit_event(rng: random.Random, event_id: int) -> tuple:
    batch_no = rng.choice([1, 2, 3, 4, 6, 7, 8])
    event_ts = (
        NOW
        + timedelta(hours=18 * batch_no - rng.choice([0, 0, 6, 12, 24, 42, 42, 90]))
        + rng.choice([0, 1]) * TICK
    )
    return (
        event_id,
        _random_customer_id(rng),
        rng.choice([None, EPOCH, *[event_ts] * 30]),
        rng.choice(URLS),
        batch_no,
    )


def _random_payment(rng: random.Random, transaction_id: int) -> tuple:
    choice = rng.choice
    customer_id = _random_customer_id(rng)
    event_ts = _time(rng)
    account_id = choice([None, 999]) if rng.random() < 0.01 else (customer_id or 0) % 97
    load_ts = (event_ts or NOW) + timedelta(hours=choice([-30, 2, 25, 26, 200]))
    details = choice(CATEGORIES), choice([None, 0, 12]), choice([None, True, False])
    return (
        transaction_id,
        customer_id,
        event_ts,
        choice(AMOUNTS),
        account_id,
        *details,
        load_ts,
    )


def _random_account(rng: random.Random, account_id: int) -> tuple:
    customer_id = rng.choice([account_id, _random_customer_id(rng)])
    income = rng.choice([None, 0.0, 149_999.99, 150_000.0, 600_000.0])
    return (
        account_id,
        customer_id,
        income,
        rng.choice([None, "", "CZK", " czk"]),
        rng.choice([None, 0, 4]),
    )


def _random_profiles(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(300):
        snapshot = _time(rng) or NOW
        values = (
            choice(AMOUNTS),
            choice([None, 2]),
            choice([None, "A", "E"]),
            choice([None, True, False]),
        )
        rows.append(
            (
                _random_customer_id(rng) or 1,
                snapshot,
                snapshot + timedelta(days=choice([-1, 1, 16, 120])),
                *values,
            )
        )
    return rows
