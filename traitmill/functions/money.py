"""Deterministic sums of monetary amounts, independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

CENTS = 100.0


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, keeping it as a double.

    Amounts with at most two decimal places become integer-valued doubles, which sum exactly (up to about 90 trillion
    currency units) and much faster than decimals. Task retries and reruns therefore give bit-identical results, and
    a payment and its refund sum to exactly 0. Amounts with more decimal places keep their fractional cents.
    """
    scaled = amount * CENTS
    rounded = rint(scaled)
    return when(rounded / CENTS == amount, rounded).otherwise(scaled)


def sum_money(amount: Column) -> Column:
    """Return the sum of ``amount``, accumulated in cents, or null if there are no non-null values."""
    return F.sum(to_cents(amount)) / CENTS
