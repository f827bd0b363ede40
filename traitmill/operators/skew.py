"""Tools for keys that hold far more rows than one task should."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from traitmill.functions.text import quote_identifier

NUM_SALTS = 1_024


def with_group_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    output: str,
    spread_by: Column | str,
) -> DataFrame:
    """Add an aggregate of each row's group, like a window would, without ever bringing the group's rows together.

    Rows are salted by a hash of ``spread_by``, and only one partial result per salt meets the others. ``aggregate``
    must be able to merge its own results, as ``F.min`` and ``F.sum`` can. ``by`` must not be null.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    partial = salted.groupBy(*by, "_salt").agg(aggregate(value).alias(output))
    overall = partial.withColumn(
        output, aggregate(output).over(Window.partitionBy(*by))
    )
    return salted.join(overall, [*by, "_salt"]).drop("_salt")


def with_group_min(
    rows: DataFrame, by: Sequence[str], value: str, output: str
) -> DataFrame:
    """Add the smallest ``value`` of each row's group, however large the group."""
    return with_group_aggregate(rows, by, F.min, value, output, spread_by=value)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """An inner join that splits every key's ``rows`` by a hash of ``spread_by``, with or without adaptive execution.

    A row of ``lookup`` is repeated only for the salts that its key has, so rare keys cost no copies.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*map(quote_identifier, spread_by)), lit(NUM_SALTS))
    )
    copies = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(copies, [*keys, "_salt"]).drop("_salt")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """A left or inner join on a key that may be the same, or null, in very many ``rows``. Their columns come first.

    A second join key spreads out the null keys, which match nothing. It also gives both sides a shuffle of their own
    right before the join. Adaptive execution needs that to split a hot key over tasks, and would not get it from a
    ``lookup`` that was just aggregated by the key.
    """
    spread = when(
        col(key).isNull(), xxhash64(*map(quote_identifier, rows.columns))
    ).otherwise(xxhash64(key))
    matches = lookup.withColumn("_spread", xxhash64(key))
    joined = rows.withColumn("_spread", spread).join(matches, [key, "_spread"], how)
    return joined.select(
        *map(quote_identifier, dict.fromkeys(rows.columns + lookup.columns))
    )
