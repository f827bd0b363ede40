"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    contains,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    struct,
    when,
)

from traitmill.functions.text import quote_identifier
from traitmill.sources.small_tables import literal_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``. Partial aggregation shrinks groups before the shuffle."""
    return _select_row_per_key("min_by", df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to the last row per key by ``order``, preserving any nulls in that row."""
    return _select_row_per_key("max_by", df, keys, order)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    payload = ", ".join(
        quote_identifier(name) for name in df.columns if name not in keys
    )
    agg_expr = expr(
        f"{agg_func}(struct({payload}), struct({', '.join(map(quote_identifier, order))})) AS _picked"
    )
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "_picked.*")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are computed once per row, even if they are filtered on.

    Predicate pushdown copies a projection's expressions into the filter, where common subexpressions, such as a
    lowercased URL, are no longer shared. Passing the values through a generator blocks the pushdown.
    """
    return df.withColumns(dict(columns)).select(
        *map(quote_identifier, df.columns), inline(array(struct(*columns)))
    )


def explode_mentions(
    df: DataFrame, text_col: str, words: Sequence[str], output_col: str
) -> DataFrame:
    """Return a row for each of the ``words`` found in the lowercased ``text_col``, with the word in ``output_col``."""
    matches = F.filter(
        literal_array(words, "string"), lambda word: contains("_lowered", word)
    )
    return (
        df.withColumn("_lowered", lower(text_col))
        .withColumn(output_col, explode(matches))
        .drop("_lowered")
    )


def search_sorted(bounds: Column, count: int, value: Column) -> Column:
    """Return how many of the ``count`` sorted ``bounds`` are at most ``value``, using binary search."""
    steps = literal_array(
        (1 << bit for bit in reversed(range(count.bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def unpivot_features(
    features: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric feature columns into rows of ``feature_name`` and ``value``, keeping ``id_cols``."""
    cast_df = features.selectExpr(
        *id_cols,
        *[
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in feature_cols
        ],
    )
    return cast_df.unpivot(
        list(id_cols),
        [quote_identifier(name) for name in feature_cols],
        "feature_name",
        "value",
    )
