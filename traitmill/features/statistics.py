"""Statistics for numeric features: profiles, percentiles, drift and rank correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, when

from traitmill.functions.text import quote_identifier, sql_string_literal
from traitmill.operators.ranking import exact_median, rank_distinct_values
from traitmill.operators.reshape import unpivot_features
from traitmill.operators.skew import join_salted
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.sources.scratch import materialize
from traitmill.sources.small_tables import literal_frame


def profile(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's row count, zero count, min, max, mean, sample stddev and exact non-zero median."""
    df = materialize(
        df.selectExpr(
            *[
                f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
                for name in feature_names
            ]
        )
    )
    summary_exprs = [
        f"struct({sql_string_literal(name)} AS feature_name, count(*) AS entities, count_if({column} = 0) AS zero_count, "
        f"min({column}) AS min_value, max({column}) AS max_value, avg({column}) AS avg_value, "
        f"stddev_samp({column}) AS stddev_value)"
        for name, column in zip(
            feature_names, map(quote_identifier, feature_names), strict=True
        )
    ]
    nonzero_df = unpivot_features(df, feature_names).filter("value != 0")
    medians_df = exact_median(nonzero_df, "value", ["feature_name"], "nonzero_median")
    return _aggregate_to_rows(df, summary_exprs).join(
        medians_df, "feature_name", "left"
    )


def nonzero_percentiles(
    df: DataFrame,
    feature_names: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 2_000,
) -> DataFrame:
    """Approximate percentiles of each feature's non-zero values, with relative rank error of at most ``1 / accuracy``.

    Quantile sketches for all features are built in one pass, and only the sketches are shuffled.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    percentile_exprs = [
        f"struct({sql_string_literal(name)} AS feature_name, "
        f"percentile_approx(nullif(double({quote_identifier(name)}), 0), array({fractions}), {accuracy}) AS cuts)"
        for name in feature_names
    ]
    exploded_percents = posexplode(lit(list(percents))).alias("position", "pct")
    percentiles_df = _aggregate_to_rows(df, percentile_exprs).select(
        "*", exploded_percents
    )
    return percentiles_df.selectExpr(
        "feature_name", "pct", "cuts[position] AS cut_value"
    )


def compute_drift(
    df: DataFrame,
    bin_edges: Mapping[str, Sequence[float]],
    old: datetime,
    new: datetime,
) -> DataFrame:
    """Compute each feature's mean at two snapshots and the population stability index (PSI) between the snapshots.

    ``bin_edges`` maps each feature to its inclusive upper bin edges; larger values go into an overflow bin.
    Add-one smoothing is applied to the bin counts so that an empty bin cannot make the PSI infinite.
    """
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, double({quote_identifier(name)}), {' + '.join(f'int({quote_identifier(name)} > {edge}D)' for edge in edges)}"
        for name, edges in bin_edges.items()
    )
    unpivoted_df = df.selectExpr(
        SNAPSHOT_COLUMN,
        f"stack({len(bin_edges)}, {stack_args}) AS (feature_name, value, bin)",
    )
    snapshot_values = {
        label: when(col(SNAPSHOT_COLUMN) == ts, col("value"))
        for label, ts in (("old", old), ("new", new))
    }
    bin_stats_df = unpivoted_df.groupBy("feature_name", "bin").agg(
        *[
            count(value).alias(f"{label}_count")
            for label, value in snapshot_values.items()
        ],
        *[
            F.sum(value).alias(f"{label}_sum")
            for label, value in snapshot_values.items()
        ],
    )
    all_bins = [
        (name, i) for name, edges in bin_edges.items() for i in range(len(edges) + 1)
    ]
    bins_df = literal_frame(df.sparkSession, all_bins, "feature_name string, bin int")
    bins_df = bins_df.join(bin_stats_df, ["feature_name", "bin"], "left").fillna(0)
    over_clause = "OVER (PARTITION BY feature_name)"
    proportion_exprs = [
        f"({label}_count + 1) / sum({label}_count + 1) {over_clause} AS {label}"
        for label in snapshot_values
    ]
    proportions_df = bins_df.selectExpr("*", *proportion_exprs)
    return proportions_df.groupBy("feature_name").agg(
        *[
            expr(f"try_divide(sum({label}_sum), sum({label}_count)) AS {label}_avg")
            for label in snapshot_values
        ],
        expr("sum((new - old) * ln(new / old)) AS stability_index"),
    )


def rank_correlations(
    df: DataFrame, id_column: str, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the Spearman correlation for each pair of null-filled features, or null if either is constant."""
    feature_names = sorted(feature_names)

    def build_comoment_sql(a: int, b: int) -> str:
        return f"(sum(rank_{a} * rank_{b}) - try_divide(sum(rank_{a}) * sum(rank_{b}), count(*)))"

    correlation_exprs = [
        f"struct({sql_string_literal(feature_names[a])} AS feature_a, {sql_string_literal(feature_names[b])} AS feature_b, "
        f"if(min(rank_{a}) < max(rank_{a}) AND min(rank_{b}) < max(rank_{b}), "
        f"try_divide({build_comoment_sql(a, b)}, sqrt({build_comoment_sql(a, a)} * {build_comoment_sql(b, b)})), NULL) AS rank_correlation)"
        for a, b in combinations(range(len(feature_names)), 2)
    ]
    return _aggregate_to_rows(
        _zero_centered_ranks(df, id_column, feature_names), correlation_exprs
    )


def _zero_centered_ranks(
    df: DataFrame, id_column: str, feature_names: Sequence[str]
) -> DataFrame:
    """Return each entity's rank for the n-th feature as ``rank_<n>``, using the average rank for ties.

    Correlation is shift-invariant, so ranks are offset to give the value 0 a rank of 0. Zeros, by far the most
    frequent value, can then skip the join. The remaining values use a salted join.
    """
    df = materialize(df.select(id_column, *map(quote_identifier, feature_names)))
    stack_args = ", ".join(
        f"{i}, double({quote_identifier(name)})" for i, name in enumerate(feature_names)
    )
    unpivoted_df = df.selectExpr(
        id_column, f"stack({len(feature_names)}, {stack_args}) AS (feature, value)"
    )
    offsets_df = unpivoted_df.groupBy("feature").agg(
        expr("count_if(value < 0) + count_if(value = 0) / 2 AS origin")
    )
    distinct_values_df = rank_distinct_values(unpivoted_df, "value", ["feature"]).join(
        offsets_df, "feature"
    )
    rank_lookup_df = distinct_values_df.selectExpr(
        "feature", "value", "rows_before + tied_rows / 2 - origin AS rank"
    )

    ranked_df = join_salted(
        unpivoted_df.filter("value != 0"),
        rank_lookup_df,
        ["feature", "value"],
        [id_column],
    ).drop("value")
    all_entities_df = df.selectExpr(id_column, "0 AS feature", "0D AS rank")
    rank_columns = [
        expr(f"sum(if(feature = {n}, rank, 0D)) AS rank_{n}")
        for n in range(len(feature_names))
    ]
    return ranked_df.unionByName(all_entities_df).groupBy(id_column).agg(*rank_columns)


def _aggregate_to_rows(df: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Run a single global aggregation and return one row per struct expression, even for empty input."""
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS results").selectExpr(
        "inline(results)"
    )
