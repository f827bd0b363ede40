"""Next-product recommendations using collaborative filtering on view histories.

Interest in each product is regressed on interest in all the others, using the closed form of Steck, "Embarrassingly
Shallow Autoencoders for Sparse Data" (2019). Spark aggregates all histories into product-pair sums in one pass, so
the driver only solves a product-by-product matrix, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    col,
    collect_list,
    count,
    inline,
    log1p,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from traitmill.sources.scratch import materialize
from traitmill.sources.small_tables import literal_array

# The weights are regularised as if this many extra entities had shown no correlation between any two products.
PRIOR_ENTITIES = 300


def recommend_next_products(
    views: DataFrame, ids: DataFrame, products: Sequence[str], offers: int
) -> DataFrame:
    """Return the top ``offers`` unseen products per entity in ``ids``, as id, ``offer_rank`` and ``product``.

    ``views`` has one row (id, ``product``) per view of one of the ``products``. Entities without views are omitted.
    """
    (id_column,) = ids.columns
    if not products:
        return views.selectExpr(id_column, "1 AS offer_rank", "product").limit(0)
    size = len(products)
    names = literal_array(products, "string")
    interest_df = views.groupBy(id_column, "product").agg(
        log1p(count("*")).alias("interest")
    )
    entry = struct(
        (array_position(names, col("product")) - 1).cast("int").alias("position"),
        "interest",
    )
    seen_df = interest_df.groupBy(id_column).agg(
        sort_array(collect_list(entry)).alias("seen")
    )
    histories = materialize(seen_df.join(ids, id_column))
    weights, intercepts = _fit(histories, size)

    # Embed the model as two literals to keep the plan and the generated code small for any number of products.
    weight_matrix = literal_array(weights.tolist(), "array<double>")

    def accumulate_scores(acc: Column, item: Column) -> Column:
        return zip_with(
            acc,
            weight_matrix[item.position],
            lambda score, weight: score + item.interest * weight,
        )

    scores = aggregate(
        "seen", literal_array(intercepts.tolist(), "double"), accumulate_scores
    )
    candidates = transform(
        scores,
        lambda score, i: struct(-score, names[i].alias("product"), i.alias("position")),
    )
    unseen = F.filter(
        candidates, lambda offer: ~array_contains("seen.position", offer.position)
    )
    top_offers = posexplode(F.slice(sort_array(unseen), 1, offers)).alias(
        "place", "offer"
    )
    return histories.select(id_column, top_offers).selectExpr(
        id_column, "place + 1 AS offer_rank", "offer.product"
    )


def _fit(histories: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge weights and intercepts that predict from interests whether each product was viewed.

    The diagonal is constrained to zero so that no product predicts itself.
    """
    # Append a bias term (an extra product with interest 1) so that its row of sums holds the totals over all entities.
    bias_term = f"array(struct({size} AS position, 1D AS interest))"
    exploded_df = histories.selectExpr(
        "seen", f"inline(seen || {bias_term}) AS (row, own)"
    )
    pair_sums = exploded_df.select("row", "own", inline("seen")).groupBy(
        "row", "position"
    )
    pair_sums = pair_sums.agg(
        count("*"), F.sum("interest"), F.sum(col("own") * col("interest"))
    )
    row_indices, col_indices, *totals = (
        column.to_numpy() for column in pair_sums.toArrow().columns
    )
    cooccurrences, interest_sums, gram = matrices = np.zeros((3, size + 1, size))
    matrices[:, row_indices, col_indices] = totals

    n_entities = max(histories.count(), 1)
    mean_interest = interest_sums[size] / n_entities
    view_rate = cooccurrences[size] / n_entities
    scatter = gram[:size] - n_entities * np.outer(mean_interest, mean_interest)
    cross_scatter = interest_sums[:size].T - n_entities * np.outer(
        mean_interest, view_rate
    )
    l2_penalty = max(PRIOR_ENTITIES * np.trace(scatter) / (size * n_entities), 1.0)
    inverse = np.linalg.inv(scatter + l2_penalty * np.eye(size))
    unconstrained = inverse @ cross_scatter
    weights = unconstrained - inverse * (np.diag(unconstrained) / np.diag(inverse))
    return weights, view_rate - mean_interest @ weights
