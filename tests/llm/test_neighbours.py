"""Tests for approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.corpus import load_sample_rows
from tests.support import data_dir, collect_sorted
from traitmill.llm import queries
from traitmill.llm.neighbours import build_index, search_index
from traitmill.llm.pruned_graph import NO_NODE, GraphSettings, robust_prune
from traitmill.sources.small_tables import literal_frame


def make_embeddings(spark, rows):
    embeddings = literal_frame(spark, rows, "vec_id long, embedding array<double>")
    return embeddings.withColumns(
        dict.fromkeys(["shard", "rank", "vector"], lit("clash"))
    )


def recall(results_df, vectors, query_stride):
    """Validate the ranks and scores of the search results and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in collect_sorted(results_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
    assert list(neighbours_by_query) == list(range(0, len(vectors), query_stride))
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 5
        fifth_best_score = np.sort(
            np.delete(unit_vectors @ unit_vectors[query_id], query_id)
        )[-5]
        hits += sum(-score >= fifth_best_score - 1e-12 for score, _ in neighbours)
    return hits / (5 * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in load_sample_rows("embeddings", "sf0.1")]
    )
    assert (
        recall(queries.nearest_neighbours(spark, data_dir("sf0.1")), vectors, 50)
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 24))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.02 * vectors[1::3]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings, shard_rows=2000)
    assert collect_sorted(index.select(explode("vec_ids"))) == [
        (n,) for n in range(len(vectors))
    ]
    results_df = search_index(
        index, embeddings.filter("vec_id % 20 = 0"), k=5, block_rows=100
    ).cache()
    assert recall(results_df, vectors, 20) >= 0.95
    assert collect_sorted(results_df.filter("query_id = 0").select("vec_id")) == [
        (3,),
        (6,),
        (9,),
        (12,),
        (15,),
    ]
    results_df.unpersist()


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [-1e300, 0.0]),
        (4, [0.0, -2.0]),
        (5, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    actual = collect_sorted(search_index(build_index(embeddings), embeddings, k=5))
    assert actual[:3] == [(1, 1, 2, 0.0), (1, 2, 4, 0.0), (1, 3, 3, -1.0)]
    assert [row[0] for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_empty_index_or_queries_produce_no_results(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df, k=5).count() == 0
    assert search_index(build_index(single_row_df), empty_df, k=5).count() == 0


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.0, [1, 3]), (1.2, [1, 3, 4]), (3.0, [1, 3, 2, 4])]
)
def test_robust_prune_drops_occluded_neighbours(relaxation, kept):
    angles = np.radians([0, 5, 10, -12, 90])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[4, 2, 2, 0, NO_NODE, 3, 1]])
    (edges,) = robust_prune(
        vectors,
        np.array([0]),
        candidates,
        GraphSettings(degree=4, relaxation=relaxation),
    )
    assert edges[edges != NO_NODE].tolist() == kept
