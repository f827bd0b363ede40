"""Approximate nearest neighbours by cosine, over a sharded index of robust-pruned graphs.

Rows are dealt to shards by a hash of their id, so shards are even however the vectors cluster or repeat. The index
is an ordinary DataFrame that can be stored and searched again. Blocks of queries visit every shard, and each
shard's findings are scored exactly before they are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
)

from traitmill.llm.arrays import (
    as_matrix,
    list_column,
    matrix_column,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from traitmill.llm.pruned_graph import NO_NODE, GraphSettings, beam_search, build_graph
from traitmill.llm.tables import deduplicate_by_key, stored
from traitmill.llm.tasks import arrow_schema, distribute_library
from traitmill.operators.ranking import top_n_per_group

_INDEX_SCHEMA = "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SCORING_BATCH_SIZE = 128


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index every usable row of ``vec_id`` and ``embedding``. Equal vectors in a shard share one node.

    Rows without an id, and vectors that are null, empty, zero or have a null or non-finite component, take no part.
    Of rows that share an id, the one with the greatest vector counts. Other columns are ignored.
    """
    distribute_library(embeddings.sparkSession)
    layout = arrow_schema(_INDEX_SCHEMA)

    def build(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("vec_id")
        vectors, node = np.unique(
            as_matrix(rows["vector"].combine_chunks()), axis=0, return_inverse=True
        )
        vec_ids = list_column(
            rows["vec_id"].to_numpy()[np.argsort(node, kind="stable")],
            lengths_to_offsets(np.bincount(node)),
        )
        graph = build_graph(_directions(vectors), settings).astype(np.int32)
        keys = (rows[name].slice(0, len(vectors)) for name in ("dimensions", "shard"))
        nodes = np.arange(len(vectors))
        return pa.table(
            [*keys, nodes, vec_ids, matrix_column(vectors), matrix_column(graph)],
            schema=layout,
        )

    dealt, shards = _assign_groups(
        _filter_valid_vectors(embeddings), shard_rows, "shard"
    )
    by_shard = dealt.repartitionById(
        max(shards.values(), default=1), col("shard")
    ).groupBy("dimensions", "shard")
    return stored(by_shard.applyInArrow(build, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 96,
    block_rows: int = 16384,
) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine as ``score``.

    Queries are read like the indexed rows, and never find the row with their own id. Scores are computed in double
    precision on the original vectors, and ties go to the smaller id. A query meets only vectors of its own length;
    if those are fewer than ``k`` it gets them all, and with an empty index it gets nothing.
    """
    distribute_library(index.sparkSession)
    layout = arrow_schema(_SEARCH_RESULT_SCHEMA)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return layout.empty_table()
        searched = _Shard(shard)
        batches = block.combine_chunks().to_batches(_SCORING_BATCH_SIZE)
        return pa.concat_tables(
            pa.table(searched.nearest(batch, k, beam), schema=layout)
            for batch in batches
        )

    asked, blocks = _assign_groups(_filter_valid_vectors(queries), block_rows, "block")
    shards = dict(index.groupBy("dimensions").agg(F.max("shard") + 1).collect())
    keys = ["dimensions", "shard", "block"]
    visited = _replicate_to_groups(index, blocks, "block")
    visiting = _replicate_to_groups(asked, shards, "shard")
    found = (
        visited.groupBy(*keys)
        .cogroup(visiting.groupBy(*keys))
        .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
    )
    best = top_n_per_group(found, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")


class _Shard:
    """One shard of the index inside a task."""

    def __init__(self, rows: pa.Table):
        nodes = rows.sort_by("node").combine_chunks().to_batches()[0]
        self._vectors = _rescale_vectors(as_matrix(nodes["vector"]))
        self._graph = as_matrix(nodes["neighbours"])
        self._norms, self._directions = np.linalg.norm(
            self._vectors, axis=1
        ), _directions(self._vectors)
        self._vec_ids = nodes["vec_ids"].flatten().to_numpy()
        self._id_offsets = lengths_to_offsets(
            nodes["vec_ids"].value_lengths().to_numpy()
        )

    def nearest(self, queries: pa.RecordBatch, k: int, beam: int) -> list[np.ndarray]:
        """Query ids, row ids and cosines of up to ``k`` rows per query."""
        query_ids = queries["vec_id"].to_numpy()
        asked = _rescale_vectors(as_matrix(queries["vector"]))
        beams = beam_search(
            self._directions, self._graph, _directions(asked), max(beam, k + 1)
        )
        query, place = np.nonzero(beams != NO_NODE)
        node = beams[query, place]
        products = (self._vectors[node] * asked[query]).sum(axis=1)
        scores = products / (self._norms[node] * np.linalg.norm(asked, axis=1)[query])

        # A node's rows tie, so only its smallest ids can be among the best; one of them may be the query's own.
        copies = np.minimum(np.diff(self._id_offsets)[node], k + 1)
        vec_ids = self._vec_ids[concat_ranges(self._id_offsets[node], copies)]
        query = np.repeat(query, copies)
        scores = np.repeat(scores, copies)
        order = np.lexsort((vec_ids, -scores, query))
        order = order[vec_ids[order] != query_ids[query[order]]]
        best = order[concat_ranges(0, np.diff(run_bounds(query[order]))) < k]
        return [query_ids[query[best]], vec_ids[best], scores[best]]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    usable = deduplicate_by_key(typed, "vec_id", "vector").filter(
        finite & exists("vector", lambda value: value != 0)
    )
    return usable.withColumn("dimensions", F.size("vector"))


def _assign_groups(
    rows: DataFrame, size: int, group: str
) -> tuple[DataFrame, dict[int, int]]:
    """Deal the vectors of each length into groups of about ``size``. Also gives the number of groups per length."""
    counts = dict(rows.groupBy("dimensions").agg(ceil(count("*") / size)).collect())
    return (
        rows.withColumn(
            group, pmod(F.hash("vec_id"), _group_count_for_dimensions(counts))
        ),
        counts,
    )


def _replicate_to_groups(
    rows: DataFrame, counts: dict[int, int], group: str
) -> DataFrame:
    return rows.withColumn(
        group, explode(sequence(lit(0), _group_count_for_dimensions(counts) - 1))
    )


def _group_count_for_dimensions(counts: dict[int, int]) -> Column:
    table = create_map(
        *(lit(number) for entry in counts.items() for number in entry)
    ).cast("map<int, int>")
    return table[col("dimensions")]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two, which changes no cosine but keeps squares from overflowing or vanishing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
