"""Near-duplicate document clustering with b-bit MinHash LSH, without enumerating all pairs within a cluster.

Documents that share an LSH band are candidates. They are screened by packed signature, then verified on their full
shingle sets. Comparisons run in blocks (keyed by ``cell``) of a few hundred documents and skip already connected pairs:

1. Exact duplicates are collapsed to their first occurrence.
2. Each document is compared with its most frequent bucket leader (the smallest id in a bucket). This connects clusters
   of any size in linear work.
3. In every bucket that still spans several clusters, all cross-cluster pairs are compared, tile by tile. No candidate
   pair is missed, and a large cluster is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    sha2,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
)

from traitmill.llm.arrays import as_matrix, matrix_column, run_bounds
from traitmill.llm.minhash import MinHasher
from traitmill.llm.tables import (
    ScratchSpace,
    documents,
    join_group_summaries,
    join_skewed_lookup,
    deduplicate_by_key,
    collect_salts,
    stored,
)
from traitmill.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    align_batches_to_groups,
)
from traitmill.operators.components import connected_components

_SKETCH_SCHEMA = "doc_id long, digest binary, n_shingles long, signature array<long>, buckets array<long>"

# Assigns a document to a block. Two documents are compared if their sides sum to 0 and `band` is their first shared band.
_BLOCK_ASSIGNMENT_SCHEMA = "cell long, band int, side int, component long, doc_id long"
_BLOCK_ASSIGNMENT_COLUMNS = [
    field.split()[0] for field in _BLOCK_ASSIGNMENT_SCHEMA.split(", ")
]
_ANY_BAND = -1


def cluster_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), tile: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag marking each cluster's representative.

    A cluster is a connected component of the similarity graph, identified by its smallest id. A text with fewer words
    than the shingle size forms a single shingle. A text that is null or has no words has no shingles and matches
    nothing, not even an identical text. See ``tables.documents`` for how other malformed rows are handled. Empty input
    returns no rows. ``tile`` controls the block size and does not affect the result.
    """
    texts = documents(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.materialize(_compute_sketches(texts, hasher))
        non_empty = sketches.filter("n_shingles > 0")
        duplicate_rows = _drop_singleton_groups(
            non_empty.select("doc_id", "digest"), "digest"
        ).filter("doc_id != leader")
        exact_duplicates = scratch.materialize(
            duplicate_rows.select("doc_id", "leader")
        )

        deduplicated = non_empty.join(exact_duplicates, "doc_id", "anti")
        banded = deduplicated.select(
            "doc_id", posexplode("buckets").alias("band", "bucket")
        )
        members = scratch.materialize(_drop_singleton_groups(banded, "bucket"))
        candidate_sketches = sketches.drop("digest").join(
            members.select("doc_id").distinct(), "doc_id"
        )
        candidates = scratch.materialize(candidate_sketches.join(texts, "doc_id"))

        first_pass = connected_components(
            _verify_candidates(
                _assign_blocks_by_leader(members, tile), candidates, hasher
            )
        )
        clustered = scratch.materialize(_with_root(members, first_pass, "component"))
        assignments = _screen_candidates(
            _assign_blocks_across_clusters(clustered, tile), candidates, hasher
        )
        second_pass = connected_components(
            _verify_candidates(assignments, candidates, hasher)
        )

        components = _merge_components(
            exact_duplicates.toDF("node", "root"),
            _merge_components(first_pass, second_pass),
        )
        result = _with_root(
            sketches.select("doc_id", "n_shingles"), components, "component_id"
        )
        return stored(result.withColumn("kept", col("doc_id") == col("component_id")))


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, hasher).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_key(docs).join(duplicate_ids, "doc_id", "anti")


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = hasher.shingle_sets(batch["text"])
        return (
            batch["doc_id"],
            batch["digest"],
            list(map(len, shingles)),
            *map(matrix_column, hasher.sketch(shingles)),
        )

    return map_slices(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        sketch_batch,
        _SKETCH_SCHEMA,
        "text",
    )


def _drop_singleton_groups(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding the group's smallest ``doc_id`` as ``leader``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"),
        count("*").alias("size"),
        collect_salts("doc_id"),
    )
    return join_group_summaries(df, groups.filter("size > 1").drop("size"), key)


def _with_root(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add each document's root from ``components``, defaulting to its own ``doc_id``."""
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.withColumn(output_col, coalesce("root", "doc_id")).drop(
        "node", "root"
    )


def _merge_components(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings. Roots of ``children`` may be nodes of ``parents`` and may be heavily skewed."""
    joined = join_skewed_lookup(
        children,
        parents.selectExpr("node AS root", "root AS top"),
        "root",
        member="node",
        how="left",
    )
    return joined.selectExpr("node", "coalesce(top, root) AS root").unionByName(parents)


def _tile_id(num_tiles: Column | str) -> Column:
    return pmod(F.hash("doc_id"), num_tiles)


def _assign_blocks_by_leader(members: DataFrame, tile: int) -> DataFrame:
    """Group documents by most frequent bucket leader and split each group into blocks that all include the leader."""
    followers = (
        members.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(mode("leader", True).alias("leader"))
    )
    leaders = followers.groupBy("leader").agg(
        ceil(count("*") / tile).alias("tiles"), collect_salts("doc_id")
    )
    follower_tiles = join_group_summaries(followers, leaders, "leader").select(
        "leader", _tile_id("tiles").alias("tile"), "doc_id"
    )
    leader_tiles = leaders.selectExpr(
        "leader", "explode(sequence(0, tiles - 1)) AS tile", "leader AS doc_id"
    )
    return follower_tiles.unionByName(leader_tiles).selectExpr(
        "xxhash64(leader, tile) AS cell",
        f"{_ANY_BAND} AS band",
        "0 AS side",
        "doc_id AS component",
        "doc_id",
    )


def _assign_blocks_across_clusters(members: DataFrame, tile: int) -> DataFrame:
    """Create a block for each pair of tiles in a bucket, unless both belong to the bucket's largest cluster."""
    clusters = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), collect_salts("doc_id")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil(F.max("size") / tile).alias("inner_tiles"),
        ceil((F.sum("size") - F.max("size")) / tile).alias("outer_tiles"),
        bit_or("salts").alias("salts"),
    )
    in_largest = col("component") == col("largest")
    outer_tiles = col("outer_tiles")
    own_tile = when(in_largest, outer_tiles + _tile_id("inner_tiles")).otherwise(
        _tile_id(outer_tiles)
    )
    num_paired_tiles = when(in_largest, outer_tiles).otherwise(
        outer_tiles + col("inner_tiles")
    )
    return (
        join_group_summaries(members, buckets.filter("outer_tiles > 0"), "bucket")
        .withColumn("own", own_tile)
        .withColumn("other", explode(sequence(lit(0), num_paired_tiles - 1)))
        .withColumn(
            "cell", xxhash64("bucket", least("own", "other"), greatest("own", "other"))
        )
        .withColumn("side", signum(col("own") - col("other")).cast("int"))
        .select(*_BLOCK_ASSIGNMENT_COLUMNS)
    )


def _screen_candidates(
    assignments: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Keep the block assignments that are part of a candidate pair, without shuffling document text."""

    def screen_block(cell: pa.RecordBatch) -> Columns:
        paired_indices = np.union1d(*_find_candidate_pairs(cell, hasher))
        return [
            cell[name].to_numpy()[paired_indices] for name in _BLOCK_ASSIGNMENT_COLUMNS
        ]

    return _map_blocks(
        assignments.join(candidates.drop("text"), "doc_id"),
        screen_block,
        _BLOCK_ASSIGNMENT_SCHEMA,
    )


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return component edges that connect all similar pairs. Each block emits fewer edges than it has rows."""
    return _map_blocks(
        assignments.join(candidates, "doc_id"),
        partial(_link_block_components, hasher=hasher),
        "node long, root long",
    )


def _map_blocks(
    assignments: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "cell"):
            bounds = pairwise(run_bounds(batch["cell"].to_numpy()))
            results = [func(batch.slice(start, end - start)) for start, end in bounds]
            yield [np.concatenate(column) for column in zip(*results, strict=True)]

    return map_partitions(
        assignments.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        schema,
    )


def _find_candidate_pairs(
    cell: pa.RecordBatch, hasher: MinHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs assigned to this block that pass signature screening, by descending estimated similarity."""
    side, component, sizes = (
        cell[name].to_numpy() for name in ("side", "component", "n_shingles")
    )
    estimates = hasher.estimate(as_matrix(cell["signature"]))
    should_compare = (side[:, None] == -side) & (component[:, None] < component)
    left, right = np.nonzero(should_compare & (estimates >= hasher.lowest_estimate))

    buckets = as_matrix(cell["buckets"])
    band = cell["band"][0].as_py()
    shared_bands = buckets[left] == buckets[right]
    mask = (
        shared_bands.any(axis=1)
        if band == _ANY_BAND
        else shared_bands.argmax(axis=1) == band
    )
    mask &= 100 * np.minimum(sizes[left], sizes[right]) >= hasher.percent * np.maximum(
        sizes[left], sizes[right]
    )
    left, right = left[mask], right[mask]
    order = np.argsort(-estimates[left, right])
    return left[order], right[order]


def _link_block_components(cell: pa.RecordBatch, hasher: MinHasher) -> Columns:
    get_shingles = cache(
        lambda row_idx: hasher.shingle_sets(cell["text"].slice(row_idx, 1))[0]
    )
    components = cell["component"].to_numpy()
    roots = components.copy()
    left, right = _find_candidate_pairs(cell, hasher)
    while len(left):
        if hasher.are_similar(get_shingles(left[0]), get_shingles(right[0])):
            min_root, max_root = sorted((roots[left[0]], roots[right[0]]))
            roots[roots == max_root] = min_root
            pending = roots[left] != roots[right]
        else:
            pending = slice(1, None)
        left, right = left[pending], right[pending]
    return components[roots != components], roots[roots != components]
