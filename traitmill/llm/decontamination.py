"""Detect exact or edited copies of benchmark items in training documents using seed-and-extend alignment.

An item's seeds are its rare word n-grams: those whose words are infrequent in the corpus and that are not part of a
short template shared by many items. Passages around candidate seeds are joined to the items on those seeds, and each
pair is scored by word-level Smith-Waterman alignment. Case and punctuation are ignored. Items with identical text are
deduplicated for seeding and alignment, but each is reported.

The benchmark stays distributed and can be of any size. Only two arrays of bounded size are broadcast: hashed word
frequencies, and a Bloom filter that avoids shuffling passages that cannot contain a seed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from traitmill.llm.alignment import MATCH, align
from traitmill.llm.arrays import (
    binary_column,
    hash_ngrams,
    list_column,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
)
from traitmill.llm.tables import (
    ScratchSpace,
    documents,
    join_group_summaries,
    join_skewed_lookup,
    deduplicate_by_key,
    collect_salts,
    stored,
)
from traitmill.llm.tasks import Columns, map_slices, aggregate_counts
from traitmill.llm.words import WordSpans

_PASSAGE_KEY = ["doc_id", "place"]
_WORD_BUCKETS = 1 << 18
_FILTER_SLOTS_PER_SEED = 512
_MAX_FILTER_SLOTS = 1 << 25


@dataclass(frozen=True)
class LeakCriteria:
    """Seed and leak thresholds. A matching word scores 2; a substitution, insertion or deletion scores -1.

    A seed is an n-gram of ``seed_words`` words whose corpus frequencies multiply to at most ``2 ** -seed_bits`` and
    that is not part of its item's template. The template is the item's most widely shared text, as long as it occurs
    in more than ``seed_items`` distinct items, has at most ``template_words`` words and covers less than
    ``min_similarity`` of the item. Longer shared text is seeded regardless of how many items contain it. An item's
    ``min_seeds`` rarest n-grams are always seeds, as are those of shared text covering at least ``min_similarity``
    of the item.

    A leak must score at least ``min_similarity`` times the exact-match score, or ``sure_score`` (13 matching words)
    regardless of item length. It must also reach ``min_score``, because items under six words can match by chance.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    seed_items: int = 8
    min_seeds: int = 4
    min_similarity: float = 0.5
    sure_score: int = 26
    min_score: int = 12
    template_words: int = 32


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per leaked passage and benchmark item.

    ``benchmark_df`` must have ``item_id`` and ``text``. The output has ``doc_id``, ``item_id``, ``score``,
    ``similarity``, ``start`` and ``end`` (code point offsets in the document, end exclusive). Null or empty text on
    either side produces no matches, nor does an empty table. Edge cases in both inputs are handled as described in
    ``tables.documents``.
    """
    texts_df = documents(docs_df)
    all_items_df = documents(
        benchmark_df.select(col("item_id").alias("doc_id"), "text")
    ).toDF("copy_id", "item")
    with ScratchSpace(docs_df.sparkSession) as scratch:
        canonical_id = F.min("copy_id").alias("item_id")
        deduplicated_df = scratch.materialize(
            all_items_df.groupBy("item").agg(canonical_id, collect_salts("copy_id"))
        )
        items_df = deduplicated_df.drop("salts")
        seeds_df = scratch.materialize(
            _select_rare_seeds(
                items_df, _compute_word_surprisal(texts_df), criteria, scratch
            )
        )
        passages_df = scratch.materialize(
            _extract_candidate_passages(
                texts_df, _build_seed_bloom_filter(seeds_df), criteria.seed_words
            )
        )
        hits_df = passages_df.select(
            *_PASSAGE_KEY, explode(array_distinct("seeds")).alias("seed")
        )
        # Salt the seed and item joins to handle skew: one item may have leaked into a large part of the corpus.
        pairs_df = scratch.materialize(
            join_skewed_lookup(hits_df, seeds_df, "seed")
            .select(*_PASSAGE_KEY, "item_id")
            .distinct()
        )
        text_pairs_df = join_skewed_lookup(pairs_df, items_df, "item_id").join(
            passages_df.drop("seeds"), _PASSAGE_KEY
        )
        aligned_df = _align_pairs(text_pairs_df.repartition(*_PASSAGE_KEY, "item_id"))
        is_match = (col("similarity") >= criteria.min_similarity) | (
            col("score") >= criteria.sure_score
        )
        leaks_df = scratch.materialize(
            aligned_df.filter(
                is_match & (col("score") >= criteria.min_score)
            ).distinct()
        )
        all_leaks_df = join_skewed_lookup(
            leaks_df,
            join_group_summaries(all_items_df, deduplicated_df, "item", "copy_id").drop(
                "item"
            ),
            "item_id",
        )
        return stored(
            all_leaks_df.withColumn("item_id", col("copy_id")).select(leaks_df.columns)
        )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked item count and highest-scoring leak (nulls if clean)."""
    best_leak = F.min(
        struct(
            (-col("score")).alias("order"),
            "item_id",
            "start",
            "end",
            "score",
            "similarity",
        )
    )
    leaks_df = find_leaks(docs_df, benchmark_df, criteria)
    summary_df = leaks_df.groupBy("doc_id").agg(
        F.size(collect_set("item_id")).alias("n_items"), best_leak.alias("best")
    )
    return (
        documents(docs_df)
        .join(summary_df, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("n_items", lit(0)).cast("long").alias("n_items"),
            *(
                f"best.{name}"
                for name in ("item_id", "score", "similarity", "start", "end")
            ),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that contain a leak, preserving all input columns."""
    return deduplicate_by_key(docs_df).join(
        find_leaks(docs_df, benchmark_df, criteria).select("doc_id"), "doc_id", "anti"
    )


def _word_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _compute_word_surprisal(texts_df: DataFrame) -> np.ndarray:
    """Compute the surprisal, in bits, of each word hash bucket from corpus-wide counts."""

    def update_counts(bucket_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(bucket_counts, _word_buckets(WordSpans.of(batch["text"]).hashes()), 1)

    counts = aggregate_counts(texts_df.select("text"), update_counts, _WORD_BUCKETS) + 1
    return np.log2(counts.sum() / counts).astype(np.float32)


def _select_rare_seeds(
    items_df: DataFrame,
    surprisal: np.ndarray,
    criteria: LeakCriteria,
    scratch: ScratchSpace,
) -> DataFrame:
    """Select each item's seeds, returning ``item_id``, ``seed`` and the item's word count as ``item_words``."""
    surprisal_broadcast = items_df.sparkSession.sparkContext.broadcast(surprisal)

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = WordSpans.of(batch["item"])
        hashes = words.hashes()
        seeds, offsets = hash_ngrams(hashes, words.offsets, criteria.seed_words)
        item_rows = owners(offsets)
        positions = np.arange(len(seeds)) - offsets[item_rows]
        word_starts = words.offsets[item_rows] + positions
        word_indices = np.minimum(
            word_starts[:, None] + np.arange(criteria.seed_words),
            words.offsets[item_rows + 1, None] - 1,
        )
        bits = surprisal_broadcast.value[_word_buckets(hashes)][word_indices].sum(
            axis=1
        )
        return (
            batch["item_id"].take(item_rows),
            np.diff(words.offsets)[item_rows],
            seeds.view(np.int64),
            bits,
            positions,
        )

    ngrams_df = (
        map_slices(
            items_df,
            extract_ngrams,
            "item_id long, item_words long, seed long, bits float, position long",
            "item",
        )
        .groupBy("item_id", "item_words", "seed", "bits")
        .agg(collect_list("position").alias("positions"))
    )
    item_frequency = greatest(count("*"), lit(criteria.seed_items)).alias("holders")
    # Template n-grams may occur in every item, so join the counts back with a salt to handle skew.
    counts_df = ngrams_df.groupBy("seed").agg(item_frequency, collect_salts("item_id"))
    ngrams_with_counts_df = scratch.materialize(
        join_group_summaries(ngrams_df, counts_df, "seed", "item_id")
    )

    is_frequent = col("holders") > criteria.seed_items
    limits_df = _item_frequency_limits(
        ngrams_with_counts_df.filter(is_frequent), criteria
    )
    in_template = col("holders") > greatest(
        lit(criteria.seed_items), "main_holders", "long_holders"
    )
    is_rare = ~in_template & (col("bits") >= criteria.seed_bits)
    rarity_rank = row_number().over(
        Window.partitionBy("item_id").orderBy("holders", desc("bits"), "seed")
    )
    main_rank = row_number().over(
        Window.partitionBy("item_id", "in_main").orderBy(desc("bits"), "seed")
    )
    ranked_df = (
        ngrams_with_counts_df.join(limits_df, "item_id", "left")
        .withColumn("in_main", is_frequent & (col("holders") <= col("main_holders")))
        .withColumn("place", least(rarity_rank, when(col("in_main"), main_rank)))
    )
    return ranked_df.filter(is_rare | (col("place") <= criteria.min_seeds)).select(
        "item_id", "seed", "item_words"
    )


def _item_frequency_limits(ngrams_df: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return, per item, the highest item frequency at which its shared text is too long for a template, or null.

    Words are counted in descending order of item frequency, which distinguishes a template from an adjacent shared
    passage. The cumulative count reaches ``min_similarity`` of the item at ``main_holders`` and exceeds
    ``template_words`` at ``long_holders``.
    """
    last_position = least(col("position") + criteria.seed_words, "item_words") - 1
    words_df = (
        ngrams_df.withColumn("position", explode("positions"))
        .withColumn("word", explode(sequence("position", last_position)))
        .groupBy("item_id", "item_words", "word")
        .agg(F.max("holders").alias("holders"))
        .withColumn(
            "covered",
            count("*").over(Window.partitionBy("item_id").orderBy(desc("holders"))),
        )
    )
    covered_words = col("covered")
    item_frequency = col("holders")
    return words_df.groupBy("item_id").agg(
        F.max(
            when(
                covered_words / col("item_words") >= criteria.min_similarity,
                item_frequency,
            )
        ).alias("main_holders"),
        F.max(when(covered_words > criteria.template_words, item_frequency)).alias(
            "long_holders"
        ),
    )


def _build_seed_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter whose slots also store the log2 of the search radius around a seed, in words.

    An alignment with a positive score spans less than three times the item's word count, which bounds the radius.
    """
    size = min(
        1 << (seeds_df.count() * _FILTER_SLOTS_PER_SEED).bit_length(), _MAX_FILTER_SLOTS
    )
    slots_df = seeds_df.selectExpr(
        f"explode(array(int(seed & {size - 1}), int(shiftright(seed, 32) & {size - 1}))) AS cell",
        "tinyint(ceil(log2(3 * item_words))) AS reach",
    )
    slots, log_radii = (
        column.to_numpy()
        for column in slots_df.groupBy("cell").max("reach").toArrow().columns
    )
    bloom_filter = np.zeros(size, np.uint8)
    bloom_filter[slots] = log_radii
    return bloom_filter


def _extract_candidate_passages(
    texts_df: DataFrame, seed_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Extract the passages around n-grams that pass the Bloom filter, with their ``offset`` and candidate ``seeds``.

    Hits with the same search radius are grouped into windows of four times that radius, one passage per window.
    Passage length therefore scales with item length, not document length, even if a document contains a whole
    benchmark.
    """
    filter_broadcast = texts_df.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        bloom_filter = filter_broadcast.value
        words = WordSpans.of(batch["text"])
        ngrams, offsets = hash_ngrams(words.hashes(), words.offsets, seed_words)
        ngrams = ngrams.view(np.int64)
        slot_mask = len(bloom_filter) - 1
        log_radii = np.minimum(
            bloom_filter.take(ngrams & slot_mask),
            bloom_filter.take((ngrams >> 32) & slot_mask),
        )
        hits = np.flatnonzero(log_radii)
        hit_rows = np.searchsorted(offsets, hits, side="right") - 1
        positions = hits - offsets[hit_rows]
        hit_log_radii = log_radii[hits].astype(np.int64)
        keys = positions >> (hit_log_radii + 2), hit_log_radii, hit_rows
        order = np.lexsort(keys)
        bounds = run_bounds(*(key[order] for key in keys))
        first_hits = order[bounds[:-1]]
        last_hits = order[bounds[1:] - 1]

        doc_rows = hit_rows[first_hits]
        radii = 1 << hit_log_radii[first_hits]
        word_starts = words.offsets[doc_rows] + np.maximum(
            positions[first_hits] - radii, 0
        )
        word_ends = np.minimum(
            words.offsets[doc_rows] + positions[last_hits] + radii,
            words.offsets[doc_rows + 1],
        )
        starts = words.starts[word_starts]
        ends = words.ends[word_ends - 1]
        char_offsets = np.zeros_like(starts)
        for low, high in pairwise(run_bounds(doc_rows)):
            char_offsets[low:high] = words.code_points(doc_rows[low], starts[low:high])
        passages = binary_column(
            words.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        return (
            batch["doc_id"].take(doc_rows),
            positions[first_hits],
            char_offsets,
            passages,
            list_column(ngrams[hits[order]], bounds),
        )

    return map_slices(
        texts_df,
        extract_passages,
        "doc_id long, place long, offset long, passage string, seeds array<long>",
        "text",
    )


def _align_pairs(pairs_df: DataFrame) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Columns:
        items = WordSpans.of(batch["item"])
        passages = WordSpans.of(batch["passage"])
        item_hashes, passage_hashes = (
            np.split(words.hashes(), words.offsets[1:-1]) for words in (items, passages)
        )
        scores = np.zeros(len(batch), np.int64)
        spans = np.zeros((2, len(batch)), np.int64)
        for row, word_offset in enumerate(passages.offsets[:-1]):
            scores[row], start, end = align(item_hashes[row], passage_hashes[row])
            if scores[row]:
                byte_span = np.array(
                    [
                        passages.starts[word_offset + start],
                        passages.ends[word_offset + end - 1],
                    ]
                )
                spans[:, row] = passages.code_points(row, byte_span)
        similarity = scores / (MATCH * np.diff(items.offsets))
        return (
            batch["doc_id"],
            batch["item_id"],
            scores,
            similarity,
            *(spans + batch["offset"].to_numpy()),
        )

    schema = (
        "doc_id long, item_id long, score long, similarity double, start long, end long"
    )
    return map_slices(pairs_df, align_batch, schema, "passage")
