"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_words,
    random_text,
    load_sample_texts,
)
from tests.support import data_dir
from traitmill.llm import queries
from traitmill.llm.minhash import MinHasher
from traitmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_clusters(texts):
    shingle_sets = {n: shingles(text) for n, text in sorted(texts.items())}
    clusters = {n: {n} for n in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(set_a & set_b)
            if 4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b))
            else 0
        )
        if (
            overlap
            and 100 * overlap >= 75 * (len(set_a) + len(set_b) - overlap)
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in shingle_sets
    ]


def make_near_duplicate_texts():
    """Generate pairs at the threshold, a transitive chain, a near-threshold group, a shared passage and duplicates."""
    rng = random.Random(1)
    base_words = random_text(1, 120).split()
    chain_words = random_text(2, 600).split()

    def make_variant(num_edits):
        edit_positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            f"v{rng.random()}" if n in edit_positions else word
            for n, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([2, 3, 3, 4])) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + n, rng.randrange(5, 25))}"
        for n in range(120)
    ]
    texts += [
        random_text(4, 104),
        random_text(4, 79),
        random_text(5, 104),
        random_text(5, 78),
        *[random_text(6, 30)] * 100,
    ]
    texts += [
        random_text(7, 30_000),
        replace_words(random_text(7, 30_000), 100),
        "Two  WORDS",
        "two\x0bwords\n",
        "two\xa0words",
        "É",
        "é",
    ]
    texts += [*EDGE_CASE_TEXTS, None, "", *texts[:200:3]]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("tile", [256, 16])
def test_clusters_match_brute_force(spark, tile):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        cluster_near_duplicates(make_corpus(spark, texts), tile=tile)
    )
    assert list(map(tuple, actual.values())) == reference_clusters(texts)


def test_report_matches_brute_force(spark):
    actual = collect_by_id(queries.near_duplicate_report(spark, data_dir("sf0.01")))
    assert list(map(tuple, actual.values())) == reference_clusters(load_sample_texts())


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([None, "a b", "A B", None], [0, 1, 3])]
)
def test_deduplication_preserves_all_columns(spark, texts, kept):
    docs = make_corpus(spark, texts)
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, list(collect_by_id(deduplicated))) == (
        docs.columns,
        kept,
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_estimates_are_unbiased(bits):
    hasher = MinHasher(bits=bits)
    texts = [random_text(n, 200) for n in range(100)]
    edited_texts = [replace_words(text, 20) for text in texts]
    signatures, _ = hasher.sketch(hasher.shingle_sets(pa.array(texts + edited_texts)))
    assert signatures.shape == (200, 3 * bits)
    estimates = hasher.estimate(signatures)
    mean_jaccard = np.mean(
        [
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            for a, b in zip(texts, edited_texts)
        ]
    )
    assert np.diagonal(estimates, 100).mean() == pytest.approx(mean_jaccard, abs=0.02)
    assert np.diagonal(estimates, 1).mean() == pytest.approx(0, abs=0.02)


def test_pairs_at_threshold_pass_lsh_banding_and_similarity_prefilter():
    hasher = MinHasher()
    for long_length, short_length in ((8, 7), (44, 34)):
        texts = [
            random_text(n, length)
            for length in (long_length, short_length)
            for n in range(500)
        ]
        signatures, buckets = hasher.sketch(hasher.shingle_sets(pa.array(texts)))
        assert (buckets[:500] == buckets[500:]).any(axis=1).all()
        assert (
            np.diagonal(hasher.estimate(signatures), 500).min()
            >= hasher.lowest_estimate
        )
