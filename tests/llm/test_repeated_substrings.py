"""Tests for repeated substring removal and the underlying suffix ranking against brute force."""

import hashlib
import random
import re
from functools import partial

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_words,
    random_text,
    load_sample_texts,
)
from tests.support import data_dir, count_shuffled_rows
from traitmill.llm import queries
from traitmill.llm.arrays import stable_argsort
from traitmill.llm.repeated_substrings import remove_repeated_substrings
from traitmill.llm.shared_stretches import PART_WINDOWS, shared_stretches
from traitmill.llm.suffix_ranks import SuffixBlock, rank_suffixes
from traitmill.llm.tables import ScratchSpace
from traitmill.llm.tasks import map_slices
from traitmill.sources.small_tables import literal_frame


def reference_substring_removal(texts, min_length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removal_mask = np.zeros(len(data), bool)
        for start in (start for start, window in enumerate(windows) if window in seen):
            removal_mask[start : start + min_length] = True
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask.tobytes())]
        yield doc_id, len(data), removal_mask.sum(), spans, np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


def make_overlapping_texts():
    """Generate excerpts around the length threshold, duplicates, periodic texts and within-document repeats."""
    rng = random.Random(1)
    source = random_text(1, 400)
    excerpts = [
        source[start : start + rng.randrange(30, 130)]
        for start in rng.choices(range(2000), k=120)
    ]
    texts = [
        f"{random_text(n, rng.randrange(4))}{excerpt}{random_text(-n, rng.randrange(4))}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        *[random_text(2, 80)] * 60,
        *(replace_words(random_text(3, 300), 9 + n, n) for n in range(20)),
        random_text(4, 30) * 3,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "b" + "a" * 70,
        "ab" * 500,
        "ba" * 40,
        "é" * 25,
        "xé" + "é" * 24,
    ]
    texts += [
        "".join(rng.choices(["0" * 11, "1" * 7], k=40)) for _ in range(30)
    ] + EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("length", [50, 16, 77])
def test_removal_matches_brute_force(spark, length):
    texts = make_overlapping_texts()
    actual = collect_by_id(
        remove_repeated_substrings(make_corpus(spark, texts), length)
    )
    assert list(map(tuple, actual.values())) == list(
        reference_substring_removal(texts, length)
    )


def test_matches_span_chunk_boundaries_but_not_document_boundaries(spark):
    long_text = random_text(1, 170_000, "abcdefghijklmnop")
    boundary = slice(PART_WINDOWS - 20, PART_WINDOWS + 60)
    actual = collect_by_id(
        remove_repeated_substrings(
            make_corpus(
                spark,
                [
                    long_text[boundary],
                    long_text[:30],
                    long_text[30:60],
                    long_text[-50:],
                    long_text,
                ],
            )
        )
    )
    assert actual[4].spans == [
        (boundary.start, boundary.stop),
        (len(long_text) - 50, len(long_text)),
    ]


def test_passage_shared_by_two_documents_is_removed_from_every_slice_that_repeats_it(
    spark, monkeypatch
):
    monkeypatch.setattr("traitmill.llm.repeated_substrings.PART_WINDOWS", 400)
    monkeypatch.setattr(
        "traitmill.llm.shared_stretches.map_slices", partial(map_slices, size=1500)
    )
    texts = {}
    for n in range(40):
        passage = random_text(n, 20)
        text_with_repeats = (
            " ".join(
                f"{passage} {random_text(1000 + 3 * n + i, 150)}" for i in range(3)
            )
            + passage
        )
        texts[2 * n], texts[2 * n + 1] = (
            (passage, text_with_repeats) if n % 4 else (text_with_repeats, passage)
        )
    actual = collect_by_id(remove_repeated_substrings(make_corpus(spark, texts)))
    assert list(map(tuple, actual.values())) == list(
        reference_substring_removal(texts, 50)
    )


def make_text_chunks(spark, texts):
    rows = [(doc_id, 0, text.encode()) for doc_id, text in enumerate(texts)]
    return literal_frame(spark, rows, "doc_id long, start long, bytes binary")


def test_removal_matches_brute_force_with_many_buckets_and_ranges(spark, monkeypatch):
    monkeypatch.setattr("traitmill.llm.shared_stretches._TEXT_BYTES_PER_BUCKET", 3_000)
    monkeypatch.setattr("traitmill.llm.suffix_ranks._PAIRS_PER_RANGE", 500)
    texts = make_overlapping_texts()
    actual = collect_by_id(remove_repeated_substrings(make_corpus(spark, texts)))
    assert list(map(tuple, actual.values())) == list(
        reference_substring_removal(texts, 50)
    )


def test_anchors_are_not_shuffled_as_one_row_per_document_and_bucket(
    spark, monkeypatch
):
    texts = [random_text(n // 2, 200) for n in range(1000)]
    monkeypatch.setattr(
        "traitmill.llm.shared_stretches._TEXT_BYTES_PER_BUCKET",
        sum(map(len, texts)) // 20,
    )
    with ScratchSpace(spark) as scratch:
        assert count_shuffled_rows(
            spark, lambda: shared_stretches(make_text_chunks(spark, texts), 50, scratch)
        ) < 2 * len(texts)


def test_phrases_well_below_min_length_are_filtered_before_ranking(spark):
    phrases = [random_text(1000 + n, 20, "abcdefghijklmnop")[:40] for n in range(50)]
    texts = [
        f"{random_text(n, 20)}{n % 2}{phrases[n // 2]}{n % 2}{random_text(2000 + n, 20)}"
        for n in range(100)
    ]
    with ScratchSpace(spark) as scratch:
        assert (
            shared_stretches(make_text_chunks(spark, texts), 50, scratch).count() == 0
        )


@pytest.mark.parametrize("count", [0, 1, 2, 4096, 4097])
def test_multi_key_stable_argsort_matches_lexsort(count):
    rng = np.random.default_rng(count)
    signed = rng.choice(np.array([-(2**63), -1, 0, 1, 2**63 - 1]), count)
    unsigned = rng.choice(np.array([0, 1, 2**40, 2**63, 2**64 - 1], np.uint64), count)
    keys = signed, np.full(count, 7), unsigned, rng.integers(-3, 3, count, np.int32)
    assert stable_argsort(*keys).tolist() == np.lexsort(keys[::-1]).tolist()


@pytest.mark.parametrize(
    "texts",
    [[], [None, "short"], [random_text(1, 50), random_text(2, 50)]],
    ids=["empty", "short", "unique"],
)
def test_removes_nothing_without_repeats(spark, texts):
    actual = collect_by_id(remove_repeated_substrings(make_corpus(spark, texts)))
    assert [row.kept for row in actual.values()] == [
        (text or "").encode() for text in texts
    ]


def test_report_matches_brute_force(spark):
    actual = collect_by_id(queries.repeated_substring_report(spark, data_dir("sf0.01")))
    expected = reference_substring_removal(load_sample_texts(), 50)
    assert list(actual.values()) == [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]


def test_suffix_ranks_follow_lexicographic_byte_order(spark):
    data = bytes(
        random.Random(1).choices(
            [0, 1, 127, 128, 255], weights=[30, 1, 1, 1, 1], k=3000
        )
    )
    spans = literal_frame(
        spark, [(1, 0, data), (2, 0, data)], "doc_id long, start long, bytes binary"
    )
    with ScratchSpace(spark) as scratch:
        blocks = [
            SuffixBlock.read(row) for row in rank_suffixes(spans, 40, scratch).collect()
        ]
    ranks = np.concatenate([block.states >> 1 for block in blocks]).reshape(2, -1)
    ranked_prefixes = sorted(
        {
            (rank, data[start : start + 40])
            for doc_ranks in ranks
            for start, rank in enumerate(doc_ranks)
            if rank
        }
    )
    assert [prefix for _, prefix in ranked_prefixes] == sorted(
        {data[start : start + 40] for start in range(len(data) - 39)}
    )
    assert len(dict(ranked_prefixes)) == len(ranked_prefixes)
