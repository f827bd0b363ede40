"""Tests for detecting exact and edited copies of benchmark items. All items and edits are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_words,
    random_text,
    load_sample_rows,
    load_sample_texts,
)
from tests.support import data_dir
from traitmill.llm import queries
from traitmill.llm.alignment import GAP, MATCH, MISMATCH, align
from traitmill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from traitmill.sources.small_tables import literal_frame

TEMPLATE = "Read the question below with care and then choose the one answer that fits it best:"
ITEMS = {
    1: random_text(1, 40),
    2: random_text(2, 800),
    3: "too short",
    4: None,
    5: "一个人在山上看见了三只鸟和两条河请问一共有多少",
    **{n: f"{TEMPLATE} {random_text(n, 20)}" for n in range(10, 30)},
}


def make_benchmark(spark, items):
    return literal_frame(
        spark, [*items.items(), *list(items.items())[:1]], "item_id long, text string"
    )


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] + GAP,
                scores[row, column - 1] + GAP,
            )
    return scores.max()


@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_exact_and_edited_copies_but_not_clean_texts(spark):
    item, words = ITEMS[1], ITEMS[1].split()
    copies = [
        (1, item),
        (1, "“" + item.upper().replace(" ", ",\n") + "”"),
        (1, replace_words(item, 4)),
        (1, " ".join(word for n, word in enumerate(words) if n % 5)),
        (
            1,
            " ".join(
                f"{word} indeed" if n % 3 == 0 else word for n, word in enumerate(words)
            ),
        ),
        (1, " ".join(words[20:] + words[:20])),
        (2, " ".join(ITEMS[2].split()[400:415])),
        (2, replace_words(ITEMS[2], 10)),
        (5, ITEMS[5].replace("三", "四")),
        (12, ITEMS[12]),
    ]
    contaminated = [
        f"İ😀 {random_text(100 + n, 300)} {copy} {random_text(200 + n, 300)}"
        for n, (_, copy) in enumerate(copies)
    ]
    contaminated.append(f"{random_text(99, 60_000)} {item}")
    clean = [
        random_text(50, 500),
        " ".join(words[:5]),
        " ".join(reversed(words)),
        f"{TEMPLATE} no",
        "too short",
        *EDGE_CASE_TEXTS,
    ]

    actual = list(
        collect_by_id(
            flag_contaminated(
                make_corpus(spark, contaminated + clean), make_benchmark(spark, ITEMS)
            )
        ).values()
    )
    assert [row.item_id for row in actual] == [
        *(item_id for item_id, _ in copies),
        1,
        *[None] * len(clean),
    ]
    assert [(row.contaminated, row.n_items) for row in actual] == [(True, 1)] * len(
        contaminated
    ) + [(False, 0)] * len(clean)
    for exact_idx in (0, len(copies)):
        assert (
            contaminated[exact_idx][actual[exact_idx].start : actual[exact_idx].end],
            actual[exact_idx].similarity,
        ) == (item, 1)
    assert actual[7].score == reference_alignment_score(
        ITEMS[2].split(), copies[7][1].split()
    )


def test_detects_copy_with_full_width_punctuation(spark):
    (leak,) = find_leaks(
        make_corpus(spark, ["，".join(ITEMS[5]) + "。"]), make_benchmark(spark, ITEMS)
    ).collect()
    assert (leak.item_id, leak.similarity, leak.start, leak.end) == (
        5,
        1,
        0,
        2 * len(ITEMS[5]) - 1,
    )


def test_reports_every_item_span_when_document_contains_entire_benchmark(spark):
    items = {n: random_text(n, 10 + n % 70) for n in range(300)}
    benchmark_text = "\n".join(items.values())
    leaks = find_leaks(
        make_corpus(spark, [benchmark_text]), make_benchmark(spark, items)
    ).collect()
    assert sorted(
        (leak.item_id, benchmark_text[leak.start : leak.end]) for leak in leaks
    ) == list(items.items())


def test_detects_item_present_in_one_third_of_documents(spark):
    docs = make_corpus(
        spark,
        [f"{random_text(100 + n, 30)} {'' if n % 3 else ITEMS[1]}" for n in range(300)],
    )
    clean_docs = drop_contaminated(docs, make_benchmark(spark, ITEMS))
    assert (clean_docs.columns, list(collect_by_id(clean_docs))) == (
        docs.columns,
        [n for n in range(300) if n % 3],
    )


def test_matches_shared_passage_to_all_its_items_but_ignores_template(spark):
    # (number of items, words in their shared passage, words in each item's question)
    group_specs = [(8, 200, 10), (9, 200, 10), (30, 25, 4), (9, 60, 150)]
    passages = [
        random_text(300 + doc_id, passage_length)
        for doc_id, (_, passage_length, _) in enumerate(group_specs)
    ]
    items = {
        n: f"{TEMPLATE} {passages[doc_id]} {random_text(1000 + n, question_length)}"
        for doc_id, (num_items, _, question_length) in enumerate(group_specs)
        for n in range(100 * doc_id, 100 * doc_id + num_items)
    }
    texts = [
        f"{random_text(50, 100)} {quote} {random_text(51, 100)}"
        for quote in (*passages, TEMPLATE)
    ]
    leaks = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, items)
    ).collect()
    actual = sorted(
        (leak.item_id, leak.score, texts[leak.doc_id][leak.start : leak.end])
        for leak in leaks
    )
    assert actual == [
        (n, MATCH * group_specs[n // 100][1], passages[n // 100]) for n in items
    ]


def test_detects_shared_passage_without_rare_words(spark):
    items = {n: f"{ITEMS[1]} {random_text(100 + n, 10)}" for n in range(9)}
    docs = make_corpus(
        spark,
        [ITEMS[1], " ".join(word for word in ITEMS[1].split() for _ in range(5000))],
    )
    actual = collect_by_id(flag_contaminated(docs, make_benchmark(spark, items)))
    assert [row.n_items for row in actual.values()] == [9, 0]


def test_duplicate_items_count_once_toward_frequency_and_are_all_reported(spark):
    long_item = random_text(6, 100)
    excerpts = [
        " ".join(long_item.split()[start : start + 14]) for start in range(0, 84, 14)
    ]
    items = {
        **dict.fromkeys(range(12), long_item),
        12: f"{excerpts[0]} {random_text(7, 60)}",
    }
    leaks = find_leaks(
        make_corpus(spark, excerpts), make_benchmark(spark, items)
    ).collect()
    expected = [
        (0, 12),
        *((doc_id, n) for doc_id in range(len(excerpts)) for n in range(12)),
    ]
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == sorted(expected)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ITEMS), ([ITEMS[1], None], {})],
    ids=["no documents", "no items"],
)
def test_empty_input_produces_no_matches(spark, texts, items):
    actual = flag_contaminated(make_corpus(spark, texts), make_benchmark(spark, items))
    assert [row.contaminated for row in actual.collect()] == [False] * len(texts)


def test_report_flags_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in load_sample_rows("benchmark")]
    texts = {n: normalize(text) for n, text in load_sample_texts().items()}
    expected = {n: any(item in text for item in items) for n, text in texts.items()}
    actual = collect_by_id(queries.contamination_report(spark, data_dir("sf0.01")))
    assert {n: row.contaminated for n, row in actual.items()} == expected
