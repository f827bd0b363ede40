"""Tests for language identification on held-out documents and synthetic multilingual texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    load_sample_rows,
)
from tests.support import data_dir
from traitmill.llm import queries
from traitmill.llm.language import (
    LanguageModel,
    fit_proportions,
    identify_languages,
    filter_by_language,
)
from traitmill.sources.small_tables import literal_frame

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeoprsté", "cc": "iouždgbv"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_multilingual_text(**word_counts):
    return " ".join(
        random_text(999, count, ALPHABETS[language])
        for language, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*ALPHABETS] * 20
    rows = [
        (n, random_text(n, 300, ALPHABETS[language]), language)
        for n, language in enumerate(labels)
    ]
    return LanguageModel.fit(
        literal_frame(
            spark,
            [*rows, rows[0], (-1, None, "aa"), (-2, "no label", None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_languages_and_proportions_in_multilingual_texts(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 200, "aa": 120, "bb": 80},
        {"bb": 45_000, "cc": 5_000},
    ]
    predictions = collect_by_id(
        identify_languages(
            make_corpus(
                spark, [make_multilingual_text(**mixture) for mixture in mixtures]
            ),
            model,
        )
    ).values()
    for mixture, row in zip(mixtures, predictions, strict=True):
        shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [component.lang for component in row.languages] == list(
            mixture
        ) and row.lang_pred == next(iter(mixture))
        assert [
            row.score,
            *(component.share for component in row.languages),
        ] == pytest.approx([shares[0], *shares], abs=0.03)


def test_penalty_controls_whether_single_foreign_word_adds_language(model):
    text = pa.array([make_multilingual_text(aa=400) + " rést"])
    assert [
        np.count_nonzero(model.infer(text, penalty)[0]) for penalty in (1.0, 10.0)
    ] == [2, 1]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_dropped(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        "µ",
        "😀 €",
        "совсем другой язык " * 5,
        make_multilingual_text(aa=50),
        make_multilingual_text(bb=50).upper(),
    ]
    docs = make_corpus(spark, texts)
    for text, row in zip(
        texts, collect_by_id(identify_languages(docs, model)).values(), strict=True
    ):
        assert row.lang_pred in (
            ALPHABETS if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row.score <= (row.lang_pred != "und")
    filtered_docs = filter_by_language(
        docs.filter(f"doc_id >= {len(EDGE_CASE_TEXTS)} OR doc_id < 3"), model
    )
    assert (filtered_docs.columns, list(collect_by_id(filtered_docs))) == (
        docs.columns,
        [len(texts) - 2, len(texts) - 1],
    )


def test_batch_predictions_match_single_row_predictions(model):
    texts = [
        "ka",
        make_multilingual_text(aa=9, cc=9),
        "",
        "té",
        make_multilingual_text(bb=3),
    ]
    batched = np.column_stack(model.infer(pa.array(texts), 3.0))
    assert np.allclose(
        batched,
        np.vstack(
            [np.column_stack(model.infer(pa.array([text]), 3.0)) for text in texts]
        ),
    )


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(1).random((60, 2)) ** 4
    (proportions,), (log_likelihood,) = fit_proportions(
        likelihoods, np.array([60]), np.ones((1, 2))
    )
    grid_scores = {
        share: np.log(likelihoods @ [share, 1 - share]).sum()
        for share in np.linspace(0, 1, 1001)
    }
    assert (proportions[0], log_likelihood) == pytest.approx(
        (max(grid_scores, key=grid_scores.get), max(grid_scores.values())), abs=0.002
    )


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(literal_frame(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_corpus(spark, ["words"]), empty_model).collect() == [
        (0, "und", 0.0, [])
    ]
    assert filter_by_language(make_corpus(spark, []), empty_model).count() == 0


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = literal_frame(
        spark, [(1, "words", None), (2, "404", None), (3, None, None)], LABELLED_SCHEMA
    )
    empty_model = LanguageModel.fit(docs)
    assert list(collect_by_id(filter_by_language(docs, empty_model))) == [1]
    assert filter_by_language(docs, empty_model, wanted=["aa"]).count() == 0


def test_held_out_documents_are_identified_and_excluded_from_training(spark, tmp_path):
    rows = load_sample_rows("documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    actual = collect_by_id(queries.language_report(spark, data_dir("sf0.01")))
    assert {n for n, row in actual.items() if row.held_out} == set(held_out)
    assert (
        np.mean([actual[n].lang_pred == language for n, language in held_out.items()])
        >= 0.98
    )

    relabelled = [
        (row["doc_id"], row["text"], "xx" if row["doc_id"] in held_out else row["lang"])
        for row in rows
    ]
    literal_frame(spark, relabelled, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_id(queries.language_report(spark, str(tmp_path))) == actual
