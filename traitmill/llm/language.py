"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over byte bigrams and 4-grams, and each document as a bag of short
monolingual phrases. Expectation-maximisation estimates the language proportions from the phrases' n-gram likelihoods.
An additional language is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from traitmill.llm.arrays import (
    sliding_integers,
    list_column,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from traitmill.llm.tables import documents, deduplicate_by_key, stored
from traitmill.llm.tasks import Columns, map_slices, aggregate_counts
from traitmill.llm.words import WordSpans

UNDETERMINED = "und"

_LETTER = r"\pL"
_BIGRAM_BUCKETS = 1 << 16
_FOURGRAM_BITS = 18
_MODEL_BUCKETS = 1 << 23
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.05
_PHRASE_WORDS = 4
# Overlapping n-grams count each byte several times, which would inflate the log-likelihoods.
_NGRAM_OVERLAP = 4.0
_EM_ITERATIONS = 20
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log-likelihood ratios of each n-gram bucket against a uniform distribution."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_ratios: np.ndarray
    fourgram_bits: int

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> LanguageModel:
        """Fit on n-gram counts from the full text of rows with a ``lang``. Model size depends only on language count."""
        train_df = (
            documents(labelled_df, "lang")
            .filter("lang IS NOT NULL")
            .select(col("lang").cast("string"), "text")
        )
        languages = tuple(
            sorted(row.lang for row in train_df.select("lang").distinct().collect())
        )
        if not languages:
            return cls((), np.zeros(0), np.zeros((0, 0), np.float32), _FOURGRAM_BITS)
        bits = int(
            np.clip(np.log2(_MODEL_BUCKETS / len(languages)), 12, _FOURGRAM_BITS)
        )
        n_buckets = _BIGRAM_BUCKETS + (1 << bits)

        def update_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            ngram_buckets, phrase_bounds, phrase_offsets = _hash_ngram_buckets(
                batch["text"], bits
            )
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            lang_offsets = np.repeat(
                lang_indices * n_buckets, np.diff(phrase_bounds[phrase_offsets])
            )
            for buckets in ngram_buckets:
                np.add.at(acc, lang_offsets + buckets, 1)

        counts = aggregate_counts(
            train_df, update_counts, len(languages) * n_buckets
        ).reshape(len(languages), n_buckets)
        lang_totals = counts.sum(axis=1) + 1
        log_ratios = np.hstack(
            [
                _log_ratios(ngram_counts)
                for ngram_counts in np.hsplit(counts, [_BIGRAM_BUCKETS])
            ]
        )
        return cls(languages, np.log(lang_totals / lang_totals.sum()), log_ratios, bits)

    def infer(self, texts: pa.Array, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the language proportions and score for each text. Texts with no letters get zeros."""
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if not self.languages or not has_letters.any():
            return shares, scores
        ngram_buckets, bounds, offsets = _hash_ngram_buckets(texts, self.fourgram_bits)
        log_likelihoods = [
            np.add.reduceat(sum(map(ratios.take, ngram_buckets)), bounds[:-1])
            for ratios in self.log_ratios
        ]
        log_likelihoods = (
            np.column_stack(log_likelihoods).astype(np.float64) / _NGRAM_OVERLAP
        )

        shares[:, self.log_priors.argmax()] = 1
        has_words = np.diff(offsets) > 0
        n_phrases = np.diff(offsets)[has_words]
        shares[has_words], confidence = select_mixtures(
            log_likelihoods, n_phrases, self.log_priors, penalty
        )
        coverage = (
            _sum_by_document((log_likelihoods.max(axis=1) > 0).astype(float), n_phrases)
            / n_phrases
        )
        scores[has_words] = shares[has_words].max(axis=1) * confidence * coverage
        return shares * has_letters[:, None], np.clip(scores, 0, 1) * has_letters


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, its ``score``, and all selected ``languages`` with shares.

    Each prediction depends only on the document's full text. The score (0 to 1) is the primary language's share,
    reduced if the text is too short for a confident prediction or has phrases that match no trained language. Null
    texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are
    broken by language sort order. See ``tables.documents`` for other edge cases. Empty input yields empty output.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Columns:
        shares, scores = broadcast_model.value.infer(batch["text"], penalty)
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        top_indices = np.column_stack([shares, ~shares.any(axis=1)]).argmax(axis=1)
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        is_present = sorted_shares > 0
        mixture = pa.StructArray.from_arrays(
            [labels.take(order[is_present]), sorted_shares[is_present]],
            ["lang", "share"],
        )
        return (
            batch["doc_id"],
            labels.take(top_indices),
            scores,
            list_column(mixture, lengths_to_offsets(is_present.sum(axis=1))),
        )

    return map_slices(documents(docs_df), predict, _PREDICTION_SCHEMA, "text")


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents whose primary language is in ``wanted`` and scores at least ``min_score``, with all columns.

    ``wanted`` defaults to the model's languages. If it is ``None`` and the model has no languages, there is nothing to
    match against, so the filter only rejects texts with no letters.
    """
    if model.languages or wanted is not None:
        languages = list(model.languages if wanted is None else wanted)
        is_accepted = col("lang_pred").isin(languages) & (col("score") >= min_score)
        rejected_df = identify_languages(docs_df, model).filter(~is_accepted)
    else:
        rejected_df = documents(docs_df).filter(~col("text").rlike(_LETTER))
    return deduplicate_by_key(docs_df).join(
        stored(rejected_df.select("doc_id")), "doc_id", "anti"
    )


def select_mixtures(
    log_likelihoods: np.ndarray,
    n_phrases: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the best language mixture for each document and return its proportions and confidence.

    ``log_likelihoods`` is indexed by phrase and language, and ``n_phrases`` holds each document's phrase count.
    Languages are added in descending order of their proportion in the full mixture. Each language after the first costs
    ``penalty * log(1 + n_phrases)``.
    """
    relative_ll = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    monolingual_ll = _sum_by_document(relative_ll, n_phrases)
    posterior = np.exp(
        monolingual_ll
        + log_priors
        - (monolingual_ll + log_priors).max(axis=1, keepdims=True)
    )
    shares = np.eye(len(log_priors))[posterior.argmax(axis=1)]
    confidence = 1 / posterior.sum(axis=1)
    best_ll = monolingual_ll.max(axis=1)
    cost = penalty * np.log1p(n_phrases)

    # No mixture can beat assigning each phrase its most likely language, which has a relative log-likelihood of 0.
    candidates = np.flatnonzero(best_ll < -cost)
    doc_starts = lengths_to_offsets(n_phrases)[:-1]

    def fit_candidates(lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return fit_proportions(
            np.exp(
                relative_ll[
                    concat_ranges(doc_starts[candidates], n_phrases[candidates])
                ]
            ),
            n_phrases[candidates],
            lang_mask,
        )

    full_mixture, upper_bound = fit_candidates(
        np.ones((len(candidates), len(log_priors)))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=1, kind="stable"), axis=1)
    for n_extra in range(1, len(log_priors)):
        can_improve = upper_bound - n_extra * cost[candidates] > best_ll[candidates]
        if not can_improve.any():
            break
        candidates, ranks, upper_bound = (
            candidates[can_improve],
            ranks[can_improve],
            upper_bound[can_improve],
        )
        proportions, mixture_ll = fit_candidates(ranks <= n_extra)
        penalised_ll = mixture_ll - n_extra * cost[candidates]
        is_better = penalised_ll > best_ll[candidates]
        improved = candidates[is_better]
        best_ll[improved], shares[improved], confidence[improved] = (
            penalised_ll[is_better],
            proportions[is_better],
            1,
        )
    return shares, confidence


def fit_proportions(
    likelihoods: np.ndarray, n_phrases: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's languages in ``lang_mask`` and return the proportions and their log-likelihood."""
    likelihoods = np.maximum(likelihoods, 1e-100)
    proportions = lang_mask / lang_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_ITERATIONS):
        joint = likelihoods * np.repeat(proportions, n_phrases, axis=0)
        responsibilities = joint / np.einsum("pl->p", joint)[:, None]
        proportions = _sum_by_document(responsibilities, n_phrases) / n_phrases[:, None]
        proportions[proportions < 1e-12] = 0
    mixture_likelihoods = np.einsum(
        "pl,pl->p", likelihoods, np.repeat(proportions, n_phrases, axis=0)
    )
    return proportions, _sum_by_document(np.log(mixture_likelihoods), n_phrases)


def _sum_by_document(values: np.ndarray, n_phrases: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(n_phrases)[:-1], axis=0)


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log ratios of smoothed to uniform probabilities. Unseen n-grams score the same for any corpus size."""
    ratios = counts * (
        counts.shape[1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    return np.log((1 - _SMOOTHING_WEIGHT) * ratios + _SMOOTHING_WEIGHT).astype(
        np.float32
    )


def _hash_ngram_buckets(
    texts: pa.Array, bits: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the bigram and 4-gram bucket indices, the n-gram offsets per phrase, and the phrase offsets per text."""
    words = WordSpans.of(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "  ", " "),
        digits=False,
    )
    ngrams_per_word = words.ends - words.starts + 1
    byte_windows = sliding_integers(words.data * words.is_word, "<u4").astype(np.uint32)
    fourgrams = byte_windows.take(concat_ranges(words.starts - 1, ngrams_per_word))
    fourgram_buckets = _BIGRAM_BUCKETS + ((fourgrams * _HASH_MULTIPLIER) >> (32 - bits))

    n_phrases = -(-np.diff(words.offsets) // _PHRASE_WORDS)
    phrase_offsets = lengths_to_offsets(n_phrases)
    first_words = (
        words.offsets[owners(phrase_offsets)]
        + concat_ranges(0, n_phrases) * _PHRASE_WORDS
    )
    bounds = lengths_to_offsets(ngrams_per_word)[
        np.append(first_words, len(ngrams_per_word))
    ]
    return (
        [
            (fourgrams & (_BIGRAM_BUCKETS - 1)).astype(np.intp),
            fourgram_buckets.astype(np.intp),
        ],
        bounds,
        phrase_offsets,
    )
