"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over sparse word unigrams and bigrams predicts the licence family of each paragraph.
``unknown`` is a separate class, whose bias is calibrated on held-out paragraphs along with the softmax temperature.
A prediction is confirmed only if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from traitmill.llm import license_texts
from traitmill.llm.license_texts import UNKNOWN
from traitmill.llm.tables import ScratchSpace, documents, stored
from traitmill.sources.small_tables import literal_array

# Split paragraphs on blank lines and after lines that end a sentence, keeping hard-wrapped sentences intact.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# English stop words, which are only informative as part of a bigram.
_STOP_WORDS = "a an and any are as at be by can for from in is it may no not of on or that the this to was with you"

_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_BIASES = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)
_LABEL_SMOOTHING = 0.01


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier. ``weights`` has one row per ``gram``, with one weight for each of the ``families``."""

    families: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: DataFrame
    intercepts: tuple[float, ...]
    templates: tuple[tuple[str, str], ...]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    @classmethod
    def standard(cls, spark: SparkSession) -> LicenseModel:
        """Fit the default model for common software and content licences on the examples in ``license_texts``."""
        labelled_df = _create_literal_df(
            spark, license_texts.labelled_paragraphs(), "family string, text string"
        )
        return cls.fit(labelled_df, license_texts.templates())

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        templates: Iterable[tuple[str, str]],
        max_examples: int = 50_000,
        max_features: int = 20_000,
    ) -> LicenseModel:
        """Fit on paragraphs with ``text`` and ``family`` columns, where ``unknown`` labels those with no known licence.

        Samples up to ``max_examples`` rows by text hash and holds out about 20% for calibration. Rows with nulls are
        dropped. The vocabulary is the ``max_features`` most frequent n-grams in the examples of known licences.
        """
        spark = labelled_df.sparkSession
        sample_df = (
            labelled_df.select("family", "text")
            .dropna()
            .orderBy(xxhash64("text"), "family")
            .limit(max_examples)
        )
        with ScratchSpace(spark) as scratch:
            examples_df = scratch.materialize(
                sample_df.withColumn("grams", _features(_extract_words(col("text"))))
            )
            known_df = examples_df.filter(col("family") != UNKNOWN)
            families = (
                UNKNOWN,
                *sorted(
                    row.family for row in known_df.select("family").distinct().collect()
                ),
            )
            if len(families) == 1:
                raise ValueError("no labelled paragraph states a known licence")
            examples_df = examples_df.withColumn(
                "label", array_position(lit(list(families)), col("family")) - 1
            )
            is_holdout = pmod(F.hash("text"), lit(5)) == 0

            vectorizer = CountVectorizer(
                inputCol="grams", outputCol="features", vocabSize=max_features
            ).fit(known_df)
            lr = LogisticRegression(
                family="multinomial", regParam=2e-4, standardization=False, maxIter=40
            )
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
            lr_model = lr.fit(
                vectorizer.transform(examples_df.filter(~is_holdout)).withMetadata(
                    "label", label_metadata
                )
            )
            rows = zip(
                vectorizer.vocabulary,
                lr_model.coefficientMatrix.toArray().T.round(5).tolist(),
                strict=True,
            )
            weights_df = stored(
                _create_literal_df(spark, rows, "gram string, weights array<double>")
            )
            intercepts = tuple(map(float, lr_model.interceptVector.toArray()))
            model = cls(
                families,
                tuple(vectorizer.vocabulary),
                weights_df,
                intercepts,
                tuple(templates),
            )
            return model._calibrated(
                examples_df.filter(is_holdout)
                .select("text", "label", "grams")
                .distinct()
            )

    def classify(self, paragraphs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Predict the most likely ``family`` and its ``probability``, dropping rows with no in-vocabulary ``grams``."""
        probabilities = _probabilities(lit(self.temperature), lit(self.unknown_bias))
        scored_df = self._logits(paragraphs_df, keys).withColumn(
            "probabilities", probabilities
        )
        best_index = array_position("probabilities", array_max("probabilities")).cast(
            "int"
        )
        family = element_at(lit(list(self.families)), best_index)
        return scored_df.select(
            *keys,
            family.alias("family"),
            array_max("probabilities").alias("probability"),
            "grams",
        )

    def _logits(self, paragraphs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute logits as a sparse dot product with the broadcast weights (at most ``max_features`` rows)."""
        matched_df = paragraphs_df.select(*keys, explode("grams").alias("gram")).join(
            broadcast(self.weights), "gram"
        )
        logits = [
            F.sum(col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        return matched_df.groupBy(*keys).agg(
            array(*logits).alias("logits"), collect_list("gram").alias("grams")
        )

    def _calibrated(self, holdout_df: DataFrame) -> LicenseModel:
        """Return this model with the temperature and ``unknown`` bias that minimise log loss on the holdout set."""
        grid_df = (
            self._logits(holdout_df, ["text", "label"])
            .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
            .withColumn("unknown_bias", explode(lit(list(_UNKNOWN_BIASES))))
            .withColumn(
                "logs",
                transform(
                    _probabilities(col("temperature"), col("unknown_bias")), _safe_log
                ),
            )
        )
        loss = -(1 - _LABEL_SMOOTHING) * get("logs", col("label").cast("int"))
        loss -= _LABEL_SMOOTHING * _array_sum(col("logs")) / len(self.families)
        losses_df = grid_df.groupBy("temperature", "unknown_bias").agg(
            F.round(avg(loss), 9).alias("loss")
        )
        best_params = (
            losses_df.orderBy("loss", "temperature", "unknown_bias")
            .drop("loss")
            .first()
        )
        return replace(self, **best_params.asDict()) if best_params else self


def classify_license_paragraphs(
    docs_df: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_match: float = 0.7,
) -> DataFrame:
    """Return predicted licence paragraphs with ``doc_id``, ``paragraph`` (0-based), ``family`` and ``probability``.

    ``template_match`` is the highest fraction of a family template's n-grams found in the paragraph. A prediction is
    ``confirmed`` if both scores meet their thresholds. All paragraphs are classified, and those with no in-vocabulary
    features count as ``unknown``. See ``tables.documents`` for input edge cases.
    """
    exploded_paragraphs = posexplode(split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    paragraphs_df = documents(docs_df).select("doc_id", exploded_paragraphs)
    # Every feature contains a content word, so pre-filter on those to avoid building n-grams that cannot match.
    vocab_words = sorted({word for gram in model.vocabulary for word in gram.split()})
    words = _extract_words(col("text"))
    candidates_df = paragraphs_df.filter(
        exists(words, lambda word: word.isin(vocab_words) & _is_content_word(word))
    )
    predictions_df = model.classify(
        candidates_df.withColumn("grams", _features(words)), ["doc_id", "paragraph"]
    )

    def compute_containment(template: Column) -> Column:
        return try_divide(size(array_intersect(template, "grams")), size(template))

    template_texts_df = _create_literal_df(
        docs_df.sparkSession, model.templates, "family string, text string"
    )
    templates_df = template_texts_df.groupBy("family").agg(
        collect_list(_features(words)).alias("templates")
    )
    joined_df = predictions_df.filter(col("family") != UNKNOWN).join(
        broadcast(templates_df), "family", "left"
    )
    match_score = coalesce(
        array_max(transform("templates", compute_containment)), lit(0.0)
    )
    scored_df = joined_df.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        match_score.alias("template_match"),
    )
    return scored_df.withColumn(
        "confirmed",
        (col("probability") >= min_probability) & (col("template_match") >= min_match),
    )


def detect_document_licenses(docs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each document's most likely confirmed ``license``, its evidence, and the sorted confirmed ``families``.

    Documents with no confirmed paragraph, including null or empty ones, get ``unknown`` with no families and null
    evidence. Ties are broken by the earliest paragraph. Empty input yields empty output.
    """
    evidence_cols = ["paragraph", "probability", "template_match"]
    best_prediction = F.min(
        struct(F.round(-col("probability"), 9), *evidence_cols, "family")
    ).alias("best")
    confirmed_df = classify_license_paragraphs(docs_df, model).filter("confirmed")
    licenses_df = confirmed_df.groupBy("doc_id").agg(
        best_prediction, sort_array(collect_set("family")).alias("families")
    )
    return (
        documents(docs_df)
        .join(licenses_df, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            coalesce("families", array()).alias("families"),
            *(f"best.{name}" for name in evidence_cols),
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licenc"), lit("licens")), lit(r"\p{L}+|[0-9]+"), 0
    )


def _is_content_word(word: Column) -> Column:
    return ~word.isin(_STOP_WORDS.split()) & word.rlike(r"^\p{L}{2}")


def _features(words: Column) -> Column:
    """Return the distinct unigrams and bigrams that contain a content word."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = zip_with(
            tokens,
            F.slice(tokens, 2, size(tokens)),
            lambda first, second: when(
                _is_content_word(first) | _is_content_word(second),
                concat(first, lit(" "), second),
            ),
        )
        return array_union(F.filter(tokens, _is_content_word), array_compact(bigrams))

    return _evaluate_once(words, build_ngrams)


def _probabilities(temperature: Column, unknown_bias: Column) -> Column:
    """Compute the calibrated softmax of the ``logits`` column, where index 0 is the ``unknown`` class."""
    biased_logits = transform(
        "logits", lambda logit, i: when(i == 0, logit + unknown_bias).otherwise(logit)
    )
    exp_logits = transform(
        biased_logits, lambda logit: exp((logit - array_max("logits")) / temperature)
    )
    return _evaluate_once(
        exp_logits,
        lambda values: transform(values, lambda value: value / _array_sum(values)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), lambda x: func(x))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _safe_log(value: Column) -> Column:
    return log(greatest(value, lit(1e-300)))


def _create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a single array literal expanded in the JVM. Intended for small, config-sized data."""
    column_names = StructType.fromDDL(schema).names
    rows_literal = literal_array(
        (dict(zip(column_names, row, strict=True)) for row in rows), f"struct<{schema}>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rows_literal))
