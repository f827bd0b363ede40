"""Logistic regression on counts and amounts, used for propensity and lookalike scores."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from traitmill.functions.text import quote_identifier

# Windows of the same measure are strongly correlated; a mild L2 penalty keeps their weights stable with few positives.
L2_REG_PARAM = 0.03

logger = logging.getLogger(__name__)


def log_scale_sql(name: str) -> str:
    """Return SQL for ``ln(1 + max(x, 0))``, which keeps a few very active entities from dominating a model."""
    return f"log1p(greatest({quote_identifier(name)}, 0))"


class LogisticScore(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Transformer that adds the predicted probability as ``score``.

    Scoring is a single native column expression, so it supports codegen and works in both batch and streaming jobs.
    """

    weights = Param(
        Params._dummy(),
        "weights",
        "weight of each log-scaled input",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(),
        "intercept",
        "log odds when all inputs are 0",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        weights: Sequence[float] = (),
        intercept: float = 0.0,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            weights=list(weights),
            intercept=intercept,
            outputCol="score",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weighted_cols = zip(
            self.getOrDefault(self.weights), self.getInputCols(), strict=True
        )
        terms = [f"{weight}D * {log_scale_sql(name)}" for weight, name in weighted_cols]
        log_odds = " + ".join([f"{self.getOrDefault(self.intercept)}D", *terms])
        return dataset.withColumn(
            self.getOutputCol(), expr(f"1 / (1 + exp(-({log_odds})))")
        )


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticScore:
    """Fit a model that predicts the boolean ``label_col``. If either class is missing, its score is constant.

    ``examples`` is scanned several times, so materialize it first to avoid expensive recomputation.
    """
    positives, negatives = examples.select(
        count_if(label_col), count_if(~col(label_col))
    ).first()
    if not (positives and negatives):
        logger.warning(
            "cannot learn from %d positive and %d negative examples",
            positives,
            negatives,
        )
        return LogisticScore(intercept=math.log((positives + 1) / (negatives + 1)))
    vector = array_to_vector(
        expr(f"array({', '.join(map(log_scale_sql, feature_cols))})")
    )
    training_df = examples.select(
        vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=L2_REG_PARAM, tol=1e-5).fit(training_df)
    return LogisticScore(
        feature_cols, model.coefficients.toArray().tolist(), model.intercept
    )
