"""A placeholder model for setting up jobs before a real one is trained."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


class PlaceholderScore(
    Transformer,
    HasInputCol,
    HasOutputCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Transformer that adds a uniformly distributed score in [0, 1) with no predictive value.

    The score is a hash of the id and the seed, so it is deterministic across retries, restarts and backtests.
    """

    def __init__(
        self, inputCol: str = "customer_id", outputCol: str = "score", seed: int = 10
    ):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, seed=seed)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        digest = md5(
            concat(col(self.getInputCol()).cast("string"), lit(f":{self.getSeed()}"))
        )
        return dataset.withColumn(
            self.getOutputCol(),
            conv(substring(digest, 1, 8), 16, 10).cast("double") / 2**32,
        )
