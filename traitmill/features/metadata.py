"""Build an entity's feature metadata table and use it to fill nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from traitmill.features.definition import Feature
from traitmill.functions.text import quote_identifier
from traitmill.sources.small_tables import literal_frame

METADATA_SCHEMA = (
    "feature_name string, table_name string, category string, description string, "
    "feature_tags array<string>, fillna_with string"
)


def build_metadata_df(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    """Build one metadata row per feature. Fill values are stored as strings because feature types differ."""
    rows = [
        (
            feature.feature_name,
            feature.table_name,
            feature.category,
            feature.description,
            feature.feature_tags,
            None if feature.fillna_with is None else str(feature.fillna_with),
        )
        for feature in features
    ]
    return literal_frame(spark, rows, METADATA_SCHEMA)


def fill_from_metadata(
    features_df: DataFrame, metadata_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with each feature's ``fillna_with`` value and count the replacements per row in ``filled_cells``.

    Fill values that cannot be cast to the column's type are ignored. Columns in ``keys`` are never filled.
    """
    dtypes = {
        field.name: field.dataType
        for field in features_df.schema
        if field.name not in keys
    }
    defaults_df = metadata_df.filter(col("feature_name").isin(list(dtypes))).select(
        "feature_name", "fillna_with"
    )
    defaults = {
        name: lit(raw_value).try_cast(dtypes[name])
        for name, raw_value in defaults_df.collect()
    }
    fill_flags = [
        (col(quote_identifier(name)).isNull() & value.isNotNull()).cast("int")
        for name, value in defaults.items()
    ]
    filled_columns = {
        name: coalesce(quote_identifier(name), value)
        for name, value in defaults.items()
    }
    return features_df.withColumns(
        {**filled_columns, "filled_cells": sum(fill_flags, lit(0))}
    )
