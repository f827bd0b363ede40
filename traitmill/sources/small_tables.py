"""Embed small Python datasets, such as configuration, in Spark query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that the optimizer knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array from one literal to keep plans and generated code small at any length. Pass structs as dicts."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
