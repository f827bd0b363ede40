"""Resolve input tables by name and run SQL against them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Sources = Callable[[str], DataFrame]
"""A callable that reads a table by name, such as ``parquet_inputs(...)``, ``Namespace.read`` or ``spark.table``."""


def parquet_inputs(
    spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
) -> Sources:
    """Return a reader for ``<folder>/<name>.parquet``. An explicit schema avoids inference from the file footers."""

    def read_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(schemas[name])
            if schemas and name in schemas
            else spark.read
        )
        return reader.parquet(f"{folder}/{name}.parquet")

    return read_table


def with_tables(sources: Sources, **tables: DataFrame) -> Sources:
    """Extend ``sources`` with the given tables, overriding any with the same name."""
    return lambda name: tables[name] if name in tables else sources(name)


def run_sql(
    spark: SparkSession,
    query: str,
    sources: Sources,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query where ``{name}`` refers to a table in ``sources`` and ``:name`` to a parameter.

    Bindings are scoped to this query, so concurrent jobs cannot see each other's tables. Catalog tables can
    be referenced as usual. Escape literal braces by doubling them.
    """
    table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
    tables = {name: sources(name) for name in table_names}
    return spark.sql(
        query if tables else query.format(), args=dict(parameters or {}), **tables
    )
