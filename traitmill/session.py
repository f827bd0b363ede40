"""SparkSession creation and configuration, tuned for this library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The default, INT96, has no column statistics, so timestamp filters could not skip row groups.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Constraint propagation makes planning time quadratic in the number of columns.
WIDE_TABLE_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    # Recording the Python call site of every expression makes wide feature plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A chain of jobs exceeds the default codegen cache size of 100 classes, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned SparkSession. Omit ``master`` when using ``spark-submit``, which supplies it.

    The settings only affect performance: every job produces the same rows in any session.
    """
    builder = SparkSession.builder.appName("traitmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
