"""Exporters: one function per destination type, which writes an audience in that destination's format."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from traitmill.functions.text import quote_identifier
from traitmill.operators.reshape import union_by_name
from traitmill.project import Destination
from traitmill.segments.history import ExportRun
from traitmill.sources.csv_files import read_csv, write_csv
from traitmill.sources.small_tables import literal_frame

Exporter = Callable[[DataFrame, ExportRun, Destination, str], DataFrame]
"""Takes the audience (``segment``, ids and attributes), the run, the destination and the output path.

Writes the audience and returns the output read back, because the audience DataFrame is not readable after the run ends.
"""


def with_display_names(audience: DataFrame, names_df: DataFrame) -> DataFrame:
    """Prepend the columns of ``names_df`` to the audience, joining on ``segment``. An empty segment yields one row.

    Equivalent to a full outer join. Spark cannot broadcast that join and would shuffle the audience by segment, so it
    is split into a left join and an anti join that finds the empty segments.
    """
    joined_df = audience.join(names_df, "segment", "left")
    unmatched_df = names_df.join(
        audience.select("segment").distinct(), "segment", "left_anti"
    )
    return union_by_name([joined_df, unmatched_df]).select(
        *map(quote_identifier, dict.fromkeys(names_df.columns + audience.columns))
    )


def export_csv(
    audience: DataFrame, run: ExportRun, destination: Destination, path: str
) -> DataFrame:
    """Write the display name, segment, ids and attributes as CSV with a header."""
    spark = audience.sparkSession
    names_df = literal_frame(
        spark,
        [(name, key) for key, name in run.segments.items()],
        "name string, segment string",
    )
    output_df = with_display_names(audience, names_df)
    output_df = output_df.withColumnsRenamed(
        {attribute: field for field, attribute in destination.mapping.items()}
    )
    write_csv(output_df, path)
    return read_csv(spark, path, output_df.schema)


def platform_export_id(run: ExportRun) -> str:
    """Return the audience's id on a marketing platform: the MD5 of the export name, stable across runs."""
    return hashlib.md5(run.export_name.encode(), usedforsecurity=False).hexdigest()


def export_for_platform(
    audience: DataFrame, run: ExportRun, destination: Destination, path: str
) -> DataFrame:
    """Write the export id, title and attributes for a marketing platform, using the platform's field names.

    Entity ids are not exported. The output is Parquet, which distinguishes nulls from empty strings.
    """
    metadata_columns = [
        lit(platform_export_id(run)).alias("export_id"),
        lit(run.export_name).alias("export_title"),
    ]
    attribute_columns = [
        col(quote_identifier(attribute)).alias(field)
        for attribute in destination.columns
        for field in destination.fields_filled_from(attribute)
    ]
    output_df = audience.select(*metadata_columns, *attribute_columns)
    output_df.write.parquet(path, mode="overwrite")
    return output_df.sparkSession.read.schema(output_df.schema).parquet(path)


EXPORTERS: Mapping[str, Exporter] = MappingProxyType(
    {"csv": export_csv, "platform": export_for_platform}
)
