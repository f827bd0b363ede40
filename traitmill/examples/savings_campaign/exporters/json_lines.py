"""JSON Lines exporter for the campaign tool."""

from pyspark.sql import DataFrame

from traitmill.project import Destination
from traitmill.segments.history import ExportRun


def export(
    audience: DataFrame, run: ExportRun, destination: Destination, path: str
) -> DataFrame:
    """Write the audience as JSON Lines, including null fields, and return a DataFrame of the written files."""
    audience.write.options(ignoreNullFields=False, **destination.options).json(
        path, mode="overwrite"
    )
    return audience.sparkSession.read.schema(audience.schema).json(path)
