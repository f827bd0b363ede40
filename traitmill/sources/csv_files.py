"""CSV exports that are compatible with other tools and round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with Spark's whitespace trimming disabled.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, split_by: tuple[str, ...] = ()) -> None:
    """Overwrite the export at ``path``: one file if it is small, otherwise evenly sized parts, each with a header.

    With ``split_by``, the output is partitioned by those columns and only the partitions being written are replaced.
    CSV does not distinguish empty strings from nulls; both are written as an empty field.
    """
    rebalanced_df = rows.hint("rebalance", *split_by)
    writer = rebalanced_df.write.options(
        **_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*split_by).csv(path, mode="overwrite")


def write_new_csv(rows: DataFrame, path: str, max_rows_per_file: int) -> None:
    """Write CSV files of at most ``max_rows_per_file`` rows each. Fails if ``path`` already exists."""
    rows.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, including multiline values. Fails if the header does not match the schema."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
