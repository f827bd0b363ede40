"""Delivery of a prepared audience to the inbox that an email or advertising platform imports from.

An inbox is a directory on any Hadoop-compatible file system, typically a bucket owned by the platform::

    <inbox>/<export id>/<attempt>/part-*.csv    data files, written by the executors
    <inbox>/<export id>/manifests/<n>.json      one per delivery, numbered sequentially; names the attempt to import

The manifest is written last, so the platform never imports a partial audience. Existing files are never modified.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from traitmill.functions.text import fingerprint, quote_identifier
from traitmill.segments.exporters import platform_export_id
from traitmill.segments.history import ExportRun
from traitmill.sources.csv_files import read_csv, write_new_csv
from traitmill.sources.folders import Folder

MAX_ROWS_PER_FILE = 1_000_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one delivery: ``row_count`` rows from the feature ``snapshot``, stored as CSV in ``folder``."""

    export_id: str
    export_title: str
    run_id: str
    snapshot: str | None
    folder: str
    row_count: int
    checksum: str


def deliver_export(
    export_df: DataFrame,
    run: ExportRun,
    inbox: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> Manifest:
    """Upload the output of an export run, verify it by reading it back, and publish its manifest.

    Idempotent: nothing is sent if the run's last delivery had the same rows, so a retry cannot send a campaign twice.
    """
    spark = export_df.sparkSession
    export_id = platform_export_id(run)
    export_dir = Folder(spark, inbox) / export_id
    manifests_dir = export_dir / "manifests"
    digest = _compute_count_and_checksum(export_df)
    previous = next(
        (
            Manifest(**entry)
            for entry in manifests_dir.numbered_notes()
            if entry["run_id"] == run.run_id
        ),
        None,
    )
    if previous and (previous.row_count, previous.checksum) == digest:
        return previous

    attempt_path = (export_dir / uuid.uuid4().hex).path
    write_new_csv(export_df, attempt_path, max_rows_per_file)
    if (
        _compute_count_and_checksum(read_csv(spark, attempt_path, export_df.schema))
        != digest
    ):
        raise OSError(
            f"the files in {attempt_path} differ from the rows that were sent"
        )
    snapshot = run.snapshot.isoformat() if run.snapshot else None
    manifest = Manifest(
        export_id, run.export_name, run.run_id, snapshot, attempt_path, *digest
    )
    manifests_dir.add_numbered_note(asdict(manifest))
    logger.info(
        "delivered %d rows of %s to %s",
        manifest.row_count,
        run.export_name,
        attempt_path,
    )
    return manifest


def _compute_count_and_checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum of the values cast to strings, independent of row order."""
    fields = [
        coalesce(col(quote_identifier(name)).cast("string"), lit(""))
        for name in df.columns
    ]
    count, checksum = df.select(
        F.count("*"), F.sum(xxhash64(*fields).cast("decimal(38, 0)"))
    ).first()
    return count, fingerprint(checksum)
