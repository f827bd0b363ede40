"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from traitmill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="traitmill-"))
    return Folder(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique location under the shared folder."""
    return get_shared_folder(spark) / f"traitmill-{label}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for one job's intermediate tables.

    The folder is deleted on context manager exit, or otherwise at application shutdown.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "scratch")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to avoid recomputation and truncate its lineage."""
        path = (self._folder / uuid.uuid4().hex).path
        df.write.parquet(path)
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for use in a lazily evaluated result. The files are kept until application shutdown."""
    return Scratch(df.sparkSession).materialize(df)
