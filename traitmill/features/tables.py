"""Feature tables keyed by entity id and snapshot, partitioned by snapshot day or month."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring

from traitmill.functions.instants import utc_date
from traitmill.functions.text import quote_identifier
from traitmill.operators.reshape import last_per_key, union_by_name
from traitmill.operators.spine import SNAPSHOT_COLUMN
from traitmill.sources.warehouse import Table


class PartitionPeriod(Enum):
    """Partition granularity of a feature table. A merge rewrites only the affected partitions.

    Daily partitions suit nightly runs, which then never rewrite existing data. Monthly partitions suit sparse
    histories, such as stored target timestamps, where daily partitions would produce many small files.
    """

    DAY = "snapshot_day"
    MONTH = "snapshot_month"

    @property
    def _length(self) -> int:
        return len("yyyy-mm-dd" if self is PartitionPeriod.DAY else "yyyy-mm")

    def of_instant(self, snapshot: datetime) -> str:
        """Return the partition value for a snapshot."""
        return snapshot.date().isoformat()[: self._length]

    def of_column(self, snapshot_column: str) -> Column:
        """Return an expression that derives the partition value from a snapshot column."""
        return substring(utc_date(snapshot_column).cast("string"), 1, self._length)


class FeatureTable:
    """A partitioned feature table. ``period`` applies only on creation; an existing table keeps its partitioning."""

    def __init__(
        self,
        table: Table,
        id_column: str,
        period: PartitionPeriod = PartitionPeriod.DAY,
    ):
        self.table = table
        self.keys = [id_column, SNAPSHOT_COLUMN]
        self._initial_period = period

    @property
    def period(self) -> PartitionPeriod:
        """The table's partition granularity."""
        columns = self.table.read().columns if self.table.exists() else []
        return next(
            (period for period in PartitionPeriod if period.value in columns),
            self._initial_period,
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the key and feature columns, optionally restricted to the given partitions."""
        df = self.table.read()
        partition_column = df.columns[-1]
        return (
            df
            if partitions is None
            else df.filter(col(partition_column).isin(list(partitions)))
        ).drop(partition_column)

    def read_at(self, snapshot: datetime) -> DataFrame:
        """Read a single snapshot, scanning only its partition."""
        return self.read([self.period.of_instant(snapshot)]).filter(
            col(SNAPSHOT_COLUMN) == snapshot
        )

    def read_until(self, cutoff: datetime) -> DataFrame:
        """Read the rows at or before ``cutoff``, pruning later partitions."""
        df, period = self.table.read(), self.period
        pruned_df = df.filter(col(period.value) <= period.of_instant(cutoff)).drop(
            period.value
        )
        return pruned_df.filter(col(SNAPSHOT_COLUMN) <= cutoff)

    def merge(self, df: DataFrame, snapshots: Sequence[datetime] = ()) -> list[str]:
        """Merge the columns of ``df`` into the table by key and return the affected partitions.

        Other columns and keys are unchanged. New columns are added to the schema and are null in older rows.
        Pass the ``snapshots`` present in ``df`` to avoid an extra scan to find them.
        """
        return self._write(df, snapshots, self._overlay_columns, first_rows=df)

    def update(self, df: DataFrame, snapshot: datetime) -> None:
        """Like ``merge``, but for existing keys in one snapshot. A small ``df`` avoids shuffling the table."""
        self._write(
            df, [snapshot], partial(self._overlay_columns, how="left"), first_rows=df
        )

    def retain(self, keys_df: DataFrame, until: datetime) -> None:
        """Delete rows at or before ``until`` whose keys are not in ``keys_df``. Later partitions are unaffected."""
        period = self.period
        old_partitions = sorted(
            partition
            for partition in self._partitions()
            if partition <= period.of_instant(until)
        )
        flagged_df = self.read(old_partitions).join(
            keys_df.select(*self.keys, lit(True).alias("_needed")), self.keys, "left"
        )
        retained_df = flagged_df.filter(
            col("_needed") | (col(SNAPSHOT_COLUMN) > until)
        ).drop("_needed")
        retained_df = retained_df.withColumn(
            period.value, period.of_column(SNAPSHOT_COLUMN)
        )
        retained_partitions = {
            partition
            for (partition,) in retained_df.select(period.value).distinct().collect()
        }
        self.table.replace_partitions(
            retained_df.hint("rebalance", period.value), period.value
        )
        for partition in set(old_partitions) - retained_partitions:
            self.table.empty_partition(period.value, partition)

    def upsert(self, df: DataFrame, version: str) -> list[str]:
        """Upsert whole rows, keeping the highest ``version`` per key, and return the affected partitions.

        The operation is idempotent and independent of the order in which batches arrive.
        """

        def get_latest_records(*batches: DataFrame) -> DataFrame:
            return last_per_key(union_by_name(batches), self.keys, [version])

        return self._write(
            df, (), get_latest_records, first_rows=get_latest_records(df)
        )

    def _write(
        self,
        df: DataFrame,
        snapshots: Sequence[datetime],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        first_rows: DataFrame,
    ) -> list[str]:
        """Overwrite the affected partitions with ``merge_fn(existing_df, df)``, or ``first_rows`` if none exist yet."""
        period, existing = self.period, self._partitions()
        affected = {period.of_instant(snapshot) for snapshot in snapshots}
        if existing and not snapshots:
            partitions_df = df.select(period.of_column(SNAPSHOT_COLUMN)).distinct()
            affected = {partition for (partition,) in partitions_df.collect()}

        merged_df = (
            merge_fn(self.read(sorted(affected & existing)), df)
            if affected & existing
            else first_rows
        )
        # A literal partition value lets the writer skip sorting by the partition column.
        merged_df = merged_df.withColumn(
            period.value,
            lit(*affected) if len(affected) == 1 else period.of_column(SNAPSHOT_COLUMN),
        )
        # Rebalance scattered snapshots so that each task does not write a file to every partition.
        self.table.replace_partitions(
            merged_df if snapshots else merged_df.hint("rebalance", period.value),
            period.value,
        )
        return sorted(affected if existing else self._partitions())

    def _partitions(self) -> set[str]:
        return {
            value
            for partition in self.table.partitions()
            for value in partition.values()
        }

    def _overlay_columns(
        self, existing_df: DataFrame, updates_df: DataFrame, how: str = "full"
    ) -> DataFrame:
        old_columns = existing_df.columns
        new_columns = updates_df.columns

        def build_expr(name: str) -> str:
            column = quote_identifier(name)
            if name in old_columns and name in new_columns:
                return f"if(new._is_new, new.{column}, old.{column}) AS {column}"
            return column

        joined_df = existing_df.alias("old").join(
            updates_df.withColumn("_is_new", lit(True)).alias("new"), self.keys, how
        )
        return joined_df.selectExpr(
            *self.keys,
            *[
                build_expr(name)
                for name in dict.fromkeys(old_columns + new_columns)
                if name not in self.keys
            ],
        )
