"""Parquet tables registered in the Spark catalog and stored under one root folder.

Each table supports one writer at a time. Tables are standard external tables that any SQL user can query. Each
table's schema is logged alongside its data, so a session without a persistent metastore can re-register it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from traitmill.functions.text import fingerprint, quote_identifier, sql_string_literal
from traitmill.sources.folders import Folder
from traitmill.sources.scratch import new_scratch_folder
from traitmill.sources.small_tables import literal_frame

_WAREHOUSE_MARKER_FILE = "_warehouse.json"
# The latest log entry holds a table's schema, partitioning and active slot, or is empty if the table was dropped.
_LAYOUT_METADATA_DIR = ".layouts"
# Table data alternates between two folders (slots); a replacement is written to the inactive one.
_NEXT_SLOT = {None: "a", "a": "b", "b": "a"}


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"expected a name of lower-case letters, digits and underscores, got {name!r}"
        )
    return name


def _column_list(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _partition_clause(partition_spec: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{column} = {sql_string_literal(value)}"
        for column, value in partition_spec.items()
    )
    return f"PARTITION ({pairs})" if pairs else ""


class Warehouse:
    """Storage for one project's tables, exports, models and job progress.

    Jobs overwrite their outputs under ``root``, so it must be empty or an existing warehouse.
    ``name`` prefixes the catalog namespaces; it is fixed when the warehouse is first opened.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).uri)
        marker = self.root.read_note(_WAREHOUSE_MARKER_FILE)
        unique_name = f"traitmill_{fingerprint(self.root.path)}"
        self.name: str = (
            marker["name"] if marker else _validate_identifier(name or unique_name)
        )
        if self.name != unique_name:
            self._require_free_name()
        if marker is None:
            if set(self.root.names()) - {_WAREHOUSE_MARKER_FILE}:
                raise ValueError(f"{root} is neither empty nor a warehouse")
            self.root.write_note(_WAREHOUSE_MARKER_FILE, {"name": self.name})

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def namespace(self, name: str) -> Namespace:
        """Return a namespace. Its catalog database is created along with its first table."""
        return Namespace(f"{self.name}_{_validate_identifier(name)}", self.root / name)

    def _require_free_name(self) -> None:
        """Reject a name used by another warehouse, since writes through the catalog would modify its tables."""
        for database in self.spark.catalog.listDatabases(f"{self.name}_*"):
            root, _, namespace = unquote(database.locationUri).rpartition("/")
            if database.name == f"{self.name}_{namespace}" and root != self.root.path:
                raise ValueError(
                    f"the name {self.name!r} belongs to the warehouse at {root}"
                )


@dataclass(frozen=True)
class Namespace:
    """A catalog database and the folder that stores its tables."""

    name: str
    folder: Folder

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self, _validate_identifier(name))

    def read(self, name: str) -> DataFrame:
        """Read a table by name. This method can be passed as a job's ``Sources``."""
        return self.table(name).read()

    def tables(self) -> list[Table]:
        """Return all existing tables, sorted by name."""
        return [
            table
            for name in self.folder.names()
            if (table := self.table(name)).exists()
        ]


class Table:
    """An external Parquet table. Partition columns are strings and come last in the schema."""

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = name
        self.full_name = f"{namespace.name}.{name}"
        self.folder = namespace.folder / name
        self.spark = self.folder.spark
        self._layouts = self.folder / _LAYOUT_METADATA_DIR

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it in the catalog if a previous session wrote it."""
        if self.spark.catalog.tableExists(self.full_name):
            return True
        layout = next(self._layouts.numbered_notes(), None)
        if layout:
            self._register(
                StructType.fromJson(layout["schema"]),
                layout["partition_by"],
                layout.get("side"),
            )
        return bool(layout)

    def read(self) -> DataFrame:
        """Read the table, refreshing it first to pick up recent streaming writes."""
        self._require()
        self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream."""
        self._require()
        return self.spark.readStream.table(self.full_name)

    def partitions(self, **partition_spec: str) -> list[dict[str, str]]:
        """List catalog partitions, optionally filtered by value. Return an empty list if the table does not exist."""
        if not self.exists():
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.full_name} {_partition_clause(partition_spec)}"
        ).collect()
        specs = (
            [segment.split("=") for segment in row.partition.split("/")]
            for row in partition_rows
        )
        return [{column: unquote(value) for column, value in spec} for spec in specs]

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty, unpartitioned table if it does not exist."""
        if not self.exists():
            self.replace(self._no_rows(schema))

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create the table or replace its data and schema. The old table stays readable until the write completes."""
        slot = _NEXT_SLOT[self._side()]
        writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet((self.folder / slot).path, mode="overwrite")
        if self.spark.catalog.tableExists(self.full_name):
            self.spark.sql(f"DROP TABLE {self.full_name}")
        self._remember(rows.schema, partition_by, slot)
        self._register(rows.schema, partition_by, slot)

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table without modifying existing files."""
        if self.exists():
            self._fit(rows, ()).write.insertInto(self.full_name)
        else:
            self.replace(rows)

    def replace_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark stages the new files and commits them once all tasks succeed. A failed job therefore leaves the
        table unchanged, reruns are idempotent, and ``rows`` may be derived from the table itself.
        """
        if self.exists():
            self._fit(rows, partition_by).write.insertInto(
                self.full_name, overwrite=True
            )
        else:
            self.replace(rows, partition_by)

    def empty_partition(self, column: str, value: str) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.full_name} {_partition_clause({column: value})} "
            f"SELECT * EXCEPT ({column}) FROM {{nothing}}",
            nothing=self._no_rows(self.read().schema),
        )

    def forget_partitions(self, column: str, values: Collection[str]) -> None:
        """Drop matching partitions from the catalog so that queries no longer list them. Data files are retained."""
        clauses = [
            _partition_clause(partition)
            for value in values
            for partition in self.partitions(**{column: value})
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} DROP IF EXISTS {', '.join(clauses)}"
            )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists. Data files are retained until the table is rewritten."""
        if self.exists():
            self._layouts.add_numbered_note({})
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def _no_rows(self, schema: StructType) -> DataFrame:
        return literal_frame(self.spark, [], _column_list(schema.fields))

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(
                f"table {self.full_name} does not exist; run the job that writes it first"
            )

    def _fit(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Add new columns to the table schema and align ``rows`` with it by name. Type mismatches raise an error."""
        table_schema = self.spark.table(self.full_name).schema
        column_types = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        for name, dtype in rows.dtypes:
            if column_types.get(name, dtype) != dtype:
                raise ValueError(
                    f"column {name} of table {self.full_name} is {column_types[name]}, not {dtype}"
                )
        new_fields = [field for field in rows.schema if field.name not in column_types]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD COLUMNS ({_column_list(new_fields)})"
            )
            table_schema = self.spark.table(self.full_name).schema
            self._remember(table_schema, partition_by, self._side())
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *[
                (
                    quote_identifier(name)
                    if name in input_columns
                    else f"NULL AS {quote_identifier(name)}"
                )
                for name in table_schema.names
            ]
        )

    def _side(self) -> str | None:
        return next(filter(None, self._layouts.numbered_notes()), {}).get("side")

    def _remember(
        self, schema: StructType, partition_by: Sequence[str], slot: str | None
    ) -> None:
        self._layouts.add_numbered_note(
            {
                "schema": schema.jsonValue(),
                "partition_by": [*partition_by],
                "side": slot,
            }
        )

    def _register(
        self, schema: StructType, partition_by: Sequence[str], slot: str | None
    ) -> None:
        namespace = self.namespace
        data_folder = self.folder / slot if slot else self.folder
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace.name} LOCATION {sql_string_literal(namespace.folder.path)}"
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({_column_list(schema.fields)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partitioning} LOCATION {sql_string_literal(data_folder.path)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.full_name)
