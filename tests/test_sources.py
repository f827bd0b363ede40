"""Test warehouse tables, CSV files, scratch space and SQL over named inputs."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import sort_rows, collect_sorted
from traitmill.sources.csv_files import read_csv, write_csv
from traitmill.sources.folders import Folder
from traitmill.sources.inputs import run_sql
from traitmill.sources.scratch import SHARED_FOLDER_SETTING, Scratch, materialize
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import MissingTableError, Warehouse

EDGE_CASE_TEXTS = [
    " ",
    " padded ",
    '"',
    'a "b", c',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    ",\0",
    "#x",
    "null",
    "ž😀",
]


@pytest.fixture
def table(spark, tmp_path):
    return (
        Warehouse(spark, str(tmp_path / "a warehouse")).namespace("raw").table("things")
    )


@pytest.fixture
def things(spark):
    return lambda *rows: literal_frame(spark, rows, "value bigint, part string")


def unregister_table(table):
    """Drop the table's catalog entry to simulate a new session without a metastore."""
    table.spark.sql(f"DROP TABLE {table.full_name}")


def test_replace_overwrites_rows_and_schema_and_append_adds_rows(spark, table, things):
    table.replace(things((1, "a")), ["part"])
    table.replace(spark.range(2))
    table.append(spark.range(1))
    assert collect_sorted(
        spark.sql(f"SELECT * FROM spark_catalog.{table.full_name}")
    ) == [(0,), (0,), (1,)]


def test_replace_partitions_overwrites_only_written_partitions(table, things):
    table.replace_partitions(things((1, "a=1/2 %"), (2, "b"), (3, "c")), "part")
    table.replace_partitions(
        table.read().filter("part = 'b'").withColumn("value", col("value") * 10), "part"
    )
    table.empty_partition("part", "c")
    assert collect_sorted(table.read()) == [(1, "a=1/2 %"), (20, "b")]
    assert {"part": "a=1/2 %"} in table.partitions()


def test_failed_partition_overwrite_leaves_table_unchanged(spark, table, things):
    table.replace_partitions(things((1, "a")), "part")
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS value", "'a' AS part"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace_partitions(failing_df, "part")
    assert collect_sorted(table.read()) == [(1, "a")]


def test_failed_replace_leaves_table_unchanged(spark, table, things):
    for value in (1, 2):
        table.replace(things((value, "a")))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(spark.range(1).selectExpr("int(raise_error('lost')) AS other"))
    unregister_table(table)
    assert collect_sorted(table.read()) == [(2, "a")]


def test_new_session_reads_table_with_evolved_schema(table, things):
    table.replace_partitions(things((1, "007")), "part")
    table.replace_partitions(things((2, "008")).withColumn("a.b", lit(True)), "part")
    unregister_table(table)
    assert collect_sorted(table.read()) == [(1, None, "007"), (2, True, "008")]


def test_table_is_readable_after_crash_leaves_empty_metadata_file(
    table, things, tmp_path
):
    table.replace(things((1, "a")))
    next(tmp_path.rglob("000000.json")).with_name("000001.json").touch()
    unregister_table(table)
    assert collect_sorted(table.read()) == [(1, "a")]


def test_dropped_table_is_missing_and_is_recreated_without_old_rows(table, things):
    table.drop()
    table.replace_partitions(things((1, "a")), "part")
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()
    table.replace_partitions(things((2, "b")), "part")
    assert collect_sorted(table.read()) == [(2, "b")]


def test_warehouse_rejects_folder_with_unrelated_content(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path))


def test_two_warehouses_cannot_share_a_name(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first one"), "shop").namespace("raw").table(
        "things"
    ).replace(spark.range(1))
    assert (
        Warehouse(spark, str(tmp_path / "first one")).namespace("raw").name
        == "shop_raw"
    )
    with pytest.raises(ValueError, match="belongs to the warehouse at"):
        Warehouse(spark, str(tmp_path / "second"), "shop")


def test_append_rejects_column_type_mismatch(table, things):
    table.replace(things((1, "a")))
    with pytest.raises(ValueError, match="is bigint, not double"):
        table.append(things((1, "a")).withColumn("value", lit(1.5)))


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/etc", "a//b"])
def test_folder_rejects_path_traversal(spark, name):
    with pytest.raises(ValueError, match="below"):
        Folder(spark, "/somewhere") / name


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    df = literal_frame(
        spark,
        [(text, text) for text in [*EDGE_CASE_TEXTS, "", None]],
        "first string, last string",
    )
    write_csv(df.repartition(2), str(tmp_path / "export"))
    expected = sort_rows((text, text) for text in [*EDGE_CASE_TEXTS, None, None])
    assert (
        collect_sorted(read_csv(spark, str(tmp_path / "export"), df.schema)) == expected
    )

    stdlib_rows = []
    for part_file in (tmp_path / "export").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            stdlib_rows += [
                (row["first"] or None, row["last"] or None)
                for row in csv.DictReader(lines)
            ]
    assert sort_rows(stdlib_rows) == expected


def test_scratch_uses_shared_folder_and_removes_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(2))
    with Scratch(spark) as scratch:
        (uri,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        file = Path(urlparse(uri).path)
        assert file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
    assert not file.exists()
    assert unrelated_df.count() == 2


def test_run_sql_binds_tables_and_parameters(spark):
    tables = {"numbers": spark.range(5)}
    assert collect_sorted(
        run_sql(
            spark, "SELECT * FROM {numbers} WHERE id > :least", tables.get, {"least": 3}
        )
    ) == [(4,)]
    assert collect_sorted(run_sql(spark, "SELECT '{{x}}'", tables.get)) == [("{x}",)]
