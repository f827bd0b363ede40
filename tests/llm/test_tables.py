"""Tests for the input normalization and skew-aware joins shared by all corpus operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    count,
    create_map,
    current_timestamp,
    lit,
    spark_partition_id,
)

from tests.support import collect_sorted
from traitmill.llm.tables import (
    attach,
    documents,
    join_group_summaries,
    join_skewed_lookup,
    collect_salts,
)
from traitmill.session import override_settings
from traitmill.sources.small_tables import literal_frame

NUM_TASKS = 12


def test_documents_returns_one_valid_text_per_id(spark):
    # The last text is deliberately invalid UTF-8.
    rows = [
        (1, b"a"),
        (1, b"b"),
        (1, None),
        (2, None),
        (2, None),
        (None, b"lost"),
        (3, b"cut \xc3"),
    ]
    docs = literal_frame(spark, rows, "doc_id int, text binary").withColumns(
        {"row": lit(1), "_rows": lit(2)}
    )
    assert collect_sorted(documents(docs)) == [(1, "b"), (2, ""), (3, "cut �")]


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows in one band, with AQE and automatic broadcast joins disabled."""
    spark_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": NUM_TASKS,
    }
    with override_settings(spark, spark_conf):
        yield spark.range(9_000).selectExpr(
            "id AS doc_id", "if(id % 3 = 0, -1, id) AS band"
        )


def collect_and_assert_balanced(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 2 * len(rows) / NUM_TASKS
    return rows


def test_join_group_summaries_spreads_skewed_group_across_partitions(skewed):
    summary_df = skewed.groupBy("band").agg(
        count("*").alias("size"), collect_salts("doc_id")
    )
    joined = collect_and_assert_balanced(
        join_group_summaries(skewed, summary_df, "band")
    )
    assert Counter(row.size for row in joined) == {3_000: 3_000, 1: 6_000}


@pytest.mark.parametrize(("how", "unmatched"), [("inner", 0), ("left", 5_999)])
def test_join_skewed_lookup_spreads_hot_key_across_partitions(
    spark, skewed, how, unmatched
):
    lookup_df = literal_frame(
        spark,
        [(-1, "hot"), (-1, "twin"), (1, "rare"), (-2, "unused")],
        "band long, name string",
    )
    joined = collect_and_assert_balanced(
        join_skewed_lookup(skewed, lookup_df, "band", how=how)
    )
    assert Counter(row.name for row in joined) == Counter(
        {"hot": 3_000, "twin": 3_000, "rare": 1, None: unmatched}
    )


@pytest.mark.parametrize(("band", "matches"), [(-1, 3_000), (1, 1)])
def test_attach_spreads_hot_key_regardless_of_other_columns(
    spark, skewed, band, matches
):
    edge_case_columns = {
        "salt": current_timestamp(),
        "copies": create_map(lit(1), lit(2)),
        "row": lit(None),
    }
    df = skewed.withColumns(edge_case_columns)
    joined = attach(
        df, literal_frame(spark, [(band, "found")], "band long, name string"), "band"
    )
    assert joined.columns == [*df.columns, "name"]
    assert Counter(row.name for row in collect_and_assert_balanced(joined)) == {
        "found": matches,
        None: 9_000 - matches,
    }
