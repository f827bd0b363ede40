"""Tests for how map_partitions and map_groups pass rows to their functions."""

import numpy as np
import pyarrow as pa
import pytest

from traitmill.llm.tasks import map_groups, map_partitions
from traitmill.session import override_settings


@pytest.mark.parametrize("size", [10, 1_000_000], ids=["in memory", "in a file"])
def test_map_partitions_consumes_all_input_before_yielding(spark, monkeypatch, size):
    df = spark.range(1)
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, func, schema: func)
    partition_func = map_partitions(
        df, lambda batches: (batch.columns for batch in batches), "id long"
    )
    input_batches = [
        pa.record_batch({"id": np.random.default_rng(n).integers(2**62, size=size)})
        for n in range(3)
    ]
    input_iter = iter(input_batches)
    output_iter = partition_func(input_iter)
    first_batch = next(output_iter)
    assert next(input_iter, None) is None
    assert [first_batch, *output_iter] == input_batches


def test_map_groups_passes_one_complete_group_per_call_across_batches(spark):
    def summarize_group(group):
        return pa.table(
            {"key": group["key"][:1], "ids": [sorted(group["id"].to_pylist())]}
        )

    df = spark.range(100).selectExpr("id % 7 AS key", "id").repartition(2, "key")
    with override_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 64}):
        actual = map_groups(
            df, "key", summarize_group, "key long, ids array<long>"
        ).collect()
    assert sorted(actual) == [(key, list(range(key, 100, 7))) for key in range(7)]
