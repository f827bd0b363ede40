"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir
from traitmill.sources.small_tables import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "1234 5678",
    "Žluťoučký kůň 😀 日本語",
    "a\0b",
    "repeat " * 30,
    "repeat " * 30,
]
CLASHING_COLUMNS = (
    "start",
    "end",
    "score",
    "rank",
    "ids",
    "bytes",
    "salt",
    "bucket",
    "root",
    "family",
    "item_id",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuéž"
) -> str:
    """Generate a text of random words. Texts from different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, interval: int, seed: int = 0) -> str:
    """Replace every ``interval``-th word with a placeholder."""
    return " ".join(
        f"edit{seed}x{n}" if n % interval == interval - 1 else word
        for n, word in enumerate(text.split(" "))
    )


def make_corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame, adding a duplicate row, a null-id row and columns that test for name collisions."""
    rows = list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    dirty_rows = [*rows[:1], (None, rows[0][1])] if rows else []
    docs = literal_frame(spark, rows + dirty_rows, "doc_id long, text string").coalesce(
        3
    )
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed and sorted by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in sorted(rows, key=lambda row: row[key])}


def load_sample_rows(table: str, dataset: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(dataset)}/{table}.parquet").to_pylist()


def load_sample_texts(dataset: str = "sf0.01") -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"] for row in load_sample_rows("documents", dataset)
    }


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan requires Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
