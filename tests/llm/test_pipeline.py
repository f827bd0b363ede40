"""End-to-end tests for the corpus pipeline. The texts and the credential are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import CLASHING_COLUMNS, collect_by_id, replace_words, random_text
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.support import collect_sorted
from traitmill.llm.tables import stored
from traitmill.sources.small_tables import literal_frame

BENCHMARK_ITEM = random_text(1000, 30)
CLEAN_TEXTS = {n: random_text(n, 200) for n in range(20)}
DIRTY_TEXTS = {
    20: None,
    21: "404 ... 500",
    22: CLEAN_TEXTS[1],
    23: replace_words(CLEAN_TEXTS[2], 80),
    24: f"{random_text(24, 100)} {replace_words(BENCHMARK_ITEM, 7)}",
    25: f"{random_text(25, 100)} password=made-up-value end",
}


def write_inputs(spark, input_dir, texts):
    rows = [(n, text, "aa", None, text and len(text)) for n, text in texts.items()]
    docs = literal_frame(
        spark,
        rows + rows[:1],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    clashing_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "findings", "blob_id", "doc"], lit("clash")
    )
    docs.withColumns(clashing_columns).write.parquet(f"{input_dir}/documents.parquet")
    literal_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    docs = input_docs = write_inputs(spark, tmp_path, CLEAN_TEXTS | DIRTY_TEXTS)
    dirty_ids_after_stage = [[22, 23, 24, 25], [24, 25], [25], [25]]
    for (_, stage), dirty_ids in zip(
        corpus_pipeline.STAGES[:-1], dirty_ids_after_stage, strict=True
    ):
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert (docs.schema, list(collect_by_id(docs))) == (
            input_docs.schema,
            [*CLEAN_TEXTS, *dirty_ids],
        )
    expected = CLEAN_TEXTS | {25: f"{random_text(25, 100)} [REDACTED] end"}
    assert collect_sorted(docs.select("doc_id", "text", "n_chars", "findings")) == [
        (n, text, len(text), "clash") for n, text in expected.items()
    ]
    packed = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "ids")
    )
    token_ids = (
        reference_token_ids(corpus_pipeline.VOCABULARY, text, corpus_pipeline.END_ID)
        for text in expected.values()
    )
    assert b"".join(chunk for *_, chunk in packed) == b"".join(map(as_bytes, token_ids))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [1, 4, 5, 6]),
        ("near_dedup", [1, 2, 3, 5, 6]),
        ("decontamination", [1, 2, 3, 4, 5]),
        ("secret_scan", [None, 1, 1, 2, 3, 4, 5, 5, 6]),
        ("packing", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_in_isolation_handles_edge_cases_as_documented(
    spark, tmp_path, stage, kept
):
    texts = [
        (None, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
        (2, None),
        (3, ""),
        (4, CLEAN_TEXTS[1]),
        (5, CLEAN_TEXTS[5]),
        (5, ""),
    ]
    rows = [
        *((n, text, "aa", None, None) for n, text in texts),
        (6, f"{random_text(6, 30_000)} {BENCHMARK_ITEM}", None, "web", 0),
    ]
    docs = literal_frame(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    write_inputs(spark, tmp_path, {})
    result = dict(corpus_pipeline.STAGES)[stage](spark, stored(docs), str(tmp_path))
    output_docs = result.filter("start = 0") if stage == "packing" else result
    assert [
        row.doc_id for row in output_docs.select("doc_id").orderBy("doc_id").collect()
    ] == kept


def test_empty_input_produces_no_chunks(spark, tmp_path):
    write_inputs(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
