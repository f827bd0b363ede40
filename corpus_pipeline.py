"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage except the
last preserves its input columns, regardless of their names and including null values.

Texts are never truncated, and empty input produces empty output. Every stage except the secret scan drops rows with a
null ``doc_id`` and deduplicates by ``doc_id``, keeping the maximum ``text`` value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from traitmill.llm.decontamination import drop_contaminated
from traitmill.llm.language import LanguageModel, filter_by_language
from traitmill.llm.near_duplicates import drop_near_duplicates
from traitmill.llm.packing import split_into_chunks, pack_chunks
from traitmill.llm.secret_scan import SecretLedger, redact
from traitmill.llm.tables import ScratchSpace, stored
from traitmill.llm.tokens import tokenize, get_tokenizer_path
from traitmill.sources.inputs import parquet_inputs
from traitmill.sources.scratch import new_scratch_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 1024


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents not mainly in one of its languages.

    Texts that are null or contain no letters are always dropped. Documents with a null ``lang`` are classified like
    any other; if no document is labelled, every text that contains a letter is kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Null and empty texts are never duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; an empty benchmark matches nothing."""
    return drop_contaminated(docs, parquet_inputs(spark, sf_dir)("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars`` for the modified texts.

    All rows are kept, including duplicates and rows with a null id. Null texts remain null.
    """
    ledger = SecretLedger(spark, new_scratch_folder(spark, "secret-ledger").path)
    scanned = ledger.scan(docs.select(struct("*").alias("doc")), text="doc.text")
    redacted = scanned.withColumn(
        "doc", col("doc").withField("text", redact(col("doc.text"), col("findings")))
    )
    if "n_chars" in docs.columns:
        n_chars = when(size("findings") > 0, length("doc.text")).otherwise(
            col("doc.n_chars")
        )
        redacted = redacted.withColumn("doc", col("doc").withField("n_chars", n_chars))
    return redacted.select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, each with its token ids and their checksum, into sequences.

    A null or empty text yields one chunk containing only ``END_ID``. Chunks of equal length are packed in document
    order, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    chunks = split_into_chunks(
        tokenize(docs, get_tokenizer_path(VOCABULARY), END_ID), SEQUENCE_TOKENS
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = parquet_inputs(spark, sf_dir)("documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))
