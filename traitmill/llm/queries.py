"""Reports that run each corpus operator on a directory of tables with production settings, returning one row per item.

Texts and token ids are reported as digests, so that two runs over a large corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    expr,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from traitmill.llm import chat, neighbours, packing, secret_scan, token_files
from traitmill.llm.decontamination import flag_contaminated
from traitmill.llm.language import LanguageModel, identify_languages
from traitmill.llm.licenses import LicenseModel, detect_document_licenses
from traitmill.llm.near_duplicates import cluster_near_duplicates
from traitmill.llm.repeated_substrings import remove_repeated_substrings
from traitmill.llm.tables import documents
from traitmill.llm.tokens import TOKEN_ID_DTYPE, tokenize, get_tokenizer_path
from traitmill.sources.inputs import parquet_inputs
from traitmill.sources.scratch import new_scratch_folder

SEQUENCE_TOKENS = 1024


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    return flag_contaminated(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license families detected in each document."""
    licenses = detect_document_licenses(
        _table(spark, data_dir, "documents"), LicenseModel.standard(spark)
    )
    return licenses.withColumn("families", array_join("families", ","))


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 50-byte substrings against earlier documents."""
    deduplicated = remove_repeated_substrings(
        _table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = _table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger. Report counts and a digest for base kinds, plus all spans."""
    ledger = secret_scan.SecretLedger(
        spark, new_scratch_folder(spark, "secret-ledger").path
    )
    scanned = ledger.scan(documents(_table(spark, data_dir, "documents")))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and report what is read back from them."""
    path = new_scratch_folder(spark, "token-files").path
    tokenized = tokenize(
        _table(spark, data_dir, "documents"),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    token_files.write_token_files(tokenized, path)
    restored = token_files.read_token_files(spark, path)
    return restored.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "coded_bytes"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into padded training sequences, then read back each chunk's position and checksum."""
    docs = _table(spark, data_dir, "documents")
    chunks = packing.split_into_chunks(
        tokenize(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0),
        SEQUENCE_TOKENS,
    )
    sequences = packing.assemble_sequences(
        packing.pack_chunks(chunks, SEQUENCE_TOKENS), SEQUENCE_TOKENS, pad_id=0
    )
    itemsize = TOKEN_ID_DTYPE.itemsize

    def with_checksum(chunk: Column) -> Column:
        ids = substring(
            "ids",
            (chunk["offset"] * itemsize + 1).cast("int"),
            (chunk["length"] * itemsize).cast("int"),
        )
        return chunk.withField("ids_crc32", crc32(ids))

    unpacked = sequences.select(
        "sequence_id",
        col("n_tokens").alias("sequence_tokens"),
        (expr(f"length(ids) div {itemsize}") - col("n_tokens")).alias(
            "sequence_padding"
        ),
        transform("pieces", with_checksum).alias("pieces"),
    ).select("*", inline("pieces"))
    doc_tokens = F.sum("length").over(Window.partitionBy("doc_id")).alias("doc_tokens")
    sequence_cols = "sequence_id", "offset", "sequence_tokens", "sequence_padding"
    return unpacked.select(
        "doc_id", "start", "length", "ids_crc32", doc_tokens, *sequence_cols
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples and report the turns and loss text recovered from the examples."""
    examples = chat.build_prefix_examples(turns, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        col("n_turns").alias("position"),
        length("text").alias("chars"),
        chat.extract_loss_text(col("text"), col("loss_start"), col("loss_end")).alias(
            "reply"
        ),
        when(col("is_whole"), chat.parse_turns(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    digests = parsed.withColumns(
        {
            "n_turns": array_size("turns").cast("long"),
            "turns_sha256": sha2(array_join(lines, ""), 256),
        }
    )
    conversations = digests.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        array_join(
            sort_array(collect_list(struct("position", "reply")))["reply"], ""
        ).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parquet_inputs(spark, data_dir)(name)
