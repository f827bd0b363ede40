"""Tests for tokenization, Huffman-coded token files and packing, using a reference tokenizer and round trips."""

import heapq
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    load_sample_texts,
)
from tests.support import data_dir
from traitmill.llm import queries
from traitmill.llm.arrays import lengths_to_offsets
from traitmill.llm.huffman import HuffmanCode, code_lengths
from traitmill.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    plan_patterns,
)
from traitmill.llm.token_files import read_token_files, write_token_files
from traitmill.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    tokenize,
    get_tokenizer_path,
)

BYTE_BPE, WORD_BPE = VOCABULARIES = "byte_bpe_50k.json", "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZsté'1.=_ \n\r\t\x0b\x1c\x7f\x85\xa0 　̸́İΣ日😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 40_000),
            *(random_text(n, 7 * n) for n in range(40)),
        ],
        start=-5,
    )
)


@cache
def reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def caching_encoder(name):
    return CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text, *suffix_ids):
    return [
        *reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        *suffix_ids,
    ]


def as_bytes(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = caching_encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_encodes_whole_text_when_normalizer_spans_words():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Replace("two words", "one")
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["just two words", ""]))
    assert ids.tolist() == reference_token_ids(BYTE_BPE, "just one")


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, limit):
    feasible = (
        bits
        for bits in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-n for n in bits) <= 1
    )
    lengths = code_lengths(np.array(counts), limit).astype(int)
    assert lengths.max() <= limit and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(np.dot(bits, counts) for bits in feasible)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=40), min_size=1, max_size=5),
    st.sampled_from([6, 13, 20]),
)
def test_huffman_round_trips_full_payload_and_individual_blocks(documents, limit):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), limit), block_tokens=7)
    ids = np.array([n for document in documents for n in document], TOKEN_ID_DTYPE)
    sizes = np.array(list(map(len, documents)))
    payload, byte_offsets, checkpoints, block_offsets = code.encode(
        ids, lengths_to_offsets(sizes)
    )
    assert (
        code.decode(payload, byte_offsets, checkpoints, sizes).tolist() == ids.tolist()
    )
    for block, checkpoint in enumerate(checkpoints[block_offsets[-2] :]):
        expected = documents[-1][7 * block : 7 * block + 7]
        decoded = code.decode_blocks(
            payload[byte_offsets[-2] :],
            np.array([checkpoint]),
            np.array([len(expected)]),
        )
        assert decoded.tolist() == expected


def test_huffman_codes_are_canonical():
    payload, *_ = HuffmanCode([2, 1, 3, 3], 8).encode(
        np.array([1, 0, 2, 3], TOKEN_ID_DTYPE), np.array([0, 4])
    )
    assert payload.tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize(
    "texts", [TEXTS, {7: None}, {}], ids=["odd", "one id", "empty"]
)
def test_token_files_store_all_ids_in_document_order(spark, tmp_path, texts):
    path = str(tmp_path / "tokens")
    write_token_files(
        tokenize(make_corpus(spark, texts), get_tokenizer_path(WORD_BPE), 2),
        path,
        shard_tokens=30_000,
    )
    expected = [reference_token_ids(WORD_BPE, text, 2) for text in texts.values()]
    starts = accumulate(map(len, expected), initial=0)
    restored = [
        (row.start, row.n_tokens, row.ids)
        for row in collect_by_id(read_token_files(spark, path)).values()
    ]
    assert restored == [
        (start, len(ids), as_bytes(ids)) for ids, start in zip(expected, starts)
    ]

    files = sorted(Path(path).glob("shards/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(texts)
    assert (len(files) > 1) == (texts is TEXTS)
    assert (
        list(collect_by_id(read_token_files(spark, path, where="doc_id = 7")))
        == [7][: len(texts)]
    )


def test_read_token_files_rejects_incomplete_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete token store"):
        read_token_files(spark, str(tmp_path))


def test_round_trip_report_matches_tokenizer_and_meets_compression_target(spark):
    report = collect_by_id(queries.token_file_round_trip(spark, data_dir("sf0.001")))
    expected = {
        n: zlib.crc32(as_bytes(reference_token_ids(WORD_BPE, text, 2)))
        for n, text in load_sample_texts("sf0.001").items()
    }
    assert {n: row.ids_crc32 for n, row in report.items()} == expected
    assert sum(row.coded_bytes for row in report.values()) < 1.25 * sum(
        row.n_tokens for row in report.values()
    )


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_plan_patterns_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        heapq.heappush(
            pack_sizes,
            length
            + (
                heapq.heappop(pack_sizes)
                if pack_sizes and pack_sizes[0] + length <= 16
                else 0
            ),
        )
    patterns = plan_patterns(histogram, 16)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(pack_sizes)
    assert (
        Counter(
            length for pattern in patterns for length in pattern.lengths * pattern.packs
        )
        == histogram
    )
    assert len(patterns) <= 2 * len(histogram)


def test_plan_patterns_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="longer than the capacity"):
        plan_patterns({17: 1}, 16)


@pytest.mark.parametrize(
    "texts",
    [TEXTS, dict.fromkeys(range(100), "all alike"), {}],
    ids=["odd", "tied", "empty"],
)
def test_packed_sequences_round_trip_all_documents(spark, texts):
    packed_df = pack_chunks(
        split_into_chunks(
            tokenize(make_corpus(spark, texts), get_tokenizer_path(BYTE_BPE), 0), 96
        ),
        96,
    )
    sequences = collect_by_id(
        assemble_sequences(packed_df, 96, pad_id=50_256), "sequence_id"
    )
    assert list(sequences) == list(range(len(sequences)))
    tokens_by_doc = defaultdict(list)
    for sequence in sequences.values():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [50_256] * padding
        expected_offsets = list(
            accumulate((chunk.length for chunk in sequence.pieces), initial=0)
        )
        assert [
            *(chunk.offset for chunk in sequence.pieces),
            sequence.n_tokens,
        ] == expected_offsets
        for chunk in sequence.pieces:
            tokens_by_doc[chunk.doc_id] += enumerate(
                ids[chunk.offset : chunk.offset + chunk.length], chunk.start
            )
    assert {n: sorted(ids) for n, ids in tokens_by_doc.items()} == {
        n: list(enumerate(reference_token_ids(BYTE_BPE, text, 0)))
        for n, text in texts.items()
    }


def test_packing_report_has_high_utilization_and_matching_checksums(spark):
    chunks = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    ids = {
        n: reference_token_ids(BYTE_BPE, text, 0)
        for n, text in load_sample_texts("sf0.001").items()
    }
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert sum(map(len, ids.values())) > 0.97 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_packing_report_is_computed_from_assembled_sequences(spark, monkeypatch):
    # Overwrite every sequence with synthetic token ids, so that each id equals its offset.
    position_ids = as_bytes(list(range(1030)))

    def assemble_with_position_ids(*args, **kwargs):
        return assemble_sequences(*args, **kwargs).withColumn("ids", lit(position_ids))

    monkeypatch.setattr(
        "traitmill.llm.packing.assemble_sequences", assemble_with_position_ids
    )
    chunks = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    assert {chunk.doc_id for chunk in chunks} == set(load_sample_texts("sf0.001"))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(list(range(chunk.offset, chunk.offset + chunk.length)))
        )
        assert chunk.sequence_padding == 1030 - chunk.sequence_tokens
