"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from traitmill.llm.arrays import binary_column, flatten
from traitmill.llm.tables import documents
from traitmill.llm.tasks import Columns, map_slices
from traitmill.llm.worker_memory import get_or_create_cached, release_unused

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Token ids are packed into binary values as little-endian unsigned 32-bit integers."""

_SLICE_BYTES = 4 << 20
_MAX_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 48
_FRAGMENTS_PER_CALL = 2_000

# Tokenizer pipelines, in vocabulary file format, that are safe to split at the ``_find_fragment_bounds`` boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL = {
    "type": "Sequence",
    "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
}
_CACHEABLE_PIPELINES = [(None, _BYTE_LEVEL), (_LOWERCASE_NORMALIZER, _WORD_LEVEL)]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and return ``doc_id``, ``n_tokens`` and ``ids``.

    No other tokens are added, and special token strings in the input are encoded as ordinary text. Null or empty text
    yields only ``end_id``; see ``tables.documents`` for how other irregular rows are handled. The vocabulary file is
    read on the driver and broadcast to the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_or_create_cached(_create_encoder, vocabulary.value).encode(
            batch["text"]
        )
        release_unused()
        new_offsets = offsets + np.arange(len(offsets))
        return (
            batch["doc_id"],
            np.diff(new_offsets),
            binary_column(np.insert(ids, offsets[1:], end_id), new_offsets),
        )

    return map_slices(
        documents(docs),
        encode_batch,
        "doc_id long, n_tokens long, ids binary",
        "text",
        _SLICE_BYTES,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Falls back to encoding whole texts if the tokenizer's pipeline is not known to process words independently.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        only_special = all(token["special"] for token in config["added_tokens"])
        self._wordwise = (
            only_special
            and (config["normalizer"], config["pre_tokenizer"]) in _CACHEABLE_PIPELINES
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten(texts)
        bounds = (
            _find_fragment_bounds(data, offsets)
            if self._wordwise
            else np.unique(offsets)
        )
        fragments = binary_column(data, bounds).dictionary_encode()
        encoded = pa.array(
            self._ids_of(fragments.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids, id_bounds = flatten(encoded.take(fragments.indices), TOKEN_ID_DTYPE)
        return ids, id_bounds[np.searchsorted(bounds, offsets)]

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_FRAGMENTS // 2))
        encoded = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
            indices = cache_misses[start : start + _FRAGMENTS_PER_CALL]
            texts = [fragments[index].decode() for index in indices]
            for index, encoding in zip(
                indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                encoded[index] = array("I", encoding.ids).tobytes()
                if len(fragments[index]) <= _MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[index]] = encoded[index]
        return encoded


def _create_encoder(vocabulary: str) -> CachingEncoder:
    """Create an encoder with parallelism disabled by default, since Spark already runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(vocabulary)


def _find_fragment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that are guaranteed token boundaries when words are tokenized independently."""
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_newline = data == ord("\n")
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_non_space = (data > ord(" ")) & (data != 0xC2) & ((data - 0xE1) > 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_newline[:-1] & is_non_space[1:]
    )
    is_boundary[:-2] |= (is_newline | (data == ord(" ")))[:-1] & is_non_space[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
