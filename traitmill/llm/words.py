"""Vectorised splitting of texts into lowercase words, excluding punctuation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traitmill.llm.arrays import binary_column, flatten, hash_spans, find_true_runs

# Letters and combining marks of any script, except the variation selectors that follow emoji.
_LETTER = r"\pL|[^\PM\x{FE00}-\x{FE0F}]"
_LETTER_OR_DIGIT = _LETTER + r"|\p{Nd}"
# Kana and Chinese characters are written without spaces; each counts as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at word ``offsets[t]`` and byte ``texts[t]``.
    """

    data: np.ndarray
    is_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, digits: bool = True) -> WordSpans:
        """Split a string column into words. Lowercasing maps code points one to one, preserving character offsets."""
        data, bounds = flatten(pc.utf8_lower(texts))
        is_word = (data - ord("a")) < 26
        if digits:
            is_word |= (data - ord("0")) < 10

        # Split the non-ASCII bytes into characters at each UTF-8 lead byte.
        non_ascii = np.flatnonzero(data >= 0x80)
        char_bounds = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
        chars = (
            binary_column(data[non_ascii], char_bounds)
            .view(pa.string())
            .dictionary_encode()
        )
        is_word[non_ascii] = np.repeat(
            _match_characters(chars, _LETTER_OR_DIGIT if digits else _LETTER),
            np.diff(char_bounds),
        )
        unspaced = np.flatnonzero(_match_characters(chars, _UNSPACED_SCRIPTS))
        breaks = np.concatenate(
            [
                bounds,
                non_ascii[char_bounds[unspaced]],
                non_ascii[char_bounds[unspaced + 1] - 1] + 1,
            ]
        )
        starts, ends = find_true_runs(is_word, breaks)
        return cls(data, is_word, starts, ends, np.searchsorted(starts, bounds), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def code_points(self, text_index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the text that contains them."""
        text_start = self.texts[text_index]
        continuations = np.flatnonzero(
            (self.data[text_start : self.texts[text_index + 1]] & 0xC0) == 0x80
        )
        return (
            byte_offsets
            - text_start
            - np.searchsorted(continuations, byte_offsets - text_start)
        )


def _match_characters(chars: pa.DictionaryArray, pattern: str) -> np.ndarray:
    """Return a mask of the characters that match ``pattern``, testing each distinct character only once."""
    matches = pc.match_substring_regex(chars.dictionary, pattern).to_numpy(
        zero_copy_only=False
    )
    return matches[chars.indices.to_numpy()]
