"""Tests for word segmentation across Unicode scripts. All texts are synthetic."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from traitmill.llm.words import WordSpans

LETTERS = "ažµяⰰ한𞤢\u0301"
DIGITS = "7٣７"
UNSPACED = "山かカ𠀀"
OTHERS = " \n\0,×—。，،।😀\ufe0f"


def extract_words(texts, digits=True):
    spans = WordSpans.of(pa.array(texts, pa.string()), digits)
    words = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    return [words[start:end] for start, end in pairwise(spans.offsets)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("„Žlutý“ KŮŇ—3×4", ["žlutý", "kůň", "3", "4"]),
        ("山上，有鸟。ok", ["山", "上", "有", "鸟", "ok"]),
        ("नदी बहती।घर", ["नदी", "बहती", "घर"]),
        ("𞤀𞤣𞤤 ❤️ 𠀀𠀁", ["𞤢𞤣𞤤", "𠀀", "𠀁"]),
        (None, []),
    ],
)
def test_splits_words_on_punctuation_across_scripts(text, expected):
    assert extract_words([text]) == [expected]


@given(
    st.lists(st.text(LETTERS + DIGITS + UNSPACED + OTHERS), max_size=5), st.booleans()
)
def test_word_spans_match_per_character_reference(texts, digits):
    replacements = dict.fromkeys(OTHERS if digits else OTHERS + DIGITS, " ") | {
        char: f" {char} " for char in UNSPACED
    }
    assert extract_words(texts, digits) == [
        text.translate(str.maketrans(replacements)).split() for text in texts
    ]
