"""Tests for the word tokenizers, validated against regular expressions."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from levelcast.llm.words import extract_words, split_on_whitespace, text_slices
from tests.llm import corpora

TEXTS = st.lists(
    st.none() | st.text("aB1é水Я .,-_—\t\n\v\u00a0\u0301٣\0", max_size=12), max_size=6
)


def listed(words):
    values = [value.decode() for value in words.values.to_pylist()]
    return [values[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS)
def test_words_do_not_cross_text_boundaries(texts):
    sliced_array = pa.array(["skipped", *texts], pa.string())[1:]
    lowercase_texts = [(text or "").lower() for text in texts]
    assert listed(split_on_whitespace(sliced_array)) == [
        corpora.tokenize_on_whitespace(text) for text in texts
    ]
    assert listed(extract_words(sliced_array)) == [
        regex.findall(r"[\pL\pM\pN]+", text) for text in lowercase_texts
    ]
    assert listed(extract_words(sliced_array, digits=False)) == [
        regex.findall(r"[\pL\pM]+", text) for text in lowercase_texts
    ]


def test_slices_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["a", "b" * 5000, None, "", "c" * 900, "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in text_slices(texts, 1000)
    ] == [(0, 2), (2, 4), (4, 5), (5, 6)]
