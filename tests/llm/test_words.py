"""Test the vectorised tokenisation helpers against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitscore.llm.words import (
    LOWER_CASE_TABLE,
    chunk_slices,
    ngram_hashes,
    split_normalized_words,
    split_words,
)
from tests.llm.support import shingles

TEXT_STRATEGY = st.none() | st.text("aAbé中\0 \t\n\x0b\x1c\xa0", max_size=40)


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6), st.integers(1, 5))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(
        pa.array(["left out", *texts], pa.string())[1:], LOWER_CASE_TABLE
    )
    hashes, ngram_counts = ngram_hashes(words.hashes(), words.counts, ngram_size)
    ngrams_per_text = [shingles(text, ngram_size) for text in texts]
    assert ngram_counts.tolist() == [len(ngrams) for ngrams in ngrams_per_text]
    all_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array(variants), LOWER_CASE_TABLE).hashes())) == 100


def test_normalized_words_ignore_case_and_punctuation():
    hashes = split_normalized_words(
        pa.array(["«Élan»—it’s\xa0OK!", "élan it s ok"])
    ).hashes()
    assert np.array_equal(hashes[:4], hashes[4:])


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c"])
    slices = chunk_slices(texts, 100)
    assert len(slices) > 1
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    assert chunk_slices(texts[:0]) == []
