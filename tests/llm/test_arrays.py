"""Test the vectorized batch helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotelake.llm.arrays import distinct, lookup_hashes, rebatch_by_group
from quotelake.llm.words import LOWER_CASE, hash_words, split_words
from tests.llm.support import lower, words_of

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)
# Small numbers differ only in their low bits, which is the hard case for both helpers.
HASHES = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1))


@DETERMINISTIC_SETTINGS
@given(HASHES)
def test_distinct_returns_sorted_unique_values_and_inverse(values):
    unique, inverse = distinct(np.array(values, np.uint64))
    assert unique.tolist() == sorted(set(values)) and unique[inverse].tolist() == values


@DETERMINISTIC_SETTINGS
@given(HASHES, HASHES)
def test_lookup_hashes_returns_index_or_minus_one(keys, queries):
    keys = sorted({0, *keys})
    indices = lookup_hashes(
        np.array(keys, np.uint64), np.array(keys + queries, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(n) if n in keys else -1 for n in keys + queries
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aBÉ \t\n\x00\x1c\xa0😀")))
def test_split_words_matches_reference(texts):
    words = split_words(pa.array(["before", *texts])[1:], LOWER_CASE)
    tokens = words.vocabulary.take(words.ids).cast(pa.string()).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [words_of(lower(text)) for text in texts]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aAÉ \t\x00\x01\xa0😀")))
@example(["a a\x00 \x00a abcdefg abcdefgh", "ABCDEFGH", "abcdefgi abcdefg"])
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    hashes, offsets = hash_words(pa.array(["before", *texts])[1:], LOWER_CASE)
    words = [word for text in texts for word in words_of(lower(text))]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_rebatch_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]
