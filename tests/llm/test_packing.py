"""Tests that packed sequences contain each document token exactly once, with no extra tokens."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import tokens
from quotelake.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0 　aé1'.<😀",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    *"—×ɏЖ",
]


def read_tokenizer_file(name=tokens.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return tokens.Encoder(read_tokenizer_file(request.param))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_cached_encoding_matches_tokenizer_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encodes_correctly_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_PIECES", 10)
    encoder = tokens.Encoder(read_tokenizer_file())
    for text in (random_text(seed, 30, vocabulary=50) for seed in range(4)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *edge_case_rows(),
        *((n, random_text(n, n)) for n in range(80)),
        (100, "a" + " a" * 62),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows)).repartition(11)
    packed_df = pack_documents(docs, length=64, end_id=7)
    sequences = sorted(
        assemble_sequences(packed_df, length=64, pad_id=50_256).collect()
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}

    unpacked = []
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in sequence.boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (offset, doc_id, start) == (
                position,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(ids[offset : offset + length])
            position += length
        assert ids[position:] == [50_256] * (64 - position)
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = [(id_, *tokenizer.encode(text or "").ids, 7) for id_, text in rows]
    assert Counter((id_, *ids) for id_, ids in unpacked) == Counter(expected)
    token_counts = (
        packed_df.filter("start = 0").select("doc_id", "doc_tokens").collect()
    )
    assert Counter(token_counts) == Counter((row[0], len(row) - 1) for row in expected)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
