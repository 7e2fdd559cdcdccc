"""Batch tokenization with a per-task cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from itertools import chain, pairwise, repeat
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotelake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    slice_by_weight,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_PIECES = 600_000
_CALL_OVERHEAD_BYTES = 4096
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_ALPHANUMERIC, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_letters + string.digits, string.punctuation)
)
# Latin letters with an optional leading space, which the pre-tokenizer would not split further.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a `tokenizers` JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """A faster, caching equivalent of `Tokenizer.encode` with `add_special_tokens=False`.

    With a plain byte-level tokenizer, no token crosses the boundary before a word's leading space,
    or between a word and trailing punctuation. Texts are split into pieces at these boundaries, and
    the token ids of recent pieces are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._by_piece = _is_plain_byte_level(config)
        self._added = list(added_tokens.values())
        self._symbols = _byte_symbols()
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. `texts` must not contain nulls."""
        if not self._by_piece:
            return self._tokenize(texts.to_pylist())
        data, text_offsets = raw_bytes(texts)
        piece_offsets = self._cuts(data, text_offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return self._ids[concat_ranges(starts, lengths)], offsets

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_positions[self._starts_word[data[space_positions + 1]]]] = (
            True
        )
        # Special tokens contain both letters and punctuation, and must not be split.
        if not any(map(data.tobytes().__contains__, self._added)):
            punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data))
            is_boundary[
                punct_positions[_IS_ALPHANUMERIC[data[punct_positions - 1]]]
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, tokenizing and caching any misses."""
        if len(self._entries) > _CACHED_PIECES:
            self._forget()
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entries.get, cache_keys, repeat(-1)), np.int64
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_pieces = pieces.take(misses).view(pa.large_string())
        is_plain = pc.match_substring_regex(uncached_pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for piece_indices, tokenize in (
            (misses[is_plain], self._merge),
            (misses[~is_plain], self._split),
        ):
            cache_indices[piece_indices] = len(self._entries) + np.arange(
                len(piece_indices)
            )
            self._entries.update(
                zip(cache_keys[piece_indices], cache_indices[piece_indices].tolist())
            )
            data, offsets = raw_bytes(pieces.take(piece_indices))
            ids = tokenize(data, offsets)
            # Tokenization is lossless, so cumulative byte lengths map tokens back to their pieces.
            ends = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
            )
            self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode plain words directly with the BPE model, skipping pre-tokenization."""
        text = self._symbols[data].tobytes().decode("utf-32-le")
        bounds = offsets.tolist()
        words = (text[start:end] for start, end in pairwise(bounds))
        tokens = chain.from_iterable(map(self.tokenizer.model.tokenize, words))
        return np.fromiter(map(attrgetter("id"), tokens), "<u4")

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode arbitrary pieces, batching those that start with a word's leading space."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        second_bytes = data.take(starts + 1, mode="clip")
        is_chunk_start = (
            (data[starts] != 0x20) | (lengths < 2) | ~self._starts_word[second_bytes]
        )
        is_chunk_start[
            [chunk.start for chunk in slice_by_weight(lengths, _CALL_OVERHEAD_BYTES)]
        ] = True
        chunks = binary_array(data, np.append(starts[is_chunk_start], len(data)))
        return self._tokenize(chunks.view(pa.large_string()).to_pylist())[0]

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)


def _byte_symbols() -> np.ndarray:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to 256 and up."""
    is_printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
    return np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    ).astype("<u4")


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether `config` describes a byte-level BPE tokenizer that preserves every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
