"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from quotelake.llm.arrays import (
    binary_array,
    chain_hash,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)

_SPACE = 0x20
_ALL_BYTES = bytes(range(256))
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _build_translation_table(byte_map: bytes, separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in byte_map)


# Translation tables that normalize each byte and map word separators to a space. Only ASCII bytes
# are changed, so the tables are safe for UTF-8.
VERBATIM = _build_translation_table(_ALL_BYTES, _WHITE_SPACE)
LOWER_CASE = _build_translation_table(_ALL_BYTES.lower(), _WHITE_SPACE)
ALPHANUMERIC = _build_translation_table(_ALL_BYTES.lower(), _NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i spans `offsets[i]` to `offsets[i + 1]`.

    `ids` index into `vocabulary`, and `first_bytes` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashes are stable across batches."""
        return self.vocabulary_hashes()[self.ids]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start of every sliding window of `window_size` words within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Split texts into words using `translation_table`. `texts` must not contain nulls."""
    normalized, starts, lengths, offsets = _find_word_boundaries(
        texts, translation_table
    )
    encoded = binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets, starts)


def hash_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened 64-bit word hashes and per-text offsets. `texts` must not contain nulls.

    This is faster than `split_words` but produces different hashes: a word of up to seven bytes
    fits in one integer along with its length, so it only needs a bit-mixing step.
    """
    normalized, starts, lengths, offsets = _find_word_boundaries(
        texts, translation_table
    )
    hashes = np.ndarray(len(normalized), "<u8", normalized + bytes(7), strides=1)[
        starts
    ]
    hashes <<= (64 - 8 * np.minimum(lengths, 7)).view(np.uint64)
    hashes = chain_hash(np.uint64(0), chain_hash(hashes, lengths.view(np.uint64)))
    long_indices = np.flatnonzero(lengths > 7)
    bounds = np.append(
        np.column_stack(
            [starts[long_indices], starts[long_indices] + lengths[long_indices]]
        ),
        len(normalized),
    )
    long_words = binary_array(normalized, bounds)[::2].to_numpy(zero_copy_only=False)
    hashes[long_indices] = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, long_words)), ">u8"
    )
    return hashes, offsets


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int, seed: int = 0
) -> np.ndarray:
    """Combine the `window_size` word hashes beginning at each of `starts` into a 64-bit hash."""
    state = np.full(len(starts), seed, np.uint64)
    for offset in range(window_size):
        state = chain_hash(state, hashes[offset:].take(starts))
    return state


def _find_word_boundaries(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes, each word's start and length, and per-text word offsets."""
    data, text_offsets = raw_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.append(np.frombuffer(normalized, np.uint8) != _SPACE, False)
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    inclusive_ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:])
    return (
        normalized,
        starts,
        inclusive_ends + 1 - starts,
        np.searchsorted(starts, text_offsets),
    )
