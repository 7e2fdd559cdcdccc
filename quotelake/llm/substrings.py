"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum match length, so every
duplicate contains a full block of its source. These blocks form the index, which is probed with
every rolling window of the same length. Hits are extended in both directions into candidate
windows of the minimum match length. Only these candidates are checked for exact matches, and
overlapping matches are merged into maximal duplicate spans.

Both steps aggregate by hash and never generate pairs of hits, so a passage that occurs in a third
of all documents costs no more than the same number of distinct passages.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    span_mask,
    list_array,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
)
from quotelake.llm.chunks import ChunkedCorpus, PartialAggregate
from quotelake.llm.corpus import long_id, materialize, text_or_empty
from quotelake.llm.words import VERBATIM, split_words, window_hashes

_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long>>"
)
_MAX_DOC_ID = np.iinfo(np.int64).max
# An anchor window is a hit if it matches an indexed block and occurs more than once in the corpus.
_INDEXED, _REPEATED = 1, 2
_HIT = _INDEXED | _REPEATED


def remove_repeats(
    docs: DataFrame, min_words: int = 13, chunk_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Returns one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed` and
    `repeats`, which lists each span's word offset, length and earliest source document.
    Whitespace following a removed word is also removed.

    Null text is treated as empty, and text is never truncated. Spans are not deduplicated within a
    document or between rows with the same id, such as duplicate rows. Null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    chunks = ChunkedCorpus(docs.select(long_id(), text_or_empty()), chunk_bytes)
    load_chunk = partial(_Chunk, min_words=min_words)
    flags_df = materialize(
        chunks.pool(lambda rows: load_chunk(rows).probes(), _merge_window_flags)
    )
    source_ids_df = chunks.pool(
        lambda rows, flags: load_chunk(rows).extensions(flags),
        np.minimum.reduceat,
        flags_df,
    )
    return chunks.apply(
        lambda rows, *aggregates: load_chunk(rows).cut(*aggregates),
        _SCHEMA,
        flags_df,
        source_ids_df,
    )


def _merge_window_flags(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge each window's flags with bitwise OR, marking it repeated if it is in multiple chunks."""
    chunk_counts = np.diff(starts, append=len(flags))
    return np.bitwise_or.reduceat(flags, starts) | (chunk_counts > 1) * _REPEATED


class _Chunk:
    """The probe, extension and removal passes over one chunk of documents."""

    def __init__(self, rows: pa.Table, min_words: int):
        self.rows = rows
        self.width = min_words
        self.block = (min_words + 1) // 2
        self.doc_ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.words = split_words(rows["text"], VERBATIM)
        self.hashes = self.words.hashes()
        self.starts = self.words.window_starts(self.block)
        rolling_hashes = window_hashes(self.hashes, self.starts, self.block)
        self.anchors, self.anchor_of = np.unique(rolling_hashes, return_inverse=True)

    def probes(self) -> PartialAggregate:
        """Flag whether each distinct anchor window is an indexed block or repeats in this chunk.

        Truncating the hash to 32 bits is safe: a false positive only causes an extra extension.
        """
        window_counts = np.maximum(self.words.counts - self.block + 1, 0)
        is_block = (
            self.starts - np.repeat(self.words.offsets[:-1], window_counts)
        ) % self.block == 0
        flags = (np.bincount(self.anchor_of) > 1) * _REPEATED
        flags[self.anchor_of[is_block]] |= _INDEXED
        return PartialAggregate(self.anchors, self.anchors.astype(np.uint32), flags)

    def extensions(self, flags: np.ndarray) -> PartialAggregate:
        """Return the minimum document id for each distinct candidate window, keyed by two hashes."""
        starts, candidate_hashes, hash_indices = self._extend(flags)
        min_doc_ids = np.full(len(candidate_hashes), _MAX_DOC_ID)
        np.minimum.at(
            min_doc_ids, hash_indices, self.doc_ids[self.words.text_of(starts)]
        )
        representative_starts = np.empty(len(candidate_hashes), np.int64)
        representative_starts[hash_indices] = starts
        return PartialAggregate(
            candidate_hashes,
            window_hashes(self.hashes, representative_starts, self.width, seed=1),
            min_doc_ids,
        )

    def cut(self, flags: np.ndarray, min_doc_ids: np.ndarray) -> pa.Table:
        """Remove the spans of each document that also occur in an earlier document."""
        starts, _, hash_indices = self._extend(flags)
        doc_indices = self.words.text_of(starts)
        source_ids = min_doc_ids[hash_indices]
        is_duplicate = source_ids < self.doc_ids[doc_indices]
        starts = starts[is_duplicate]
        doc_indices = doc_indices[is_duplicate]
        source_ids = source_ids[is_duplicate]
        removed_positions = np.flatnonzero(
            span_mask(starts, starts + self.width, len(self.hashes))
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": self._without(removed_positions),
                "n_words": self.words.counts,
                "n_removed": np.diff(
                    np.searchsorted(removed_positions, self.words.offsets)
                ),
                "repeats": self._repeats(starts, doc_indices, source_ids),
            }
        )

    def _extend(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, distinct hashes and inverse indices of windows containing a hit."""
        hits = self.starts[flags[self.anchor_of] == _HIT]
        min_starts = np.maximum(hits - (self.width - self.block), 0)
        starts = self.words.window_starts(self.width)
        starts = starts[span_mask(min_starts, hits + 1, len(self.hashes))[starts]]
        hashes = window_hashes(self.hashes, starts, self.width)
        return starts, *np.unique(hashes, return_inverse=True)

    def _repeats(
        self, starts: np.ndarray, doc_indices: np.ndarray, source_ids: np.ndarray
    ) -> pa.Array:
        first_indices = run_starts(
            starts - np.arange(len(starts)), doc_indices, source_ids
        )
        fields = {
            "start": starts[first_indices]
            - self.words.offsets[doc_indices[first_indices]],
            "length": np.diff(first_indices, append=len(starts)) + self.width - 1,
            "source_id": source_ids[first_indices],
        }
        repeats = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return list_array(
            repeats, np.searchsorted(starts[first_indices], self.words.offsets)
        )

    def _without(self, removed_positions: np.ndarray) -> pa.Array:
        text_bytes, text_offsets = raw_bytes(self.rows["text"])
        word_byte_offsets = np.append(self.words.first_bytes, len(text_bytes))
        starts = word_byte_offsets[removed_positions]
        ends = np.minimum(
            word_byte_offsets[removed_positions + 1],
            text_offsets[self.words.text_of(removed_positions) + 1],
        )
        cumulative_removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(removed_positions, self.words.offsets)
        ]
        remaining_bytes = text_bytes[~span_mask(starts, ends, len(text_bytes))]
        return (
            binary_array(remaining_bytes, text_offsets - cumulative_removed_bytes)
            .cast(pa.binary())
            .view(pa.string())
        )
