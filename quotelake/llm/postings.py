"""Build positional inverted index segments and run phrase queries against them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    slice_by_weight,
    rebatch_by_text_size,
)
from quotelake.llm.words import ALPHANUMERIC, split_words

# A segment stores its documents' keys and word counts, its space-delimited terms, and the
# posting list lengths and posting lists, both packed as 32-bit integers.
SEGMENT_SCHEMA = (
    "keys array<struct<doc_id: long, text_hash: long>>, lengths array<long>, "
    "terms binary, frequencies binary, positions binary"
)

_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32


@dataclass(frozen=True)
class Phrases:
    """Word n-grams of benchmark items, stored as rows of indices into `vocabulary`.

    An item with fewer than n words has a single row, padded with -1.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    item_of: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> Phrases:
        """Extract n-grams of `ngram_size` words from a table of `item_id` and `text`."""
        words = split_words(items["text"], ALPHANUMERIC)
        lengths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = lengths_to_run_ids(ngram_counts)
        term_offsets = np.arange(ngram_size)
        terms = words.ids.take(
            concat_ranges(words.offsets[:-1], ngram_counts)[:, None] + term_offsets,
            mode="clip",
        )
        terms[term_offsets >= lengths[item_indices, None]] = -1
        return cls(
            words.vocabulary, items["item_id"].combine_chunks(), item_indices, terms
        )


def build_segments(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Build one segment per `limit` bytes of `text`, with segment-relative word positions."""
    for batch in rebatch_by_text_size(batches, limit=limit):
        words = split_words(batch["text"], ALPHANUMERIC)
        list_offsets = np.array([0, len(batch)])
        postings = np.sort(
            words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
        )
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "keys": list_array(batch["key"], list_offsets),
                "lengths": list_array(words.counts, list_offsets),
                "terms": [b" ".join(vocabulary)],
                "frequencies": [np.bincount(words.ids).astype("<u4").tobytes()],
                "positions": [postings.astype("<u4").tobytes()],
            }
        )


def search_segments(
    batches: Iterable[pa.RecordBatch], phrases: Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's phrase matches, merging an item's overlapping matches into spans."""
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment(batch[row : row + 1])
            for phrase_ids, starts, ends in segment.search(phrases, slop):
                yield segment.spans(phrases, phrase_ids, starts, ends)


class _Segment:
    """A deserialized segment, with all postings in one array sorted by term and position."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["segment"][0].as_py()
        self.keys = row["keys"].flatten()
        self.doc_offsets = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        self.vocabulary = (
            pc.split_pattern(row["terms"], b" ").flatten().cast(pa.large_binary())
        )
        frequencies, positions = (
            np.frombuffer(row[name][0].as_buffer(), "<u4").astype(np.int64)
            for name in ("frequencies", "positions")
        )
        self.frequencies = frequencies
        self.positions = positions
        self.list_starts = lengths_to_offsets(frequencies)
        sentinel = np.iinfo(np.int64).max >> 1
        self.postings = np.append(
            lengths_to_run_ids(frequencies) << _POSITION_BITS | positions, sentinel
        )

    def search(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase id, start and end of each match, checking candidates in bounded batches."""
        local_term_ids = (
            pc.index_in(phrases.vocabulary, self.vocabulary).fill_null(-2).to_numpy()
        )
        terms = np.append(local_term_ids, -1)[phrases.terms]
        candidate_ids = np.flatnonzero((terms != -2).all(axis=1))
        terms = terms[candidate_ids]
        term_frequencies = np.append(self.frequencies, np.iinfo(np.int64).max)[terms]
        frequency_order = np.argsort(term_frequencies, axis=1)
        for batch_slice in slice_by_weight(
            term_frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, starts = self._intersect(
                terms[batch_slice], frequency_order[batch_slice], slop
            )
            phrase_ids, starts, ends = self._align(
                terms[batch_slice], phrase_ids, starts, slop
            )
            if len(phrase_ids):
                yield candidate_ids[batch_slice][phrase_ids], starts, ends

    def spans(
        self,
        phrases: Phrases,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        """Merge matches into one row per span, with document-relative positions."""
        is_exact = ends - starts == (phrases.terms >= 0).sum(axis=1)[phrase_ids]
        group_keys = (phrases.item_of[phrase_ids] * 2 + is_exact) << _POSITION_BITS
        order = np.argsort(group_keys | starts)
        group_keys = group_keys[order]
        starts = starts[order]
        phrase_ids = phrase_ids[order]
        running_max_end = np.maximum.accumulate(group_keys | ends[order])
        first_indices = np.flatnonzero(
            np.append(True, (group_keys | starts)[1:] >= running_max_end[:-1])
        )
        starts = starts[first_indices]
        ends = np.maximum.reduceat(running_max_end - group_keys, first_indices)
        doc_indices = self._document_at(starts)
        return pa.record_batch(
            {
                "segment": np.full(len(first_indices), self.number),
                "ordinal": doc_indices.astype(np.int32),
                "key": self.keys.take(doc_indices),
                "item_id": phrases.item_ids.take(
                    phrases.item_of[phrase_ids[first_indices]]
                ),
                "start": starts - self.doc_offsets[doc_indices],
                "end": ends - self.doc_offsets[doc_indices],
                "is_exact": is_exact[order][first_indices],
            }
        )

    def _intersect(
        self, terms: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> tuple:
        """Find candidate phrase starts by intersecting posting lists shifted by term offset.

        The rarest term's posting list generates the candidates, and the remaining lists filter them.
        """
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        lengths = self.frequencies[rarest_terms]
        phrase_ids = lengths_to_run_ids(lengths)
        starts = (
            self.positions[concat_ranges(self.list_starts[rarest_terms], lengths)]
            - frequency_order[phrase_ids, 0]
        )
        for offsets in frequency_order.T[1:]:
            term_ids = terms[phrase_ids, offsets[phrase_ids]]
            expected = starts + offsets[phrase_ids]
            is_candidate = (term_ids < 0) | (
                self._next(term_ids, expected - slop) <= expected + slop
            )
            phrase_ids = phrase_ids[is_candidate]
            starts = starts[is_candidate]
        return phrase_ids, starts

    def _align(
        self, terms: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple:
        """Keep candidates whose terms occur in order in one document, with at most `slop` extra words."""
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        is_valid_start = self._next(terms[phrase_ids, 0], starts) == starts
        packed_keys = np.sort(
            phrase_ids[is_valid_start] << _POSITION_BITS | starts[is_valid_start]
        )
        phrase_ids, starts = np.divmod(
            packed_keys[run_starts(packed_keys)], 1 << _POSITION_BITS
        )
        ends, max_ends = starts + 1, starts + 1 + slop
        for column in terms.T[1:]:
            term_ids = column[phrase_ids]
            max_ends = max_ends + (term_ids >= 0)
            ends = np.where(term_ids >= 0, self._next(term_ids, ends) + 1, ends)
            phrase_ids, starts, ends, max_ends = (
                values[ends <= max_ends]
                for values in (phrase_ids, starts, ends, max_ends)
            )
        in_same_doc = self._document_at(starts) == self._document_at(ends - 1)
        return phrase_ids[in_same_doc], starts[in_same_doc], ends[in_same_doc]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        term_prefix = terms << _POSITION_BITS
        return (
            self.postings[
                np.searchsorted(self.postings, term_prefix + np.maximum(positions, 0))
            ]
            - term_prefix
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, "right") - 1
