"""Shingling, MinHash signatures and Bayesian pruning over Arrow batches of texts or tiles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    binary_array,
    chain_hash,
    distinct,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    slice_by_weight,
    rebatch_by_text_size,
    rebatch_by_group,
)
from quotelake.llm.chunks import PartialAggregate
from quotelake.llm.words import LOWER_CASE, split_words, window_hashes

# A tile is a pair of blocks within one bucket. A block paired with itself has side BOTH.
TILE_KEYS = ["band", "bucket", "tile"]
LEFT, RIGHT, BOTH = range(3)

_PAIR_BATCH_SIZE = 1 << 18
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is
    at least `threshold`. A pair becomes a candidate if all `band_values` MinHash values match in
    any of the `bands`, and is pruned once the probability of a link falls below `tolerance`. With
    the defaults, the false negative rate is about 1 in 100,000 at the threshold and far lower above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.band_values <= 8):
            raise ValueError(
                "threshold must be in (0, 1], and band_values from 1 to 8."
            )
        if (1 - self.threshold**self.band_values) ** self.bands > 1e-4:
            raise ValueError(
                "Links would be lost. Take more bands or fewer band_values."
            )

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of `n_compared` MinHash values needed to avoid pruning.

        Under a uniform prior, the posterior after m matches is Beta(m + 1, n_compared - m + 1). Its
        mass above the threshold equals the Binomial(n_compared + 1, threshold) CDF at m.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Texts under `width` words yield one shingle."""
    words = split_words(texts, LOWER_CASE)
    padded_lengths = np.maximum(words.counts, width)
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_lengths - words.counts), 0
    )
    counts = padded_lengths - width + 1
    return window_hashes(
        hashes, concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts), width
    ), lengths_to_offsets(counts)


def sign(
    batches: Iterable[pa.RecordBatch], matching: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its shingle count (`size`) and MinHash `signature`.

    Signatures store one byte per MinHash value (b-bit MinHash). Byte collisions can only delay
    pruning, so they cause no false negatives.
    """
    n_hashes = matching.bands * matching.band_values
    seeds = np.arange(1, n_hashes + 1, dtype=np.uint64)
    multipliers = chain_hash(chain_hash(seeds, seeds), seeds).astype(np.uint32) | 1
    for batch in rebatch_by_text_size(batches):
        hashes, offsets = hash_shingles(batch["text"], matching.shingle_words)
        hashes = hashes.astype(np.uint32)
        signatures = np.empty((len(batch), n_hashes), np.uint8)
        for column, multiplier in enumerate(multipliers):
            signatures[:, column] = np.minimum.reduceat(
                hashes * multiplier, offsets[:-1]
            )
        packed = binary_array(signatures, np.arange(len(batch) + 1) * n_hashes).cast(
            pa.binary()
        )
        output_batch = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        yield output_batch.append_column("signature", packed)


class ShingleOverlap:
    """Upper-bounds the similarity of each text in a chunk by its fraction of shared shingles."""

    def __init__(self, chunk: pa.Table, matching: MinHashConfig):
        hashes, offsets = hash_shingles(chunk["text"], matching.shingle_words)
        self._nodes = chunk.select(["node"])
        self._threshold = matching.threshold
        self._shingles, shingle_ids = distinct(hashes)
        text_shingle_keys = np.sort(
            lengths_to_run_ids(np.diff(offsets)) * len(self._shingles) + shingle_ids
        )
        self._texts, self._held = np.divmod(
            text_shingle_keys[run_starts(text_shingle_keys)], len(self._shingles)
        )

    def holders(self) -> PartialAggregate:
        """Return shingle document frequencies. Truncated-key collisions only retain extra texts."""
        return PartialAggregate(
            self._shingles, self._shingles.astype(np.uint32), np.bincount(self._held)
        )

    def hopeful(self, doc_freqs: np.ndarray) -> pa.Table:
        """Return the nodes with enough shared shingles to reach the threshold."""
        shared_counts = np.bincount(self._texts, doc_freqs[self._held] > 1)
        return self._nodes.filter(
            shared_counts / np.bincount(self._texts) >= self._threshold
        )


def prune(
    batches: Iterable[pa.RecordBatch], matching: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield members of unpruned pairs with their `partners`. Input must be sorted by tile, `side`."""
    for batch, tile_offsets in rebatch_by_group(batches, TILE_KEYS):
        row_indices = np.arange(len(batch))
        tile_ids = lengths_to_run_ids(np.diff(tile_offsets))
        side = batch["side"].to_numpy()
        right_starts = tile_offsets[1:] - np.add.reduceat(
            side == RIGHT, tile_offsets[:-1], dtype=np.int64
        )
        partner_starts = np.where(side == BOTH, row_indices + 1, right_starts[tile_ids])
        partner_counts = np.where(
            side == RIGHT, 0, tile_offsets[1:][tile_ids] - partner_starts
        )
        bands = _pack_bands(batch["signature"], matching)
        row_bands = batch["band"].to_numpy()
        candidate_pairs = []
        for row_slice in slice_by_weight(partner_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[row_slice], partner_counts[row_slice])
            right = concat_ranges(partner_starts[row_slice], partner_counts[row_slice])
            candidate_pairs.append(_compare(bands, row_bands, left, right, matching))
        left, right = np.concatenate(candidate_pairs, axis=1)
        is_candidate = np.zeros(len(batch), bool)
        is_candidate[left] = is_candidate[right] = True
        offsets = lengths_to_offsets(
            np.bincount(left, minlength=len(batch))[is_candidate]
        )
        partners = list_array(batch["node"].take(right), offsets)
        yield batch.select([*TILE_KEYS, "node"]).filter(is_candidate).append_column(
            "partners", partners
        )


def verify(
    batches: Iterable[pa.RecordBatch], matching: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity and yield those with at least one link.

    Input must include `text` and be sorted by tile and node. Each output row has its `partners`,
    their exact `similarities`, the number of documents `linked` to it in either direction, and an
    `anchor`: the first member of its connected component within the tile.
    """
    for batch, tile_offsets in rebatch_by_group(
        rebatch_by_text_size(batches), TILE_KEYS
    ):
        hashes, offsets = hash_shingles(batch["text"], matching.shingle_words)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        anchors = np.arange(len(batch))
        verified_pairs = []
        for start, end in zip(tile_offsets[:-1], tile_offsets[1:]):
            partners = batch["partners"][start:end]
            left = lengths_to_run_ids(partners.value_lengths().to_numpy())
            right = np.searchsorted(nodes[start:end], partners.flatten().to_numpy())
            shingle_counts = np.diff(offsets[start : end + 1])
            scores = _jaccard(
                hashes[offsets[start] : offsets[end]], shingle_counts, left, right
            )
            left, right, scores = (
                column[scores >= matching.threshold] for column in (left, right, scores)
            )
            anchors[start:end] = start + _connected_components(left, right, end - start)
            verified_pairs.append((start + left, start + right, scores))
        left, right, scores = map(np.concatenate, zip(*verified_pairs))
        link_counts = np.bincount(left, copies[right], len(batch))
        link_counts = link_counts + np.bincount(right, copies[left], len(batch))
        pair_offsets = lengths_to_offsets(np.bincount(left, minlength=len(batch)))
        members = batch.select(["doc_id", "node"]).to_struct_array()
        columns = {
            "member": members,
            "anchor": members.take(anchors),
            "linked": link_counts.astype(np.int64),
            "partners": list_array(batch["doc_id"].take(right), pair_offsets),
            "similarities": list_array(scores, pair_offsets),
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _pack_bands(signatures: pa.Array, matching: MinHashConfig) -> np.ndarray:
    """Pack each band's signature bytes into a uint64, returning a (bands, rows) array."""
    shape = (len(signatures), matching.bands, matching.band_values)
    values = np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
    )
    padded = np.pad(
        values.reshape(shape), [(0, 0), (0, 0), (0, 8 - matching.band_values)]
    )
    return np.ascontiguousarray(padded.view(np.uint64)[:, :, 0].T)


def _compare(
    bands: np.ndarray,
    row_bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    matching: MinHashConfig,
) -> np.ndarray:
    """Compare signatures band by band and return the pairs that pass Bayesian pruning.

    To avoid duplicates, a pair is emitted only by the tile of its first matching band.
    """
    matches, pair_bands = np.zeros(len(left), np.int16), row_bands[left]
    for band, packed_values in enumerate(bands):
        difference = packed_values[left] ^ packed_values[right]
        differing_bytes = np.bitwise_count(
            (difference.view(np.uint8) != 0).view(np.uint64)
        )
        matches += matching.band_values - differing_bytes
        keep_mask = matches >= matching.fewest_matches(
            (band + 1) * matching.band_values
        )
        keep_mask &= (difference != 0) | (band >= pair_bands)
        if not keep_mask.all():
            left, right, matches, pair_bands = (
                column[keep_mask] for column in (left, right, matches, pair_bands)
            )
    return np.stack([left, right]).astype(np.int32)


def _jaccard(
    hashes: np.ndarray, shingle_counts: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Compute exact Jaccard similarities for a tile's pairs using incidence matrix products."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    members = lengths_to_run_ids(shingle_counts)[order]
    unique_indices = run_starts(hashes, members)
    hashes = hashes[unique_indices]
    members = members[unique_indices]
    set_sizes = np.bincount(members)
    doc_freqs = np.diff(run_starts(hashes), append=len(hashes))
    members = members[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    intersection_sizes = np.zeros(len(left))
    for col_slice in slice_by_weight(
        np.full(len(doc_freqs), len(shingle_counts)), _MATRIX_CELLS
    ):
        matrix = np.zeros(
            (len(shingle_counts), col_slice.stop - col_slice.start), np.float32
        )
        matrix[
            members[offsets[col_slice.start] : offsets[col_slice.stop]],
            lengths_to_run_ids(doc_freqs[col_slice]),
        ] = 1
        intersection_sizes += (matrix @ matrix.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _connected_components(
    left: np.ndarray, right: np.ndarray, n_members: int
) -> np.ndarray:
    """Label each tile member with the smallest index in its connected component."""
    roots = np.arange(n_members)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
