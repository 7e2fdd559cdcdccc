"""NumPy kernels that run on executors, on one tile or batch of packed return series at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of hours densified at a time. Bounds memory per tile regardless of history length.
_HOURS_PER_CHUNK = 2048
_KEYS_PER_CHUNK = 128
# A series is near-constant if its variance is below this fraction of its mean square.
_NEAR_CONSTANT_THRESHOLD = 1e-3


class Series(NamedTuple):
    """A batch of return series in CSR layout. Series i spans starts[i] to starts[i + 1]."""

    keys: np.ndarray
    starts: np.ndarray
    hours: np.ndarray
    returns: np.ndarray

    @classmethod
    def unpack(cls, table: pa.Table) -> Series:
        """Build a batch from the symbol_key, hours and returns columns of an Arrow table."""
        hours = table["hours"].combine_chunks()
        returns = table["returns"].combine_chunks()
        starts = np.concatenate([[0], np.cumsum(hours.value_lengths().to_numpy())])
        keys = table["symbol_key"].to_numpy()
        return cls(
            keys, starts, hours.flatten().to_numpy(), returns.flatten().to_numpy()
        )

    def one(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hours and returns of the series at `index`."""
        entries = slice(self.starts[index], self.starts[index + 1])
        return self.hours[entries], self.returns[entries]

    def take(self, indices: np.ndarray) -> Series:
        """Select the series at `indices`."""
        lengths = np.diff(self.starts)[indices]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        entries = np.repeat(self.starts[indices] - starts[:-1], lengths) + np.arange(
            starts[-1]
        )
        return Series(
            self.keys[indices], starts, self.hours[entries], self.returns[entries]
        )

    def centred(self) -> Series:
        """Subtract each series' median to reduce rounding error. Correlations are unaffected."""
        lengths = np.diff(self.starts)
        sorted_returns = self.returns[
            np.lexsort((self.returns, np.repeat(self.starts[:-1], lengths)))
        ]
        medians = sorted_returns[self.starts[:-1] + lengths // 2]
        return self._replace(returns=self.returns - np.repeat(medians, lengths))

    def dense(self, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build two series-by-hours matrices: zero-filled returns and a 0/1 presence mask."""
        row_idx = np.repeat(np.arange(len(self.keys)), np.diff(self.starts))
        col_idx = np.minimum(np.searchsorted(hours, self.hours), len(hours) - 1)
        is_match = hours[col_idx] == self.hours
        values, mask = np.zeros((2, len(self.keys), len(hours)))
        values[row_idx[is_match], col_idx[is_match]] = self.returns[is_match]
        mask[row_idx[is_match], col_idx[is_match]] = 1.0
        return values, mask


def find_correlated_pairs_in_tile(
    tile: pa.Table, min_hours: int, threshold: float
) -> pa.Table:
    """Find correlated pairs between a tile's two blocks, or within its only block.

    All pairs are computed at once with matrix products. Sums of squares lose too much precision
    for near-constant series, so those pairs are recomputed after centring on their shared hours.
    """
    in_left = tile["in_left"].to_numpy()
    left = Series.unpack(tile.filter(in_left)).centred()
    right = left if in_left.all() else Series.unpack(tile.filter(~in_left)).centred()
    overlap, correlation, is_unstable = _correlate(left, right)
    is_candidate = (
        np.triu(overlap >= min_hours, 1) if right is left else overlap >= min_hours
    )
    is_unstable &= is_candidate
    for i in np.flatnonzero(is_unstable.any(axis=1)):
        right_idx = np.flatnonzero(is_unstable[i])
        for j in np.split(
            right_idx, range(_KEYS_PER_CHUNK, len(right_idx), _KEYS_PER_CHUNK)
        ):
            correlation[i, j] = _pearson(*left.one(i), right.take(j))
    i, j = np.nonzero(is_candidate & (correlation >= threshold))
    return pa.table(
        {
            "key_a": np.minimum(left.keys[i], right.keys[j]),
            "key_b": np.maximum(left.keys[i], right.keys[j]),
            "shared_hours": overlap[i, j].astype(np.int64),
            "correlation": np.clip(correlation[i, j], -1.0, 1.0),
        }
    )


def summarise_links(pairs: pa.Table) -> pa.Table:
    """Return each key's degree (`link_count`) and the smallest key connected to it (`reaches`).

    One row per key is enough to preserve the connected components, however dense the graph is.
    """
    endpoints = np.concatenate([pairs["key_a"].to_numpy(), pairs["key_b"].to_numpy()])
    keys, src, degrees = np.unique(endpoints, return_inverse=True, return_counts=True)
    dst = np.roll(src, len(pairs))
    labels = np.arange(len(keys))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return pa.table(
        {"symbol_key": keys, "reaches": keys[labels], "link_count": degrees}
    )


def iter_series_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Series]:
    """Yield a task's series in chunks small enough to densify over all hours."""
    for batch in batches:
        for start in range(0, len(batch), _KEYS_PER_CHUNK):
            yield Series.unpack(pa.table(batch.slice(start, _KEYS_PER_CHUNK)))


def project(series: Series, hours: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Multiply the series-by-hours matrix by `vectors`, which has one row per entry in `hours`."""
    return series.dense(hours)[0] @ vectors


def partial_gram_product(
    series: Series, hours: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply this chunk's contribution to the hours-by-hours Gram matrix by `vectors`."""
    matrix = series.dense(hours)[0]
    return matrix.T @ (matrix @ vectors)


def _correlate(
    left: Series, right: Series
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left-by-right matrices of shared hours, correlations and numerical instability flags."""
    count, x, y, xx, yy, xy = sums = np.zeros((6, len(left.keys), len(right.keys)))
    common_hours = np.intersect1d(left.hours, right.hours)
    for start in range(0, len(common_hours), _HOURS_PER_CHUNK):
        a, mask_a = left.dense(common_hours[start : start + _HOURS_PER_CHUNK])
        b, mask_b = right.dense(common_hours[start : start + _HOURS_PER_CHUNK])
        factors = [
            (mask_a, mask_b),
            (a, mask_b),
            (mask_a, b),
            (a * a, mask_b),
            (mask_a, b * b),
            (a, b),
        ]
        sums += [lhs @ rhs.T for lhs, rhs in factors]
    with np.errstate(divide="ignore", invalid="ignore"):
        ss_x = xx - x * x / count
        ss_y = yy - y * y / count
        correlation = (xy - x * y / count) / np.sqrt(ss_x * ss_y)
    is_unstable = (ss_x <= _NEAR_CONSTANT_THRESHOLD * xx) | (
        ss_y <= _NEAR_CONSTANT_THRESHOLD * yy
    )
    both_nonzero = (xx > 0) & (yy > 0)
    return (
        count,
        np.where(both_nonzero, correlation, np.nan),
        both_nonzero & is_unstable,
    )


def _pearson(hours: np.ndarray, returns: np.ndarray, others: Series) -> np.ndarray:
    """Correlate one series with each of `others` over shared hours; NaN if either is constant."""
    values, mask = others.dense(hours)
    row_idx = np.arange(len(values))
    first_shared_idx = mask.argmax(axis=1)

    def demean(matrix: np.ndarray) -> np.ndarray:
        shifted = (matrix - matrix[row_idx, first_shared_idx, None]) * mask
        return (shifted - (shifted.sum(axis=1) / mask.sum(axis=1))[:, None]) * mask

    x = demean(np.broadcast_to(returns, values.shape))
    y = demean(values)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
