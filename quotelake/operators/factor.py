"""Block eigensolver for the leading singular vector of the hours-by-keys return matrix.

The solver uses vectors indexed by hour, so their size is independent of the number of coins. Each
iteration is one pass over the keys and does not shuffle their returns. The method is block Lanczos
with thick restarts, which needs far fewer passes than power iteration when the top two eigenvalues
are close.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import kernels
from quotelake.runtime import materialize_with_metrics, empty_dataframe

LOADINGS_SCHEMA = schemas.columns(
    symbol_key=schemas.LONG,
    return_count=schemas.LONG,
    loading=schemas.DOUBLE,
    explained_share=schemas.DOUBLE,
)

_BLOCK_WIDTH = 8
# Convergence threshold on the relative residual. The eigenvalue error is roughly its square.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def compute_leading_factor(packed_returns: DataFrame) -> DataFrame:
    """Compute each key's loading on the leading factor and the share of squared returns explained.

    The loadings form a unit vector with a non-negative sum. The result is empty if there are no
    non-zero returns.
    """
    sum_of_squares = F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x * x)
    series, metrics = materialize_with_metrics(
        packed_returns, energy=F.sum(sum_of_squares)
    )
    if not metrics["energy"]:
        return empty_dataframe(packed_returns.sparkSession, LOADINGS_SCHEMA)

    exploded_returns = series.select(F.inline(F.arrays_zip("hours", "returns")))
    market_df = exploded_returns.groupBy("hours").agg(F.sum("returns").alias("market"))
    market_table = market_df.toArrow().sort_by("hours")
    hours = market_table["hours"].to_numpy()
    factor, gram_product = _leading_eigenvector(
        lambda vectors: _multiply_gram_matrix(series, hours, vectors),
        market_table["market"].to_numpy(),
    )

    exposures = _compute_exposures(series, hours, factor)
    exposures, exposure_metrics = materialize_with_metrics(
        exposures, total=F.sum("exposure")
    )
    signed_norm = math.copysign(
        math.sqrt(factor @ gram_product), exposure_metrics["total"]
    )
    explained_share = float(
        gram_product @ gram_product / signed_norm**2 / metrics["energy"]
    )
    return exposures.select(
        "symbol_key",
        "return_count",
        (F.col("exposure") / signed_norm).alias("loading"),
        F.lit(explained_share).alias("explained_share"),
    )


def _leading_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], initial_guess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading unit eigenvector `v` of a symmetric matrix `A`, along with `A @ v`."""
    random_vectors = np.random.default_rng(0).standard_normal(
        (len(initial_guess), _BLOCK_WIDTH - 1)
    )
    directions = np.column_stack([initial_guess, random_vectors])
    basis = products = np.empty((len(initial_guess), 0))
    for _ in range(_MAX_ITERATIONS):
        new_basis = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, multiply(new_basis)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigenvalues)[: 4 * _BLOCK_WIDTH]
        eigenvalues = eigenvalues[top_idx]
        basis = basis @ rotation[:, top_idx]
        products = products @ rotation[:, top_idx]
        directions = (products - basis * eigenvalues)[:, :_BLOCK_WIDTH]
        if np.linalg.norm(directions[:, 0]) <= _TOLERANCE * eigenvalues[0]:
            return basis[:, 0], products[:, 0]
    raise RuntimeError(f"The leading factor was not found in {_MAX_ITERATIONS} passes.")


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the hours-by-hours Gram matrix by `vectors` without materializing the matrix."""
    vector_cols = [f"v{index}" for index in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for chunk in kernels.iter_series_chunks(batches):
            product += kernels.partial_gram_product(chunk, hours, vectors)
        yield pa.record_batch([hours, *product.T], ["hour_no", *vector_cols])

    schema = schemas.columns(
        hour_no=schemas.INT, **dict.fromkeys(vector_cols, schemas.DOUBLE)
    )
    product_df = (
        series.mapInArrow(multiply_partition, schema)
        .groupBy("hour_no")
        .sum(*vector_cols)
    )
    return np.column_stack(product_df.toArrow().sort_by("hour_no").columns[1:])


def _compute_exposures(
    series: DataFrame, hours: np.ndarray, factor: np.ndarray
) -> DataFrame:
    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in kernels.iter_series_chunks(batches):
            arrays = [
                chunk.keys,
                np.diff(chunk.starts),
                kernels.project(chunk, hours, factor),
            ]
            yield pa.record_batch(arrays, ["symbol_key", "return_count", "exposure"])

    return series.mapInArrow(
        project_partition, "symbol_key long, return_count long, exposure double"
    )
