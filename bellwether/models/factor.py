"""Estimate the dominant common factor in daily stock returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from bellwether.models.vectors import as_matrix, dot, build_return_vectors
from bellwether.operators.trading_days import build_trading_calendar
from bellwether.runtime import checkpoint_rows

BASIS_WIDTH = 512
MAX_PASSES = 100
TOLERANCE = 1e-7


def market_factor_loadings(
    observations: DataFrame, basis_width: int = BASIS_WIDTH
) -> DataFrame:
    """Return each stock's loading: its entry in the leading left singular vector of the stock-by-day return matrix A.

    The factor, one value per day, is the top eigenvector of A^T A and is computed by subspace iteration.
    A calendar of up to ``basis_width`` days needs one pass over the stocks; longer ones need a few. Only a
    days-by-``basis_width`` matrix is collected to the driver. Loadings are null if every return is zero.
    Raises ``ArithmeticError`` if the factor does not converge.
    """
    vectors = checkpoint_rows(
        build_return_vectors(observations, build_trading_calendar(observations))
    )
    size_row = vectors.selectExpr("size(vector)").first()
    weights = (
        _compute_loading_weights(vectors, size_row[0], basis_width)
        if size_row
        else None
    )
    if weights is None:
        return vectors.selectExpr(
            "stock_id", "return_count", "CAST(NULL AS DOUBLE) AS loading"
        )
    weights_sql = f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
    return vectors.select(
        "stock_id", "return_count", dot("vector", weights_sql).alias("loading")
    )


def _compute_loading_weights(
    vectors: DataFrame, num_days: int, basis_width: int
) -> np.ndarray | None:
    """Compute w such that Aw is the unit-norm leading left singular vector, signed to have a non-negative sum."""
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(num_days, min(num_days, basis_width)))
    ).Q
    for _ in range(MAX_PASSES):
        product, column_sums = _gram_product(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_eigenvalue = eigenvalues[-1]
        factor = basis @ eigenvectors[:, -1]
        if top_eigenvalue <= 0:
            return None
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - top_eigenvalue * factor)
            <= TOLERANCE * top_eigenvalue
        ):
            return (
                factor
                / np.sqrt(top_eigenvalue)
                * (-1 if column_sums @ factor < 0 else 1)
            )
        basis = np.linalg.qr(product).Q
    raise ArithmeticError(
        f"The factor has not converged after {MAX_PASSES} passes; use a wider basis."
    )


def _gram_product(
    vectors: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return A^T A times ``basis`` and the column sums of A. Per-partition results are shuffled and summed by day."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((len(basis), basis.shape[1] + 1))
        for batch in batches:
            returns = as_matrix(batch["vector"])
            partial_sums += returns.T @ np.column_stack(
                [returns @ basis, np.ones(len(returns))]
            )
        yield pa.record_batch(
            {"day": np.arange(len(partial_sums)), "share": list(partial_sums)}
        )

    rows = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, "day bigint, share array<double>")
        .groupBy("day")
        .agg(Summarizer.sum(array_to_vector("share")).alias("total"))
        .collect()
    )
    totals = np.array(
        [row.total.toArray() for row in sorted(rows, key=lambda row: row.day)]
    )
    return totals[:, :-1], totals[:, -1]
