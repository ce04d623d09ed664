"""Estimate the market factor as the first principal component of minute returns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.covariance import minute_returns
from tickloom.operators.panels import symbol_list
from tickloom.session import checkpoint_dataframe

RESIDUAL_TOLERANCE = 1e-11


def fit_market_factor(candles: DataFrame) -> DataFrame:
    """Return each symbol's factor ``loading`` and the factor's explained variance ratio.

    Returns are L2-normalised per symbol and not centred; missing returns are treated as 0.
    Symbols with no non-zero returns are excluded.
    """
    returns = checkpoint_dataframe(minute_returns(candles))
    change = F.col("change")
    symbol_norms = (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(change * change)).alias("length"),
        )
        .where(F.col("length") > 0)
    )
    symbols = checkpoint_dataframe(
        symbol_norms.join(symbol_list(symbol_norms), "symbol")
    )
    num_symbols = symbols.count()
    matrix = returns.join(symbols, "symbol").select(
        "list_no", "minute", (change / F.col("length")).alias("change")
    )
    eigenvalue, loadings = _leading_eigenpair(
        checkpoint_dataframe(matrix), symbols.select("list_no")
    )
    return symbols.join(loadings, "list_no").select(
        "symbol",
        "loading",
        F.lit(eigenvalue / max(num_symbols, 1)).alias("explained_share"),
        "return_count",
    )


def _leading_eigenpair(
    matrix: DataFrame, symbol_ids: DataFrame
) -> tuple[float, DataFrame]:
    """Compute the leading eigenpair of the Gram matrix with LOBPCG (Knyazev, 2001).

    Vectors are stored in a DataFrame to support any number of symbols. Each iteration picks the
    best vector in the span of the current estimate (``guess``), its ``residual`` and the previous
    search direction (``stride``). This takes one matrix-vector product and a 3x3 eigenproblem.
    """
    basis = ("guess", "residual", "stride")
    images = tuple(f"{name}_image" for name in basis)
    zero_columns = dict.fromkeys(
        ("guess", "guess_image", "stride", "stride_image"), F.lit(0.0)
    )
    vectors = symbol_ids.withColumns(
        zero_columns | {"residual": 1 + F.hash("list_no") / 2**32}
    )
    if symbol_ids.isEmpty():
        return 0.0, symbol_ids.withColumn("loading", F.lit(0.0))
    while True:
        vectors = checkpoint_dataframe(
            vectors.join(_gram_residual_product(matrix, vectors), "list_no")
        )
        sums = vectors.agg(
            *(F.sum(F.col(a) * F.col(b)) for a in basis for b in (*basis, *images)),
            F.sum("guess"),
        ).first()
        basis_gram, projected = np.hsplit(np.reshape(sums[:-1], (3, 6)), 2)
        if np.sqrt(basis_gram[1, 1]) <= RESIDUAL_TOLERANCE * projected[0, 0]:
            scale = (1 if sums[-1] >= 0 else -1) / float(np.sqrt(basis_gram[0, 0]))
            loadings = vectors.select(
                "list_no", (F.col("guess") * scale).alias("loading")
            )
            return float(projected[0, 0] / basis_gram[0, 0]), loadings

        eigenvalue, weights = _solve_rayleigh_ritz(basis_gram, projected)
        estimate = _linear_combination(basis, weights)
        image = _linear_combination(images, weights)
        vectors = vectors.select(
            "list_no",
            estimate.alias("guess"),
            image.alias("guess_image"),
            (image - eigenvalue * estimate).alias("residual"),
            _linear_combination(basis[1:], weights[1:]).alias("stride"),
            _linear_combination(images[1:], weights[1:]).alias("stride_image"),
        )


def _gram_residual_product(matrix: DataFrame, vectors: DataFrame) -> DataFrame:
    """Multiply the Gram matrix by the residual without materialising the Gram matrix."""
    change = F.col("change")
    projections = (
        matrix.join(vectors.select("list_no", "residual"), "list_no")
        .groupBy("minute")
        .agg(F.sum(change * F.col("residual")).alias("level"))
    )
    return (
        matrix.join(projections, "minute")
        .groupBy("list_no")
        .agg(F.sum(change * F.col("level")).alias("residual_image"))
    )


def _solve_rayleigh_ritz(
    basis_gram: np.ndarray, projected: np.ndarray
) -> tuple[float, list[float]]:
    """Return the leading Ritz pair. The basis may contain zero or linearly dependent vectors."""
    norms = np.sqrt(basis_gram.diagonal())
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    independent = gram_eigvals > 1e-8
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, independent]
        / np.sqrt(gram_eigvals[independent])
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    return float(eigvals[-1]), (orthonormal @ eigvecs[:, -1]).tolist()


def _linear_combination(columns: tuple[str, ...], weights: list[float]) -> Column:
    return sum(weight * F.col(name) for name, weight in zip(columns, weights))
