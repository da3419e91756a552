"""Principal component analysis (PCA) of standardised features, for plotting funds in two dimensions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fundmill.functions.numeric import TOLERANCE


def compute_principal_axes(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading principal axes of centred columns, one unit vector per row, and their explained variance ratios.

    Spark aggregates the scatter matrix; only that small matrix is decomposed on the driver. Each axis
    is oriented so that its largest absolute loading (the first, on a tie) is positive.
    """
    upper_indices = np.triu_indices(len(columns))
    product_sums = [
        f"coalesce(sum(`{columns[i]}` * `{columns[j]}`), 0D)"
        for i, j in zip(*upper_indices, strict=True)
    ]
    scatter = np.zeros((len(columns), len(columns)))
    scatter[upper_indices] = df.selectExpr(*product_sums).collect()[0]
    if not scatter.any():
        return np.zeros((num_components, len(columns))), np.zeros(num_components)

    eigenvalues, eigenvectors = np.linalg.eigh(scatter, UPLO="U")
    axes = eigenvectors.T[::-1][:num_components]
    max_loading_indices = (
        np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) - TOLERANCE
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(len(axes)), max_loading_indices])
    return axes * signs[:, None], np.clip(
        eigenvalues[::-1][:num_components] / np.trace(scatter), 0, 1
    )


def pca_projection(
    df: DataFrame, columns: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add ``pc<i>``, each row's projection onto a principal axis, and ``pc<i>_variance_ratio``."""
    axes, variance_ratios = compute_principal_axes(df, columns, num_components)
    projection_exprs = [
        " + ".join(
            f"`{column}` * {loading!r}D"
            for column, loading in zip(columns, axis, strict=True)
        )
        for axis in axes.tolist()
    ]
    return df.selectExpr(
        "*",
        *(
            f"{expr} AS pc{component}"
            for component, expr in enumerate(projection_exprs, start=1)
        ),
        *(
            f"{ratio!r}D AS pc{component}_variance_ratio"
            for component, ratio in enumerate(variance_ratios.tolist(), start=1)
        ),
    )
