"""Feature scaling: winsorization, min-max scaling and z-score standardisation."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.numeric import TOLERANCE, clip, min_max_scale
from fundmill.operators.quantiles import quantiles

Bounds = dict[str, Sequence[float]]

# Features are clipped at these quantiles so that a few outliers do not dominate the scale.
WINSOR_QUANTILES = (0.01, 0.99)
MIN_MAX_QUANTILES = (0.0, 1.0)


def fit_bounds(
    df: DataFrame,
    columns: Sequence[str],
    quantile_range: Sequence[float] = WINSOR_QUANTILES,
    rank_error: float = 0.0,
) -> Bounds:
    """Compute the lower and upper quantile of each column. A column with no values is treated as constant 0."""
    column_quantiles = quantiles(df, columns, quantile_range, rank_error)
    return {
        name: (0.0, 0.0) if low is None else (low, high)
        for name, (low, high) in column_quantiles.items()
    }


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    quantile_range: Sequence[float] = WINSOR_QUANTILES,
) -> DataFrame:
    """Clip each column to its exact lower and upper quantiles."""
    return df.withColumns(
        {
            name: clip(F.col(name), *limits)
            for name, limits in fit_bounds(df, columns, quantile_range).items()
        }
    )


def minmax_scale(
    df: DataFrame,
    columns: Sequence[str],
    invert: Collection[str] = (),
    quantile_range: Sequence[float] = MIN_MAX_QUANTILES,
) -> DataFrame:
    """Scale each column to [0, 1], reversed for those in ``invert``. Constant columns become 0, or 1 if inverted."""
    bounds = fit_bounds(df, columns, quantile_range)
    return df.withColumns(
        {
            name: min_max_scale(F.col(name), *limits, name in invert)
            for name, limits in bounds.items()
        }
    )


@dataclass(frozen=True)
class Standardiser:
    """Converts features to z-scores using clipping bounds, means and population standard deviations."""

    bounds: Bounds
    moments: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, bounds: Bounds) -> "Standardiser":
        """Compute the mean and standard deviation of each clipped, rescaled feature. Constant features are skipped."""
        non_constant_cols = [
            name for name, (low, high) in bounds.items() if high - low >= TOLERANCE
        ]
        if not non_constant_cols:
            return cls(bounds, {})
        scaled = df.selectExpr(
            *(
                f"{_max_abs_scale_sql(name, *bounds[name])} AS `{name}`"
                for name in non_constant_cols
            )
        )
        (moments,) = scaled.selectExpr(
            *(
                f"array(avg(`{name}`), stddev_pop(`{name}`))"
                for name in non_constant_cols
            )
        ).collect()
        return cls(bounds, dict(zip(non_constant_cols, moments, strict=True)))

    @property
    def columns(self) -> list[str]:
        """Names of the z-score columns, in feature vector order."""
        return [f"z_{name}" for name in self.bounds]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``z_<feature>`` for every feature. Null values and constant features get a z-score of 0."""
        return df.selectExpr(
            "*", *(f"{self._z_score(name)} AS `z_{name}`" for name in self.bounds)
        )

    def _z_score(self, name: str) -> str:
        if name not in self.moments:
            return "0D"
        mean, stddev = self.moments[name]
        z_score = f"({_max_abs_scale_sql(name, *self.bounds[name])} - {mean!r}D) * {1 / stddev!r}D"
        return f"coalesce({z_score}, 0D)"


def _max_abs_scale_sql(name: str, low: float, high: float) -> str:
    """Build SQL that clips a column and rescales it to [-1, 1], so that squaring it cannot overflow."""
    midpoint = low / 2 + high / 2
    half_range = high / 2 - low / 2
    clipped = f"least(greatest(`{name}`, {low!r}D), {high!r}D)"
    return (
        f"if(`{name}` IS NULL, NULL, ({clipped} - {midpoint!r}D) * {1 / half_range!r}D)"
    )
