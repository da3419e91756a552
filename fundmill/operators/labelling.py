"""Rule-based labels from a fund's declared risk level and return quantile. No clustering is involved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.labels import (
    DISPLAY_RISK_NAMES,
    SHORT_RISK_NAMES,
    lookup_label,
    sebi_risk_label,
)
from fundmill.functions.numeric import TOLERANCE
from fundmill.operators.quantiles import quantiles

# Composite return quantiles used as the lower bounds of the moderate and high tiers.
TIER_QUANTILES = (0.33, 0.66)
HIGH_RETURN = "High Return"

LABEL_COLUMNS = (
    "sebi_risk_label",
    "return_tier",
    "accurate_risk_label",
    "risk_label_clean",
    "display_risk_label",
)


def return_tier(
    funds: DataFrame, probabilities: Sequence[float] = TIER_QUANTILES
) -> Column:
    """Bucket the composite return into a low, moderate or high tier, using exact quantiles computed on ``funds``."""
    moderate_threshold, high_threshold = quantiles(
        funds, ["composite_return"], probabilities
    )["composite_return"]
    return_with_tolerance = F.col("composite_return") + TOLERANCE
    return (
        F.when(return_with_tolerance >= F.lit(high_threshold), HIGH_RETURN)
        .when(return_with_tolerance >= F.lit(moderate_threshold), "Moderate Return")
        .when(return_with_tolerance.isNotNull(), "Low Return")
    )


def add_risk_return_labels(
    funds: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add the :data:`LABEL_COLUMNS`. A label is null if the risk level or return tier it uses is unknown.

    If ``funds`` is a subset, pass the full dataset as ``among`` so that tier thresholds are computed on all funds.
    """
    risk_level = F.col("risk_level").try_cast("double")
    tier = F.col("return_tier")
    labelled_df = funds.withColumns(
        {
            "sebi_risk_label": sebi_risk_label(risk_level),
            "return_tier": return_tier(funds if among is None else among),
        }
    )
    return labelled_df.withColumns(
        {
            "accurate_risk_label": F.concat(tier, F.lit(" / "), "sebi_risk_label"),
            "risk_label_clean": F.concat(
                tier, F.lit(" / "), lookup_label(risk_level, SHORT_RISK_NAMES)
            ),
            "display_risk_label": F.concat(
                lookup_label(risk_level, DISPLAY_RISK_NAMES), F.lit(" — "), tier
            ),
        }
    )
