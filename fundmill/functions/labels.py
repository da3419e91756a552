"""Report labels for fund size, declared risk level and learned risk tiers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size bucket labels and their inclusive upper bounds on assets, in crore.
SIZE_BUCKETS = {
    "Small (<500 Cr)": 500.0,
    "Mid (500–5K Cr)": 5_000.0,
    "Large (5K–20K Cr)": 20_000.0,
    "Giant (>20K Cr)": math.inf,
}

# The six SEBI risk levels: full names, short names for narrow columns, and display names.
RISK_NAMES = {
    1: "Low Risk",
    2: "Low to Moderate Risk",
    3: "Moderate Risk",
    4: "Moderately High Risk",
    5: "High Risk",
    6: "Very High Risk",
}
SHORT_RISK_NAMES = {**RISK_NAMES, 2: "Low-Mod Risk", 4: "Mod-High Risk"}
DISPLAY_RISK_NAMES = {
    **RISK_NAMES,
    2: "🟢 Low Risk",
    4: "🟠 Moderately High Risk",
    6: "🔴 Very High Risk",
}

# Names of the learned risk tiers, from highest to lowest risk-adjusted return.
TIER_NAMES = (
    "⭐ High Return / Low Risk",
    "📈 High Return / Moderate Risk",
    "⚖️  Moderate Return / Moderate Risk",
    "🔻 Low Return / High Risk",
    "⚠️  Very High Risk",
)


def lookup_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label using a small mapping. Unknown codes return null."""
    if not labels:
        return F.lit(None).cast("string")
    return F.coalesce(*(F.when(code == key, label) for key, label in labels.items()))


def size_bucket(size: Column, buckets: Mapping[str, float] = SIZE_BUCKETS) -> Column:
    """Return the first bucket whose upper bound is at least ``size``, or null for sizes of 0 or less."""
    return F.when(
        size > 0,
        F.coalesce(
            *(
                F.when(size <= upper_bound, label)
                for label, upper_bound in buckets.items()
            )
        ),
    )


def sebi_risk_label(risk_level: Column) -> Column:
    """Return the SEBI label for an integer risk level from 1 to 6, otherwise null."""
    return lookup_label(risk_level.try_cast("double"), RISK_NAMES)
