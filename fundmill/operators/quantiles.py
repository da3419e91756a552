"""Compute exact quantiles without a global sort or collecting a column into a single task.

Spark's ``percentile`` keeps every distinct value in one buffer. This module instead builds a histogram
with a bounded number of buckets, which benefits from map-side aggregation, and refines only the
buckets that contain a target rank:

1. The first pass uses log-scale buckets. This usually resolves values with few decimal places.
2. An unresolved bucket is split into 65,536 equal-width buckets, or by value if it holds at most that
   many values, repeating as needed. A bucket spans fewer than 2**54 doubles, so four such passes
   always suffice.

Each pass collects one bucket per quantile. Quantiles are interpolated linearly at position
``p * (n - 1)``, and nulls, NaN and infinities are ignored. For an unknown number of groups, see
``group_quantiles``.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Quantiles = dict[str, list[float | None]]

IS_FINITE = "abs(x) < double('inf')"

# Maps values to at most 171,000 order-preserving buckets. Buckets are 0.05% wide for magnitudes from
# e**-14 to e**28, and span a factor of e outside that range.
LOG_BUCKET_SQL = "coalesce(bigint(sign(x)) * ceil(2000 * least(greatest(ln(abs(x)) + 14, 0), 42) + ln(abs(x)) + 746), 0)"

# Maps a value to its sub-bucket within a parent bucket of ``size`` values.
LINEAR_BUCKET_SQL = "if(size <= 65536, x, floor((x - low) / (high - low) * 65536))"


def aggregate_buckets(
    values: DataFrame, keys: Sequence[str], bucket_sql: str, weight: str = "1"
) -> DataFrame:
    """Aggregate the ``x`` values into histogram buckets per key.

    Each bucket has its min and max (``low``, ``high``), their 0-based ranks (``first``, ``last``), the
    next bucket's min (``following``), and the number of values for the key (``total``).
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY cell"
    cumulative_size = f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        values.groupBy(*keys, F.expr(f"{bucket_sql} AS cell"))
        .agg(
            F.expr(f"sum({weight}) AS size"),
            F.expr("min(x) AS low"),
            F.expr("max(x) AS high"),
        )
        .selectExpr(
            "*",
            f"{cumulative_size} - size AS first",
            f"{cumulative_size} - 1 AS last",
            f"lead(low) OVER ({window_spec}) AS following",
            f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
        )
    )


@dataclass
class _QuantileSearch:
    """Search state for one quantile, interpolated by ``fraction`` between the values at ``rank`` and ``rank + 1``.

    ``rank`` is 0-based within the series' ``size`` values between ``low`` and ``high``. ``slack`` is the
    rank error tolerance: the search may stop at a bucket with at most that many values.
    """

    series: int
    rank: int
    fraction: float
    slack: float
    low: float = float("-inf")
    high: float = float("inf")
    size: int = 0
    value: float | None = None

    def narrow(self, cells: Sequence[Row]) -> None:
        """Narrow the search to the bucket containing the rank, and set ``value`` if its bounds determine it."""
        bucket = next(
            bucket for bucket in cells if bucket.first <= self.rank <= bucket.last
        )
        value_by_rank = {
            bucket.first: bucket.low,
            bucket.last: bucket.high,
            bucket.last + 1: bucket.following,
        }
        constant_value = bucket.low if bucket.low == bucket.high else None
        lower = value_by_rank.get(self.rank, constant_value)
        upper = (
            value_by_rank.get(self.rank + 1, constant_value) if self.fraction else lower
        )
        if lower is not None and upper is not None:
            self.value = (
                lower
                if lower == upper
                else lower * (1 - self.fraction) + upper * self.fraction
            )
        elif bucket.size <= self.slack:
            self.value = bucket.low
        self.rank, self.low, self.high, self.size = (
            self.rank - bucket.first,
            bucket.low,
            bucket.high,
            bucket.size,
        )


def series_quantiles(
    read_series: Callable[[Collection[int]], DataFrame],
    num_series: int,
    probabilities: Sequence[float],
    weight: str = "1",
    rank_error: float = 0.0,
) -> list[list[float | None]]:
    """Compute quantiles for ``num_series`` series, indexed from 0.

    ``read_series`` returns ``(series, x)`` rows, each counted ``weight`` times. It receives the series
    IDs needed by the current pass so that it can prune the other columns.
    """
    histogram = aggregate_buckets(
        read_series(range(num_series)).filter(IS_FINITE),
        ["series"],
        LOG_BUCKET_SQL,
        weight,
    )
    rank_exprs = [f"floor({float(p)!r}D * (total - 1))" for p in probabilities]
    searches: list[list[_QuantileSearch]] = [[] for _ in range(num_series)]
    for series, buckets in _find_buckets_at_ranks(
        rank_exprs, histogram, "series"
    ).items():
        for p in probabilities:
            position = p * (buckets[0].total - 1)
            search = _QuantileSearch(
                series, int(position), position % 1, slack=rank_error * buckets[0].total
            )
            search.narrow(buckets)
            searches[series].append(search)

    while unresolved := [
        search for group in searches for search in group if search.value is None
    ]:
        values = _filter_to_search_ranges(
            read_series({search.series for search in unresolved}),
            num_series,
            unresolved,
        )
        rank_expr = (
            f"array({', '.join(f'{search.rank}L' for search in unresolved)})[search]"
        )
        sub_buckets = _find_buckets_at_ranks(
            [rank_expr],
            aggregate_buckets(values, ["search"], LINEAR_BUCKET_SQL, weight),
            "search",
        )
        for search_id, search in enumerate(unresolved):
            search.narrow(sub_buckets[search_id])
    return [
        [search.value for search in group] or [None] * len(probabilities)
        for group in searches
    ]


def _filter_to_search_ranges(
    values: DataFrame, num_series: int, searches: Sequence[_QuantileSearch]
) -> DataFrame:
    """Return the values within each search's range, tagged with the search ID, bounds and size."""
    ranges = [[] for _ in range(num_series)]
    for search_id, search in enumerate(searches):
        ranges[search.series].append(
            f"({search_id}, {search.low!r}D, {search.high!r}D, {search.size}L)"
        )
    ranges_sql = ", ".join(f"array({', '.join(group)})" for group in ranges)
    with_ranges = values.selectExpr(
        "*", f"inline(array({ranges_sql})[series]) AS (search, low, high, size)"
    )
    return with_ranges.filter("x BETWEEN low AND high")


def _find_buckets_at_ranks(
    rank_exprs: Sequence[str], cells: DataFrame, key: str
) -> dict[int, list[Row]]:
    """Collect the buckets that contain any of the target ranks, grouped by key."""
    buckets_by_key = defaultdict(list)
    for bucket in cells.filter(
        " OR ".join(f"{rank} BETWEEN first AND last" for rank in rank_exprs)
    ).collect():
        buckets_by_key[bucket[key]].append(bucket)
    return buckets_by_key


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> Quantiles:
    """Compute quantiles for all ``columns`` in shared passes. A column with no values yields ``None`` for each.

    Results are exact unless ``rank_error``, a fraction of the value count, is set. With 0.001, a single
    pass is usually enough regardless of table size.
    """
    if not columns:
        return {}
    results = series_quantiles(
        lambda series_ids: df.selectExpr(_unpivot_sql(columns, series_ids)),
        len(columns),
        probabilities,
        rank_error=rank_error,
    )
    return dict(zip(columns, results, strict=True))


def quantiles_by(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_col: str,
    groups: Sequence[Hashable],
) -> dict[Hashable, Quantiles]:
    """Compute :func:`quantiles` per group for a small list of ``group_col`` values, in shared passes."""
    if not groups or not columns:
        return {group: {} for group in groups}
    num_columns = len(columns)
    series_offset = F.coalesce(
        *(
            F.when(F.col(group_col) == group, index * num_columns)
            for index, group in enumerate(groups)
        )
    )
    filtered = df.withColumn("_first", series_offset).filter("_first IS NOT NULL")

    def read_series(series_ids: Collection[int]) -> DataFrame:
        values = filtered.selectExpr(
            "_first",
            _unpivot_sql(columns, {series % num_columns for series in series_ids}),
        )
        return values.selectExpr("_first + series AS series", "x")

    results = iter(
        series_quantiles(read_series, len(groups) * num_columns, probabilities)
    )
    return {group: {name: next(results) for name in columns} for group in groups}


def _unpivot_sql(columns: Sequence[str], series_ids: Collection[int]) -> str:
    values = [
        f"double(`{name}`)" if series in series_ids else "NULL"
        for series, name in enumerate(columns)
    ]
    return f"posexplode(array({', '.join(values)})) AS (series, x)"
