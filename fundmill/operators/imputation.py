"""Missing value imputation: the mode for string columns and the exact median for numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fundmill.frames import (
    cached,
    columns_of_type,
    with_optimiser_barrier,
    run_concurrently,
    create_local_df,
)
from fundmill.functions.numeric import is_non_numeric, parse_number
from fundmill.operators.quantiles import quantiles, series_quantiles

UNKNOWN = "Unknown"

# Aggregates (text, count) rows to the mode, breaking ties by the smallest value.
MODE_SQL = (
    "min(struct(-count, text)) FILTER (WHERE text IS NOT NULL AND count > 0).text"
)

# Number of rows with nulls to sample before narrowing the scan to columns with no nulls so far.
_NULL_PROBE_ROWS = 2000


def _count_text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, including null, per column. ``series`` is the column index.

    This uses a shuffle because Spark's ``mode`` would hold every distinct value in one aggregation buffer.
    """
    return (
        df.select(F.posexplode(F.array(*columns)).alias("series", "text"))
        .groupBy("series", "text")
        .count()
    )


def _modes_from_counts(
    counts_df: DataFrame, columns: Sequence[str], default: str
) -> dict[str, str]:
    modes = dict(counts_df.groupBy("series").agg(F.expr(MODE_SQL)).collect())
    return {
        name: default if modes.get(index) is None else modes[index]
        for index, name in enumerate(columns)
    }


def compute_modes(
    df: DataFrame, columns: Sequence[str], default: str = UNKNOWN
) -> dict[str, str]:
    """Return the mode of each string column, or ``default`` if it has no non-null values."""
    return (
        _modes_from_counts(_count_text_values(df, columns), columns, default)
        if columns
        else {}
    )


def _compute_modes_and_medians(
    df: DataFrame, metric_columns: Sequence[str]
) -> tuple[dict[str, str], dict[str, float]]:
    """Compute modes and medians of string-typed metrics in one scan. Each distinct value is parsed only once."""
    if not metric_columns:
        return {}, {}
    with cached(_count_text_values(df, metric_columns)) as counts_df:
        modes = _modes_from_counts(counts_df, metric_columns, UNKNOWN)
        imputed_text = F.coalesce("text", F.lit(list(modes.values()))[F.col("series")])
        parsed_df = counts_df.withColumn(
            "x", with_optimiser_barrier(parse_number(imputed_text))
        )
        medians = series_quantiles(
            lambda _: parsed_df, len(metric_columns), [0.5], weight="count"
        )
    return modes, {
        name: median
        for name, (median,) in zip(metric_columns, medians, strict=True)
        if median is not None
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting columns with no values."""
    return {
        name: median
        for name, (median,) in quantiles(df, columns, [0.5]).items()
        if median is not None
    }


def fill(df: DataFrame, fill_values: dict) -> DataFrame:
    """Replace nulls using a ``{column: value}`` mapping, ignoring columns that are not in ``df``."""
    columns = set(df.columns)
    applicable_values = {
        name: value for name, value in fill_values.items() if name in columns
    }
    return df.fillna(applicable_values) if applicable_values else df


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that contain at least one null.

    A single null is conclusive, so only columns with no nulls in an initial sample are fully scanned.
    """
    if not columns:
        return []
    sample_rows = _build_null_flags(df, columns).take(_NULL_PROBE_ROWS)
    non_null_columns = [
        name
        for index, name in enumerate(columns)
        if not any(flags[index] for flags in sample_rows)
    ]
    if non_null_columns and len(sample_rows) == _NULL_PROBE_ROWS:
        (null_flags,) = (
            _build_null_flags(df, non_null_columns)
            .selectExpr(*(f"any(_{index})" for index in range(len(non_null_columns))))
            .collect()
        )
        non_null_columns = [
            name
            for name, has_null in zip(non_null_columns, null_flags, strict=True)
            if not has_null
        ]
    return [name for name in columns if name not in non_null_columns]


def _build_null_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-column null flags for rows with a null in ``columns``. Parquet skips row groups without nulls."""
    predicates = [f"`{name}` IS NULL" for name in columns]
    return df.filter(" OR ".join(predicates)).selectExpr(
        *(f"{predicate} AS _{index}" for index, predicate in enumerate(predicates))
    )


def impute_mode(
    df: DataFrame,
    columns: Sequence[str],
    among: DataFrame | None = None,
    default: str = UNKNOWN,
) -> DataFrame:
    """Fill nulls in string columns using :func:`compute_modes`, computed on ``among`` if given."""
    return fill(
        df,
        compute_modes(
            df if among is None else among,
            find_columns_with_nulls(df, columns),
            default,
        ),
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric columns using :func:`compute_medians`. Casts to double, as a median may be fractional."""
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    return fill(cast_df, compute_medians(cast_df, columns))


def coerce_numeric(df: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
    """Parse the string-typed ``metric_columns`` as numbers; non-numeric values become null."""
    string_columns = [
        name for name in columns_of_type(df, StringType) if name in metric_columns
    ]
    return df.withColumns({name: parse_number(F.col(name)) for name in string_columns})


@dataclass(frozen=True)
class Fills:
    """Imputation values fitted on one DataFrame that can be applied to others.

    String-typed metrics are imputed in two steps. Nulls are first filled with the mode, as in any string
    column. After parsing, non-numeric values are replaced with the median, which includes the mode-imputed rows.
    """

    text: dict[str, str]
    number: dict[str, float]
    figures: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        metric_columns: Sequence[str],
        exclude: Sequence[str] = (),
        reusable: bool = True,
    ) -> "Fills":
        """Compute fill values for all string and numeric columns except ``exclude``.

        Unless the result must be ``reusable`` on other data, categorical columns without nulls are skipped.
        """
        string_columns = columns_of_type(df, StringType, exclude)
        string_metrics = [name for name in string_columns if name in metric_columns]
        categorical_columns = [
            name for name in string_columns if name not in metric_columns
        ]
        categorical_modes, (metric_modes, metric_medians), numeric_medians = (
            run_concurrently(
                df.sparkSession,
                lambda: compute_modes(
                    df,
                    (
                        categorical_columns
                        if reusable
                        else find_columns_with_nulls(df, categorical_columns)
                    ),
                ),
                lambda: _compute_modes_and_medians(df, string_metrics),
                lambda: compute_medians(df, columns_of_type(df, NumericType, exclude)),
            )
        )
        return cls(
            {**categorical_modes, **metric_modes},
            {**numeric_medians, **metric_medians},
            list(metric_columns),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and parse a DataFrame with the same schema as the one passed to :meth:`fit`."""
        return fill(coerce_numeric(fill(df, self.text), self.figures), self.number)

    def audit(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Report, per column, how many null and non-numeric values :meth:`apply` replaces, and the fill values."""
        string_metrics = set(self.figures) & set(self.text)
        invalid_count_exprs = [
            (
                F.count_if(is_non_numeric(F.coalesce(name, F.lit(self.text[name]))))
                if name in string_metrics
                else F.lit(0)
            )
            for name in columns
        ]
        null_count_exprs = [F.expr(f"count_if(`{name}` IS NULL)") for name in columns]
        ((null_counts, invalid_counts),) = df.agg(
            F.array(*null_count_exprs), F.array(*invalid_count_exprs)
        ).collect()
        rows = [
            (
                name,
                null_count,
                invalid_count,
                self.text.get(name),
                self.number.get(name),
            )
            for name, null_count, invalid_count in zip(
                columns, null_counts, invalid_counts, strict=True
            )
        ]
        schema = "column_name string, null_count bigint, junk_count bigint, text_fill string, number_fill double"
        return create_local_df(df.sparkSession, rows, schema)
