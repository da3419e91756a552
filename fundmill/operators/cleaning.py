"""Clean raw fund data: standardise the schema, impute missing values and add derived features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from fundmill.errors import MissingColumnsError
from fundmill.frames import columns_of_type, existing_columns, select_existing
from fundmill.functions.numeric import clip, finite
from fundmill.functions.text import snake_case
from fundmill.operators.features import (
    FEATURE_INPUTS,
    add_return_consistency,
    add_row_features,
)
from fundmill.operators.imputation import Fills
from fundmill.schema import FINANCIAL_COLUMNS, FUND_KEY, COLUMN_RENAMES, RETURN_COLUMNS

# Minimum and maximum star rating.
RATING_RANGE = (0, 5)


def get_standardised_names(
    df: DataFrame, renames: Mapping[str, str] = COLUMN_RENAMES
) -> list[str]:
    """Return the column names in snake case with vendor renames applied. Raises ``ValueError`` on a collision."""
    names = [renames.get(name, name) for name in map(snake_case, df.columns)]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns get the same standard name: {duplicates}.")
    return names


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Rename all columns using :func:`get_standardised_names`."""
    return df.toDF(*get_standardised_names(df, renames))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return df.withColumns(
        {name: finite(F.col(name)) for name in columns_of_type(df, FractionalType)}
    )


def standardise_schema(
    raw_df: DataFrame, keys: Sequence[str] = (FUND_KEY,)
) -> DataFrame:
    """Standardise column names and cast all numeric columns except ``keys`` to finite doubles."""
    renamed_df = normalize_columns(raw_df)
    integral_casts = {
        name: F.col(name).cast("double")
        for name in columns_of_type(renamed_df, IntegralType, keys)
    }
    fractional_casts = {
        name: finite(F.col(name).cast("double"))
        for name in columns_of_type(renamed_df, FractionalType, keys)
    }
    return renamed_df.withColumns({**integral_casts, **fractional_casts})


def has_return(df: DataFrame) -> Column:
    """Build a predicate for rows with at least one return value. Non-numeric strings count; NaN does not."""
    return_columns = existing_columns(df, RETURN_COLUMNS)
    if not return_columns:
        raise MissingColumnsError(
            f"A fund list needs one of the return columns {list(RETURN_COLUMNS)}; found {df.columns}."
        )
    fractional_columns = columns_of_type(df, FractionalType)
    predicates = [
        (
            f"abs({name}) < double('inf')"
            if name in fractional_columns
            else f"{name} IS NOT NULL"
        )
        for name in return_columns
    ]
    return F.expr(f"({' OR '.join(predicates)}) IS TRUE")


def get_required_raw_columns(raw_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the original names of the ``raw_df`` columns needed to produce the cleaned ``columns``."""
    raw_names = dict(zip(get_standardised_names(raw_df), raw_df.columns, strict=True))
    inputs = [
        source
        for name in columns
        for source in ([name] if name in raw_names else FEATURE_INPUTS.get(name, ()))
    ]
    return [raw_name for name, raw_name in raw_names.items() if name in inputs]


def select_usable_funds(
    raw_df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (FUND_KEY,),
) -> DataFrame:
    """Return standardised rows with at least one return value, pruned to the inputs of the cleaned ``columns``."""
    renamed_df = normalize_columns(raw_df)
    usable_df = renamed_df.filter(has_return(renamed_df))
    return standardise_schema(
        (
            usable_df
            if columns is None
            else usable_df.select(
                get_required_raw_columns(usable_df, [*keys, *columns])
            )
        ),
        keys,
    )


def impute_and_add_features(funds: DataFrame, fills: Fills) -> DataFrame:
    """Impute standardised rows with ``fills``, clip ratings and add row-level features. Supports streaming."""
    imputed_df = fills.apply(funds)
    if "rating" in imputed_df.columns:
        imputed_df = imputed_df.withColumn(
            "rating", clip(F.col("rating"), *RATING_RANGE)
        )
    return add_row_features(imputed_df)


def clean(
    raw_df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (FUND_KEY,),
    figures: Sequence[str] = FINANCIAL_COLUMNS,
) -> DataFrame:
    """Drop funds without returns, impute missing values, parse metrics and derive features.

    Statistics are computed eagerly; the result is a projection of ``raw_df`` that embeds them as literals.

    Args:
        raw_df: Raw fund data. At least one return column is required; unrecognised columns are kept.
        columns: Cleaned columns to return, all by default. Unneeded columns are not read or imputed.
        keys: Columns that identify a fund. They pass through unchanged.
        figures: Metric columns to parse as numbers if they arrive as strings.
    """
    usable_df = select_usable_funds(raw_df, columns, keys)
    fills = Fills.fit(usable_df, figures, exclude=keys, reusable=False)
    funds = impute_and_add_features(usable_df, fills)
    output_columns = (
        [*usable_df.columns, *FEATURE_INPUTS] if columns is None else [*keys, *columns]
    )
    if "return_consistency" in output_columns:
        funds = add_return_consistency(funds)
    return select_existing(funds, output_columns)
