"""Input loaders and decorators shared by the queries."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from fundmill.clustering.tiers import learn_tiers
from fundmill.clustering.vectors import CLUSTER_FEATURES, fit_standardiser
from fundmill.frames import to_local
from fundmill.operators.cleaning import clean
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.scratch import (
    materialise,
    materialise_result,
    scratch_path,
    scratch_scope,
)
from fundmill.session import fine_splits
from fundmill.sources.tables import read_input

Query = Callable[..., DataFrame]


def fixed_size_result(query: Query) -> Query:
    """Decorate a query with a bounded result size to collect it into a local DataFrame and delete its scratch tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return to_local(query(spark, *args, **kwargs))

    return wrapper


def stored_result(query: Query) -> Query:
    """Decorate a query to materialise its result and delete its much larger intermediate scratch tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialise_result(spark, partial(query, spark, *args, **kwargs))

    return wrapper


def many_scans(query: Query) -> Query:
    """Decorate a query that scans the funds repeatedly to use smaller input splits, so each scan uses all cores."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with fine_splits(spark):
            return query(spark, *args, **kwargs)

    return wrapper


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory path."""
    return output_dir or scratch_path(spark, "output")


def read_raw_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw vendor fund table."""
    return read_input(spark, data_dir, "funds_raw")


def fund_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored change feed of updated, new and closed funds."""
    return read_input(spark, data_dir, "fund_updates")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the delivered CSV files."""
    return read_input(spark, data_dir, "fund_csv_lines")


def read_legacy_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy fund table, which has fewer columns."""
    return read_input(spark, data_dir, "funds_legacy")


def load_clean_funds(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the cleaned funds with the fund key and the given columns (all columns by default)."""
    return clean(read_raw_funds(spark, data_dir), columns)


def materialise_clean_funds(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`load_clean_funds`, but materialised to scratch space for queries that scan the funds repeatedly."""
    return materialise(load_clean_funds(spark, data_dir, columns))


def scored(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned funds with the standard score, its input columns and the given columns."""
    return score(
        materialise_clean_funds(spark, data_dir, [*columns, *STANDARD_SCORECARD.inputs])
    )


def load_tiered_funds(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`scored`, but also includes each fund's assigned cluster and risk tier."""
    funds = materialise_clean_funds(spark, data_dir, [*columns, *CLUSTER_FEATURES])
    standardiser = fit_standardiser(funds)
    return learn_tiers(funds, standardiser).label(
        score(funds, bounds=standardiser.bounds)
    )
