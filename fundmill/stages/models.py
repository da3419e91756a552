"""Statistics fitted on a full run and frozen, used to clean, score and assign tiers to new records."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from fundmill.clustering.tiers import Sweep, TierModel, learn_tiers
from fundmill.clustering.vectors import CLUSTER_FEATURES, fit_standardiser
from fundmill.errors import MissingInputError
from fundmill.files import read_json, write_json
from fundmill.frames import existing_columns
from fundmill.operators.cleaning import (
    impute_and_add_features,
    standardise_schema,
    select_usable_funds,
)
from fundmill.operators.imputation import Fills
from fundmill.operators.scaling import Bounds, Standardiser, fit_bounds
from fundmill.operators.scoring import STANDARD_SCORECARD, score
from fundmill.schema import FINANCIAL_COLUMNS, FUND_KEY
from fundmill.scratch import materialise, scratch_scope


@dataclass(frozen=True)
class FrozenModel:
    """The imputation values, scaling bounds and optional risk tier model fitted on one fund list.

    Applying the model is stateless and deterministic per row, so it also works on streaming DataFrames.
    """

    fills: Fills
    bounds: Bounds
    tiers: TierModel | None = None

    @classmethod
    def fit(cls, raw: DataFrame, with_tiers: bool = False) -> "FrozenModel":
        """Fit the statistics needed for the category, the score and, optionally, the tier on a raw fund list."""
        if with_tiers:
            return cls.fit_tiers(raw)[0]
        with scratch_scope(raw.sparkSession):
            fills, funds = _fit_and_impute(raw, STANDARD_SCORECARD.inputs)
            return cls(
                fills,
                fit_bounds(funds, existing_columns(funds, STANDARD_SCORECARD.features)),
            )

    @classmethod
    def fit_tiers(cls, raw: DataFrame) -> tuple["FrozenModel", Sweep]:
        """Fit a model with risk tiers, and return it with the sweep used to select the number of clusters."""
        with scratch_scope(raw.sparkSession):
            fills, funds = _fit_and_impute(raw, CLUSTER_FEATURES)
            standardiser = fit_standardiser(funds)
            tiering = learn_tiers(funds, standardiser)
        return cls(fills, standardiser.bounds, tiering.model), tiering.sweep

    def clean(self, records: DataFrame) -> DataFrame:
        """Clean raw records or updates using the fitted imputation values."""
        return impute_and_add_features(
            standardise_schema(records, [FUND_KEY, "update_id"]), self.fills
        )

    def apply(self, records: DataFrame) -> DataFrame:
        """Clean and score raw records or updates, and assign risk tiers if the model has them."""
        scored = score(self.clean(records), bounds=self.bounds)
        return self.tiers.predict(scored) if self.tiers else scored

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single human-readable JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FrozenModel":
        """Load a model written by :meth:`save`."""
        payload = read_json(spark, path)
        if payload is None:
            raise MissingInputError(f"There is no saved model at {path}.")
        if tiers := payload["tiers"]:
            fitted_centres = tiers.get("fitted_centres", tiers["centres"])
            tiers = TierModel(
                Standardiser(**tiers["standardiser"]),
                tiers["centres"],
                tiers["names"],
                fitted_centres,
            )
        return cls(Fills(**payload["fills"]), payload["bounds"], tiers)


def _fit_and_impute(raw: DataFrame, columns: Sequence[str]) -> tuple[Fills, DataFrame]:
    usable_funds = select_usable_funds(raw, ["category", *columns])
    fills = Fills.fit(usable_funds, FINANCIAL_COLUMNS, exclude=[FUND_KEY])
    return fills, materialise(impute_and_add_features(usable_funds, fills))
