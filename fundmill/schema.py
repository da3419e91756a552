"""Column names and table schemas shared by all jobs."""

from collections.abc import Collection

FUND_KEY = "fund_key"
LINE_KEY = ("file_name", "line_no")

# Columns that distinguish rows within an AMC, a file or a group of duplicates.
ROW_IDS = (FUND_KEY, "fund_id", "line_no")

TEXT_COLUMNS = (
    "scheme_name",
    "amc_name",
    "category",
    "sub_category",
    "fund_type",
    "fund_manager",
)
RISK_METRIC_COLUMNS = ("sortino", "alpha", "std_dev", "beta", "sharpe")
RETURN_COLUMNS = ("returns_1yr", "returns_3yr", "returns_5yr")

# Columns that must be cast to numeric, regardless of their source type.
FINANCIAL_COLUMNS = (
    "rating",
    "min_sip",
    "min_lumpsum",
    "expense_ratio",
    "fund_size_cr",
    "fund_age_yr",
    *RISK_METRIC_COLUMNS,
    *RETURN_COLUMNS,
)

# The declared risk level is numeric in current fund lists, but a text label in legacy ones.
NUMERIC_COLUMNS = ("risk_level", *FINANCIAL_COLUMNS)
FUND_COLUMNS = (*TEXT_COLUMNS, *NUMERIC_COLUMNS)

# Maps vendor column names to the library's standard names.
COLUMN_RENAMES = {"risk": "risk_level", "sd": "std_dev"}

SCORE = "investment_score"
CLUSTER = "cluster"
TIER = "risk_cluster_label"

TOP_N = 50
TOP_FLAG = f"is_top{TOP_N}"

RAW_FUND_FIELDS = (
    "scheme_name string, amc_name string, category string, sub_category string, "
    "fund_type string, fund_manager string, risk int, rating int, min_sip bigint, "
    "min_lumpsum bigint, expense_ratio double, fund_size_cr double, fund_age_yr int, "
    "sortino string, alpha string, sd string, beta string, sharpe string, "
    "returns_1yr double, returns_3yr double, returns_5yr double"
)
UPDATE_SCHEMA = (
    "update_id bigint, fund_key bigint, as_of timestamp, received_at timestamp, "
    f"is_closed boolean, {RAW_FUND_FIELDS}"
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def key_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the columns that identify a fund: ``LINE_KEY`` if present, else ``FUND_KEY``, else an empty tuple."""
    return next(
        (key for key in (LINE_KEY, (FUND_KEY,)) if set(key) <= set(columns)), ()
    )
