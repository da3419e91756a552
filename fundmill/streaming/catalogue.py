"""Registry of streaming jobs, keyed by CLI name."""

from fundmill.streaming.fund_master import FundMaster
from fundmill.streaming.ingest import CsvIngest
from fundmill.streaming.job import StreamJob
from fundmill.streaming.quality import FeedQuality
from fundmill.streaming.scoring import LiveTopFunds, UpdateScorer
from fundmill.streaming.totals import AssetsByAmc, CategoryReturns

JOBS: dict[str, type[StreamJob]] = {
    "ingest_csv": CsvIngest,
    "fund_master": FundMaster,
    "score_updates": UpdateScorer,
    "top_funds": LiveTopFunds,
    "amc_aum": AssetsByAmc,
    "category_returns": CategoryReturns,
    "missing_profile": FeedQuality,
}
