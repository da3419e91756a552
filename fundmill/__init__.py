"""Fund analytics on Spark: clean fund lists, score and cluster them, and publish data marts."""

from fundmill.clustering.tiers import learn_tiers
from fundmill.operators.cleaning import clean
from fundmill.operators.leaders import best_funds
from fundmill.operators.ranking import rank_funds
from fundmill.operators.scoring import Scorecard, score
from fundmill.session import build_session
from fundmill.stages.fund_list import FundList
from fundmill.stages.models import FrozenModel
from fundmill.stages.runner import run_stages

__all__ = [
    "FrozenModel",
    "FundList",
    "Scorecard",
    "best_funds",
    "build_session",
    "clean",
    "learn_tiers",
    "rank_funds",
    "run_stages",
    "score",
]
