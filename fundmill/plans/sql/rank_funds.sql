-- uses: scored_funds
SELECT fund_key, investment_score, rank_by_score, rank_by_return, rank_by_sharpe, is_top50 FROM scored_funds
