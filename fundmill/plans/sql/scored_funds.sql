-- uses: investment_score
SELECT
    *,
    row_number() OVER (ORDER BY fund_key) AS fund_id,
    rank() OVER (ORDER BY investment_score DESC) AS rank_by_score,
    rank() OVER (ORDER BY composite_return DESC) AS rank_by_return,
    rank() OVER (ORDER BY sharpe DESC) AS rank_by_sharpe,
    rank_by_score <= 50 AS is_top50
FROM clean_funds JOIN investment_score AS scores USING (fund_key)
