-- uses: scored_funds
SELECT
    fund_key, std_dev, expense_ratio, composite_return,
    min(investment_score) FILTER (is_top50) OVER () AS top50_threshold,
    is_top50
FROM scored_funds
