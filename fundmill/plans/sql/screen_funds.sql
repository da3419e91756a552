-- uses: scored_funds
SELECT
    fund_key,
    row_number() OVER (ORDER BY investment_score DESC, fund_key) AS position,
    scheme_name, amc_name, returns_3yr, expense_ratio, investment_score, rank_by_score
FROM scored_funds
WHERE category = 'Equity' AND positive_1yr AND investment_score >= 60 AND NOT is_top50
