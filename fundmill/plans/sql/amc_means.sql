-- uses: scored_funds
SELECT
    amc_name,
    count(*) AS fund_count,
    favg(composite_return) AS avg_composite_ret,
    favg(expense_ratio) AS avg_expense_ratio,
    favg(investment_score) AS avg_score,
    coalesce(fsum(fund_size_cr), 0) AS total_aum_cr,
    count(*) FILTER (is_top50) AS top50_count
FROM scored_funds
GROUP BY amc_name
