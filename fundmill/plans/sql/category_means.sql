-- uses: scored_funds
SELECT
    category,
    count(*) AS fund_count,
    favg(returns_1yr) AS avg_1yr_return,
    favg(returns_3yr) AS avg_3yr_return,
    favg(returns_5yr) AS avg_5yr_return,
    favg(expense_ratio) AS avg_expense_ratio,
    favg(sharpe) AS avg_sharpe,
    favg(investment_score) AS avg_score,
    favg(std_dev) AS avg_std_dev,
    count(*) FILTER (is_top50) AS top50_count
FROM scored_funds
GROUP BY category
