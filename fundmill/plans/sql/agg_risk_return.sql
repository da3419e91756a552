-- uses: scored_funds, risk_return_labels
WITH combinations AS (
    SELECT
        risk_label_clean AS risk_cluster_label,
        count(*) AS fund_count,
        favg(composite_return) AS avg_return,
        favg(std_dev) AS avg_std_dev,
        favg(sharpe) AS avg_sharpe,
        favg(expense_ratio) AS avg_expense_ratio,
        favg(investment_score) AS avg_score,
        favg(returns_3yr) AS avg_3yr_return,
        count(*) FILTER (is_top50) AS top50_count
    FROM scored_funds JOIN risk_return_labels USING (fund_key)
    WHERE risk_label_clean IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY avg_return DESC, risk_cluster_label) AS position
FROM (
    SELECT risk_cluster_label, fund_count, round_even(round(COLUMNS('avg_') * 1000, 6), 0) / 1000, top50_count
    FROM combinations
)
