-- uses: scored_funds, risk_return_labels
WITH levels AS (
    SELECT
        sebi_risk_label, risk_level,
        count(*) AS fund_count,
        favg(composite_return) AS avg_return,
        favg(std_dev) AS avg_std_dev,
        favg(sharpe) AS avg_sharpe,
        favg(expense_ratio) AS avg_expense_ratio,
        favg(investment_score) AS avg_score,
        count(*) FILTER (is_top50) AS top50_count,
        count(*) FILTER (return_tier = 'High Return') AS high_return_count
    FROM scored_funds JOIN risk_return_labels USING (fund_key)
    WHERE sebi_risk_label IS NOT NULL
    GROUP BY ALL
)
SELECT
    sebi_risk_label, risk_level::INT AS risk_level, fund_count,
    round_even(round(COLUMNS('avg_') * 1000, 6), 0) / 1000,
    top50_count, high_return_count
FROM levels
