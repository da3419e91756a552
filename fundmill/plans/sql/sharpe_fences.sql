-- uses: clean_funds
WITH largest AS (
    SELECT category, count(*) AS fund_count, row_number() OVER (ORDER BY fund_count DESC, category) AS position
    FROM clean_funds
    GROUP BY category
    QUALIFY position <= 6
)
SELECT
    fund_key, scheme_name, category, sharpe, position, fund_count,
    if(sharpe IS NULL, NULL, least(greatest(sharpe, -2), 4)) AS clamped_sharpe,
    quantile_cont(clamped_sharpe, 0.25) OVER (PARTITION BY category) AS q1,
    quantile_cont(clamped_sharpe, 0.75) OVER (PARTITION BY category) AS q3,
    CASE
        WHEN clamped_sharpe < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN clamped_sharpe > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high'
    END AS side
FROM clean_funds JOIN largest USING (category)
