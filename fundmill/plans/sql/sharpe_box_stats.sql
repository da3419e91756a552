-- uses: sharpe_fences
SELECT
    category, position, fund_count,
    least(min(clamped_sharpe) FILTER (side IS NULL), q1) AS whisker_low,
    q1, median(clamped_sharpe) AS median_sharpe, q3,
    greatest(max(clamped_sharpe) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS outlier_count
FROM sharpe_fences
GROUP BY category, position, fund_count, q1, q3
