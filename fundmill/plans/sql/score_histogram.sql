-- uses: scored_funds
WITH extent AS (
    SELECT
        if(min(investment_score) = max(investment_score), 0.5e0, 0) AS margin,
        min(investment_score) - margin AS low,
        (max(investment_score) + margin - low) / 50 AS width,
        avg(investment_score) AS mean_score,
        min(investment_score) FILTER (is_top50) AS top50_threshold
    FROM scored_funds
    HAVING count(*) > 0
), bins AS (
    SELECT n::INT AS bin_no, low + (n - 1) * width AS bin_low, low + n * width AS bin_high, mean_score, top50_threshold
    FROM extent, generate_series(1, 50) AS numbers(n)
)
SELECT bin_no, bin_low, bin_high, count(fund_key) AS fund_count, mean_score, top50_threshold
FROM bins
LEFT JOIN scored_funds ON investment_score >= bin_low - 1e-9 AND (investment_score < bin_high - 1e-9 OR bin_no = 50)
GROUP BY ALL
