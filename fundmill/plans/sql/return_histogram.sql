-- uses: clean_funds
WITH observed AS (
    SELECT horizon, x, least(greatest(x, -10), 50) AS clamped
    FROM clean_funds UNPIVOT (x FOR horizon IN (returns_1yr, returns_3yr, returns_5yr))
), extent AS (
    SELECT
        horizon,
        if(min(clamped) = max(clamped), 0.5e0, 0) AS margin,
        min(clamped) - margin AS low,
        (max(clamped) + margin - low) / 40 AS width,
        avg(x) AS mean_return
    FROM observed
    GROUP BY horizon
), bins AS (
    SELECT horizon, n::INT AS bin_no, low + (n - 1) * width AS bin_low, low + n * width AS bin_high, mean_return
    FROM extent, generate_series(1, 40) AS numbers(n)
)
SELECT
    horizon, bin_no, bin_low, bin_high,
    count(*) FILTER (clamped >= bin_low - 1e-9 AND (clamped < bin_high - 1e-9 OR bin_no = 40)) AS fund_count,
    mean_return
FROM bins JOIN observed USING (horizon)
GROUP BY ALL
