-- uses: update_features
WITH deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS cuts
    FROM scaled_features
    GROUP BY feature
), binned AS (
    SELECT feature, is_recent, len([cut FOR cut IN cuts IF x > cut + 1e-9]) AS bin
    FROM (
        SELECT feature, x, false AS is_recent FROM scaled_features
        UNION ALL
        SELECT feature, x, true FROM update_features
    )
    JOIN deciles USING (feature)
    WHERE x IS NOT NULL
), shares AS (
    SELECT
        feature,
        count(*) FILTER (NOT is_recent) AS baseline_count,
        count(*) FILTER (is_recent) AS recent_count,
        (count(*) FILTER (NOT is_recent AND bin = n) + 0.5e0) / (baseline_count + 5) AS old,
        (count(*) FILTER (is_recent AND bin = n) + 0.5e0) / (recent_count + 5) AS new
    FROM binned, range(10) AS numbers(n)
    GROUP BY feature, n
)
SELECT feature, baseline_count, recent_count, sum((new - old) * ln(new / old)) AS stability_index
FROM shares
WHERE baseline_count > 0 AND recent_count > 0
GROUP BY ALL
