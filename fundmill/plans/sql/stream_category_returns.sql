-- uses: valid_updates
SELECT month_start, category, horizon, count(x) AS fund_count, favg(x) AS avg_return
FROM (FROM valid_updates QUALIFY age = min(age) OVER (PARTITION BY fund_key, month_start))
UNPIVOT INCLUDE NULLS (x FOR horizon IN (returns_1yr AS '1 Year', returns_3yr AS '3 Year', returns_5yr AS '5 Year'))
WHERE NOT is_closed AND category IS NOT NULL
GROUP BY ALL
