-- uses: clean_funds
WITH with_blank_row AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'key|name|category|type|manager'))
    FROM (FROM clean_funds UNION ALL BY NAME SELECT NULL AS fund_key)
)
SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM with_blank_row UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
