-- uses: fund_cells, text_rules
WITH checked AS (
    SELECT
        *,
        try_cast(cell AS DOUBLE) AS x,
        CASE
            WHEN column_name IN ('sortino', 'alpha', 'std_dev', 'beta', 'sharpe')
                AND NOT (regexp_full_match(cell, number_pattern) AND coalesce(isfinite(x), false)) THEN 'not_a_number'
            WHEN column_name IN ('rating', 'expense_ratio') AND x NOT BETWEEN 0 AND 5 THEN 'out_of_range'
            WHEN column_name = 'risk_level' AND x NOT BETWEEN 1 AND 6 THEN 'out_of_range'
            WHEN column_name = 'fund_size_cr' AND x <= 0 THEN 'out_of_range'
            WHEN column_name = 'fund_type'
                AND cell NOT IN ('Open-ended', 'Close-ended', 'Interval') THEN 'unknown_value'
        END AS rule_name
    FROM fund_cells, text_rules
    WHERE cell IS NOT NULL
)
SELECT
    fund_key,
    CASE column_name WHEN 'risk_level' THEN 'risk' WHEN 'std_dev' THEN 'sd' ELSE column_name END AS column_name,
    rule_name,
    NOT is_kept AS is_dropped
FROM checked
WHERE rule_name IS NOT NULL
UNION ALL
SELECT DISTINCT fund_key, 'returns', 'no_returns', true FROM fund_cells WHERE NOT is_kept
