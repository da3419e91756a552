-- uses: standard_funds
SELECT *
FROM (
    SELECT
        fund_key,
        coalesce(returns_1yr, returns_3yr, returns_5yr) IS NOT NULL AS is_kept,
        COLUMNS(* EXCLUDE fund_key)::VARCHAR
    FROM standard_funds
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (fund_key, is_kept))))
