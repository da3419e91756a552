-- uses: clean_funds
SELECT 'raw' AS stage, count(DISTINCT fund_key) AS row_count, 21 AS column_count, count(*) - count(cell) AS null_cells
FROM fund_cells
UNION ALL
SELECT 'clean', count(DISTINCT fund_key), 26, count(*) - count(cell)
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_funds)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE fund_key)))
