-- uses: fund_cells
SELECT
    column_name,
    count(*) - count(cell) AS missing_count,
    round_even(round(1e4 * missing_count / count(*), 7), 0) / 100 AS missing_pct,
    row_number() OVER (ORDER BY missing_count DESC, column_name) AS position
FROM fund_cells
GROUP BY column_name
HAVING missing_count > 0
