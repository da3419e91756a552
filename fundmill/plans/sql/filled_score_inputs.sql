-- uses: rank_funds
WITH inputs AS (
    SELECT
        *,
        list_position(
            ['expense_ratio', 'alpha', 'std_dev', 'sharpe', 'returns_1yr', 'returns_3yr', 'returns_5yr'], column_name
        ) AS place
    FROM filled_cells
)
SELECT fund_key, string_agg(column_name, ',' ORDER BY place) AS filled_figures, investment_score, is_top50
FROM inputs JOIN rank_funds USING (fund_key)
WHERE place IS NOT NULL AND (cell IS NULL OR number IS NULL)
GROUP BY ALL
