-- uses: filled_cells, fund_columns
SELECT
    column_name,
    count(fund_key) - count(cell) AS null_count,
    count(*) FILTER (is_figure AND filled IS NOT NULL AND number IS NULL) AS junk_count,
    if(
        regexp_matches(column_name, 'risk|rating|min_|expense|size|_yr|returns'),
        NULL,
        coalesce(min(text_fill), 'Unknown')
    ) AS text_fill,
    min(number_fill) AS number_fill
FROM fund_columns LEFT JOIN filled_cells USING (column_name)
GROUP BY column_name
