-- uses: fund_cells, text_rules
WITH texts AS (
    SELECT column_name, coalesce(mode(cell ORDER BY cell), 'Unknown') AS text_fill
    FROM fund_cells
    WHERE is_kept AND NOT regexp_matches(column_name, 'risk|rating|min_|expense|size|_yr|returns')
    GROUP BY ALL
), parsed AS (
    SELECT
        fund_key, column_name, cell, text_fill,
        coalesce(cell, text_fill) AS filled,
        NOT regexp_matches(column_name, 'name|category|type|manager') AS is_figure,
        if(is_figure AND regexp_full_match(filled, number_pattern), try_cast(filled AS DOUBLE), NULL) AS spelled,
        if(isfinite(spelled), spelled, NULL) AS number
    FROM fund_cells LEFT JOIN texts USING (column_name), text_rules
    WHERE is_kept
)
SELECT *, median(number) OVER (PARTITION BY column_name) AS number_fill FROM parsed
