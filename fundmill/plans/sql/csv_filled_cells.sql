-- uses: csv_cells
-- Every cell appears twice: filled from all files together (is_pooled), and from its own file alone.
WITH scoped AS (
    SELECT
        *,
        if(is_pooled, '', file_name) AS scope,
        bool_or(cell IS NOT NULL AND column_name IN ('returns_1yr', 'returns_3yr', 'returns_5yr'))
            OVER (PARTITION BY file_name, line_no) AS is_kept
    FROM csv_cells SEMI JOIN fund_columns USING (column_name), (VALUES (true), (false)) AS ways(is_pooled)
), texts AS (
    SELECT scope, column_name, coalesce(mode(cell ORDER BY cell) FILTER (is_kept), 'Unknown') AS text_fill
    FROM scoped
    GROUP BY scope, column_name
    HAVING count(cell) > count(number) OR NOT bool_or(is_figure)
), parsed AS (
    SELECT
        is_pooled, scope, file_name, line_no, column_name,
        coalesce(cell, text_fill) AS filled,
        if(regexp_full_match(filled, number_pattern), try_cast(filled AS DOUBLE), NULL) AS respelled,
        if(isfinite(respelled), respelled, NULL) AS x
    FROM scoped LEFT JOIN texts USING (scope, column_name), text_rules
    WHERE is_kept
)
SELECT
    is_pooled, file_name, line_no, column_name, filled,
    coalesce(x, median(x) OVER (PARTITION BY scope, column_name)) AS x
FROM parsed
