-- uses: fund_cells, fund_columns
WITH occurrences AS (
    SELECT column_name, count(*) AS n FROM fund_cells WHERE cell IS NOT NULL GROUP BY column_name, cell
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS value_count,
    count(n) AS distinct_count,
    count(*) FILTER (n > 1) AS repeated_count
FROM fund_columns LEFT JOIN occurrences USING (column_name)
WHERE regexp_matches(column_name, 'name|category|type|manager')
GROUP BY column_name
