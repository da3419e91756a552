-- uses: csv_cells
WITH counts AS (
    SELECT
        file_name, column_name,
        count(line_no) AS records,
        records - count(cell) AS missing_count,
        count(number) AS number_count,
        count(cell) - number_count AS text_count,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *')) AS integers
    FROM csv_header_names LEFT JOIN csv_cells USING (file_name, column_name)
    WHERE file_name NOT IN (SELECT file_name FROM csv_header_names WHERE is_repeated)
    GROUP BY file_name, column_name
)
SELECT
    file_name, column_name,
    CASE WHEN text_count > 0 OR records = 0 THEN 'string' WHEN integers = records THEN 'bigint' ELSE 'double' END
        AS inferred_type,
    missing_count, number_count, text_count
FROM counts
