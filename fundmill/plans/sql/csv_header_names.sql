-- uses: csv_split_lines, fund_columns, text_rules
WITH headings AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
    FROM csv_split_lines
    WHERE is_header
), named AS (
    SELECT
        headings.*,
        lower(regexp_replace(raw_name, '^[' || white_space || ']+|[' || white_space || ']+$', '', 'g')) AS stripped,
        regexp_replace(stripped, '[' || white_space || '/\-]+', '_', 'g') AS joined,
        regexp_replace(joined, '[^a-z0-9_]', '', 'g') AS plain,
        CASE plain WHEN 'risk' THEN 'risk_level' WHEN 'sd' THEN 'std_dev' ELSE plain END AS column_name
    FROM headings, text_rules
)
SELECT
    file_name, field_no, raw_name, column_name,
    column_name IN (FROM fund_columns) AS is_known,
    count(*) OVER (PARTITION BY file_name, column_name) > 1 AS is_repeated
FROM named
