-- uses: csv_records
SELECT
    file_name, line_no, column_name,
    if(list_contains(missing_markers, fields[field_no]), NULL, fields[field_no]) AS cell,
    if(regexp_full_match(cell, number_pattern), try_cast(cell AS DOUBLE), NULL) AS spelled,
    if(isfinite(spelled), spelled, NULL) AS number,
    column_name IN (FROM fund_columns) AND NOT regexp_matches(column_name, 'name|category|type|manager') AS is_figure
FROM csv_records
JOIN (
    FROM csv_header_names
    FULL JOIN (FROM (SELECT DISTINCT file_name FROM csv_header_names), fund_columns) USING (file_name, column_name)
) USING (file_name), text_rules
WHERE reason IS NULL
