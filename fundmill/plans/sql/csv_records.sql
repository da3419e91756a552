-- uses: csv_header_names
SELECT
    line.file_name, line.line_no, line.record, line.fields,
    CASE
        WHEN header.record = '' THEN 'empty_header'
        WHEN header.fields IS NULL THEN 'misquoted_header'
        WHEN line.file_name IN (SELECT file_name FROM csv_header_names WHERE is_repeated) THEN 'repeated_column'
        WHEN line.fields IS NULL THEN 'misplaced_quote'
        WHEN len(line.fields) > len(header.fields) THEN 'too_many_fields'
    END AS reason
FROM csv_split_lines AS line JOIN csv_split_lines AS header USING (file_name)
WHERE header.is_header AND NOT line.is_header AND line.record != ''
