-- uses: csv_records
SELECT
    file_name,
    row_number() OVER (ORDER BY file_name) AS position,
    coalesce(max(len(line.fields)) FILTER (is_header), 0)::INT AS column_count,
    count(csv_records.record) - count(reason) AS row_count,
    count(reason) AS bad_count,
    count(*) FILTER (NOT is_header AND line.record = '') AS empty_count
FROM csv_split_lines AS line LEFT JOIN csv_records USING (file_name, line_no)
GROUP BY file_name
