WITH lines AS (
    SELECT
        file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS record
    FROM fund_csv_lines
    WHERE ends_with(file_name, '.csv')
)
SELECT
    *,
    CASE WHEN record != '' AND regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM lines
