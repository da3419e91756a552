-- uses: csv_records
SELECT file_name, line_no, reason, record AS line_text FROM csv_records WHERE reason IS NOT NULL
