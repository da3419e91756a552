-- uses: clean_funds
SELECT
    row_number() OVER (ORDER BY written) AS position,
    regexp_replace(written, '^[' || white_space || ']+|[' || white_space || ']+$', '', 'g') AS category,
    total_aum_cr
FROM
    (SELECT category AS written, coalesce(fsum(fund_size_cr), 0) AS total_aum_cr FROM clean_funds GROUP BY ALL),
    text_rules
