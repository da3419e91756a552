-- uses: clean_funds
WITH counts AS (
    SELECT bucket_no, fund_size_category, count(fund_key) AS fund_count, sum(fund_count) OVER () AS total
    FROM (
        VALUES (1, 'Small (<500 Cr)'), (2, 'Mid (500–5K Cr)'), (3, 'Large (5K–20K Cr)'), (4, 'Giant (>20K Cr)')
    ) AS buckets(bucket_no, fund_size_category)
    LEFT JOIN clean_funds USING (fund_size_category)
    GROUP BY bucket_no, fund_size_category
)
SELECT * EXCLUDE total, round_even(round(1e3 * fund_count / greatest(total, 1), 8), 0) / 10 AS share_pct FROM counts
