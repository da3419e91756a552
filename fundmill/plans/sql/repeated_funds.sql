-- uses: standard_funds
SELECT first_fund_key, scheme_name, amc_name, listing_count, (listing_count - 1) * fund_size_cr AS excess_aum_cr
FROM (
    SELECT * EXCLUDE fund_key, min(fund_key) AS first_fund_key, count(*) AS listing_count
    FROM standard_funds
    GROUP BY ALL
)
WHERE listing_count > 1
