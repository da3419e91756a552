-- uses: merge_fund_updates
SELECT
    coalesce(amc_name, 'Unknown') AS amc_name,
    coalesce(category, 'Unknown') AS category,
    count(*) AS fund_count,
    coalesce(fsum(fund_size_cr), 0) AS total_aum_cr
FROM merge_fund_updates
GROUP BY ALL
